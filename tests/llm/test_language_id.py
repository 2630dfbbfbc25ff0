from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.language_id import (
    FilterConfig,
    identify_languages,
    train_language_filters,
)
from wavefold.llm.queries import predicted_languages
from wavefold.sources.tables import read_table

LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(
    language_index: int, seed: int, n_words: int, alphabet_size: int = 5
) -> str:
    """Generate text in a synthetic language with its own alphabet."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 20 * language_index + n) for n in range(alphabet_size)]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(n_words))


def test_held_out_accuracy(spark, medium_data):
    predictions_df = predicted_languages(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, min_score, max_score = (
        predictions_df.filter("held_out")
        .agg(avg(is_correct), F.min("score"), F.max("score"))
        .first()
    )
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def test_saturated_filter_false_positives_do_not_bias_predictions(spark):
    training_rows = [
        (f"l{n}", generate_language_text(n, 0, 2000, 12 if n == 0 else 3))
        for n in range(11)
    ]
    filters = train_language_filters(
        create_local_df(spark, training_rows, LABELLED_SCHEMA),
        FilterConfig(n_cells=2**13),
    )
    assert filters.false_positive_rates()[filters.languages.index("l0")] > 0.6
    # Two thirds of each text are in a language absent from the training data.
    rows = [
        (
            n,
            generate_language_text(n, 1, 300, 3)
            + " "
            + generate_language_text(50, n, 600, 15),
        )
        for n in range(1, 11)
    ]
    for doc_id, language, score in collect_sorted_rows(
        identify_languages(documents(spark, rows), filters)
    ):
        assert language == f"l{doc_id}" and abs(score - 1 / 3) < 0.03


def test_handles_edge_case_rows(spark):
    training_rows = [
        ("a", "xxx"),
        ("b", "yyy"),
        ("b", "yyy"),
        (None, "zzz"),
        ("c", None),
        ("d", "123"),
    ]
    filters = train_language_filters(
        with_conflicting_columns(create_local_df(spark, training_rows, LABELLED_SCHEMA))
    )
    assert filters.languages == ("b", "a")
    rows = [
        (None, "XXX!"),
        (1, None),
        (2, ""),
        (3, "1 + ́"),
        (4, "zzz"),
        (4, "zzz"),
        (5, "xxx " * 200_000),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), filters
    )
    undetermined_rows = [(n, "und", 0) for n in (1, 2, 3)]
    assert collect_sorted_rows(predictions_df) == [
        (None, "a", 1),
        *undetermined_rows,
        (4, "b", 0),
        (4, "b", 0),
        (5, "a", 1),
    ]
    assert identify_languages(documents(spark, []), filters).count() == 0


def test_empty_training_set_predicts_undetermined_language(spark):
    filters = train_language_filters(create_local_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), filters)
    ) == [(1, "und", 0)]
