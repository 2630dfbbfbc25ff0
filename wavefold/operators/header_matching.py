"""Match unknown CSV headers to fields so that rejected files can be mapped.

Two signals are combined. Text similarity matches headers that were edited. Comparing a column's answer
distribution with those of known columns matches headers that were translated or rewritten.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    map_filter,
    map_keys,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wavefold.cluster import checkpoint, collect_at_most, create_local_df
from wavefold.functions.expressions import all_of, constant
from wavefold.functions.numbers import log_bucket, parse_double
from wavefold.functions.text import dice_coefficient, trigrams
from wavefold.operators.joins import join_lookup
from wavefold.operators.uploads import (
    WaveHeaders,
    explode_values,
    expected_headers,
    explode_headers,
    validate_headers,
    validate_records,
)

# Answers are hashed into this many buckets, which bounds a column's profile size regardless of cardinality.
ANSWER_PATTERN_BUCKETS = 4096
# A proposed mapping must reach this score on at least one of the two signals.
MIN_MATCH_SCORE = 0.6

_COLUMN_KEY = ["file_id", "column_no"]


def propose_field_mappings(records_df: DataFrame, headers: WaveHeaders) -> DataFrame:
    """Return a ``proposed_field`` and match scores for each column whose header is unknown in its wave.

    ``wording_score``, ``answer_score`` and their mean ``score`` range from 0 to 1. Within a file, a field is
    proposed at most once, and never if a known header already maps to it. Columns that match no
    unmapped field, such as new questions, get nulls.
    """
    fields = sorted({field for questions in headers.values() for field in questions})
    columns_df = checkpoint(_describe_columns(records_df, headers, fields))
    unknown_df = columns_df.filter(isnull("known_field"))

    trigrams_df = unknown_df.withColumn("wording", trigrams(col("header_text")))
    candidates_df = trigrams_df.select(
        *_COLUMN_KEY, "wording", explode("free_fields").alias("field")
    )
    known_trigrams = try_element_at(
        _known_header_trigrams(records_df.sparkSession, headers), col("field")
    )
    wording_score = array_max(
        transform(known_trigrams, lambda known: dice_coefficient(known, col("wording")))
    )
    scored_df = (
        candidates_df.join(
            _answer_overlap_scores(records_df, headers, columns_df),
            [*_COLUMN_KEY, "field"],
            "left",
        )
        .withColumns(
            {"wording_score": wording_score, "answer_score": zeroifnull("answer_score")}
        )
        .filter(greatest("wording_score", "answer_score") >= MIN_MATCH_SCORE)
        .withColumn("score", (col("wording_score") + col("answer_score")) / 2)
    )
    proposals_df = _match_one_to_one(scored_df, len(fields)).withColumnRenamed(
        "field", "proposed_field"
    )
    return unknown_df.join(proposals_df, _COLUMN_KEY, "left").select(
        "file_id",
        "wave",
        "column_no",
        "header_text",
        "proposed_field",
        "wording_score",
        "answer_score",
        "score",
    )


def _describe_columns(
    records_df: DataFrame, headers: WaveHeaders, fields: list[str]
) -> DataFrame:
    """Return each column with its ``known_field``, if any, and its file's unmapped fields (``free_fields``)."""
    expected = expected_headers(headers)
    mapped_fields = map_keys(
        map_filter(expected, lambda _, text: array_contains("header", text))
    )
    unmapped_fields = array_except(
        constant(fields, "array<string>"), coalesce(mapped_fields, array())
    )
    known_field = get(
        map_keys(map_filter(expected, lambda _, text: text == col("header_text"))), 0
    )
    files_df = validate_headers(records_df, headers).withColumn(
        "free_fields", unmapped_fields
    )
    return explode_headers(files_df).withColumn("known_field", known_field)


def _known_header_trigrams(spark: SparkSession, headers: WaveHeaders) -> Column:
    """Build a map from each field to the trigrams of its name and of its header in each wave."""
    texts = {
        (field, text)
        for questions in headers.values()
        for field in questions
        for text in (field, questions[field])
    }
    trigrams_df = create_local_df(
        spark, sorted(texts), "field string, text string"
    ).select("field", trigrams(col("text")))
    trigrams_by_field = defaultdict(list)
    for field, text_trigrams in collect_at_most(trigrams_df, len(texts), "wordings"):
        trigrams_by_field[field].append(text_trigrams)
    return constant(trigrams_by_field, "map<string,array<array<string>>>")


def _answer_pattern(value: Column) -> Column:
    """Hash an answer into a pattern bucket: numbers by magnitude, strings after normalizing case and digits."""
    magnitude = log_bucket(parse_double(value), 3)
    normalized = regexp_replace(lower(value), "[0-9]+", "0")
    return pmod(
        when(isnotnull(magnitude), xxhash64(magnitude)).otherwise(xxhash64(normalized)),
        ANSWER_PATTERN_BUCKETS,
    )


def _answer_overlap_scores(
    records_df: DataFrame, headers: WaveHeaders, columns_df: DataFrame
) -> DataFrame:
    """Score the answer overlap between each unknown column and each field, using the best-matching wave.

    Uses Morisita's index: the probability that an answer from each side has the same pattern, relative to
    that probability within each side. It does not penalize small files for lacking a field's rare answers.
    """
    valid_df = validate_records(records_df, headers).filter(
        isnotnull("width") & isnull("fault")
    )
    counts_df = (
        explode_values(valid_df)
        .groupBy(*_COLUMN_KEY, _answer_pattern(col("value")).alias("kind"))
        .count()
    )
    # Prevent a broadcast: Spark underestimates exploded tables, and this one grows with the number of files.
    counts_df = checkpoint(
        counts_df.join(
            columns_df.select(*_COLUMN_KEY, "wave", "known_field").hint("merge"),
            _COLUMN_KEY,
        )
    )

    known_groups = counts_df.filter(isnotnull("known_field")).groupBy(
        "wave", col("known_field").alias("field"), "kind"
    )
    profile = struct(
        "wave",
        "field",
        col("share").alias("field_share"),
        col("sameness").alias("field_sameness"),
    )
    fields_by_pattern_df = (
        _pattern_distributions(
            known_groups.agg(F.sum("count").alias("count")), ["wave", "field"]
        )
        .groupBy("kind")
        .agg(collect_list(profile).alias("fields"))
    )
    unknown_df = _pattern_distributions(
        counts_df.filter(isnull("known_field")), _COLUMN_KEY
    )
    overlap = (
        2
        * F.sum(col("share") * col("field_share"))
        / F.max(col("sameness") + col("field_sameness"))
    )
    return (
        join_lookup(
            unknown_df,
            fields_by_pattern_df,
            ["kind"],
            spread_by=_COLUMN_KEY,
            how="inner",
        )
        .select(*_COLUMN_KEY, "share", "sameness", inline("fields"))
        .groupBy(*_COLUMN_KEY, "field", "wave")
        .agg(least(overlap, lit(1.0)).alias("overlap"))
        .groupBy(*_COLUMN_KEY, "field")
        .agg(F.max("overlap").alias("answer_score"))
    )


def _pattern_distributions(counts_df: DataFrame, by: list[str]) -> DataFrame:
    """Add each pattern's ``share`` of its group and the group's Simpson index (``sameness``)."""
    # Each window partition has at most ANSWER_PATTERN_BUCKETS rows.
    count = col("count").cast("double")
    window = Window.partitionBy(*by)
    total = F.sum(count).over(window)
    # Add one pair to the numerator and denominator so the probability is always defined and nonzero.
    simpson_index = (F.sum(count * (count - 1)).over(window) + 1) / (
        total * (total - 1) + 1
    )
    return counts_df.withColumns({"share": count / total, "sameness": simpson_index})


def _match_one_to_one(scored_df: DataFrame, n_fields: int) -> DataFrame:
    """Greedily match columns to fields one-to-one within each file, in descending score order."""
    # Other fields can match at most n_fields - 1 columns, so each field only needs its top n_fields candidates.
    rank = row_number().over(
        Window.partitionBy("file_id", "field").orderBy(desc("score"), "column_no")
    )
    candidate = struct(
        (-col("score")).alias("order"),
        "column_no",
        "field",
        "wording_score",
        "answer_score",
        "score",
    )
    per_file_df = (
        scored_df.withColumn("rank", rank)
        .filter(col("rank") <= n_fields)
        .groupBy("file_id")
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
    )

    def add_if_unmatched(matches: Column, pair: Column) -> Column:
        is_unmatched = all_of(
            ~array_contains(matches[key], pair[key]) for key in ("column_no", "field")
        )
        return when(is_unmatched, array_append(matches, pair)).otherwise(matches)

    return per_file_df.select(
        "file_id",
        inline(aggregate("candidates", F.slice("candidates", 1, 0), add_if_unmatched)),
    )
