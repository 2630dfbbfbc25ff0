from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import random_sentence, with_conflicting_columns
from tests.support import collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.queries import PIECE_MODEL
from wavefold.llm.sentence_pieces import decode
from wavefold.llm.tokenizer_files import resolve_tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, data_dir, rows):
    docs = create_local_df(
        spark, [(doc_id, text, None, None, None) for doc_id, text in rows], SCHEMA
    )
    with_conflicting_columns(docs, "kept", "epoch").coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_applies_all_stages_end_to_end(spark, tmp_path):
    base_text = random_sentence(1, 200)
    passage = random_sentence(2, 60)
    unique_text = random_sentence(3, 70)
    long_text = random_sentence(4, 30_000)
    rows = [
        (None, random_sentence(5, 60)),
        (1, f"{base_text}\nHome | News | Sport"),
        (2, None),
        (3, ""),
        (4, "BUY!! " * 99),
    ]
    rows += [
        (5, base_text),
        (6, base_text.replace(" ", " changed ", 1)),
        (7, passage),
        (7, passage),
        (8, f"{unique_text}\n{passage}"),
    ]
    encoded_df = run_pipeline(spark, tmp_path, [*rows, (9, long_text)])

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == create_local_df(spark, [], SCHEMA).dtypes for df in stage_dfs
    )
    assert all(
        df.filter("n_chars = length(text)").count() == df.count() for df in stage_dfs
    )
    doc_ids_by_stage = [
        [row[0] for row in collect_sorted_rows(df)] for df in stage_dfs[:3]
    ]
    assert doc_ids_by_stage == [
        [None, 1, 5, 6, 7, 7, 8, 9],
        [None, 1, 6, 7, 7, 8, 9],
        [None, 1, 7, 8, 9],
    ]
    expected = [rows[0], (1, base_text), (7, passage), (8, unique_text), (9, long_text)]
    assert (
        collect_sorted_rows(decode(encoded_df, resolve_tokenizer_path(PIECE_MODEL)))
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
