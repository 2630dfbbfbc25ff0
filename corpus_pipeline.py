"""Convert raw documents to token IDs: filter, deduplicate, sample to target mixture weights and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last return the ``documents`` schema. Extra input
columns are dropped, and empty input produces empty output. See the operators' docstrings for how nulls, very
long texts, ties and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size

from wavefold.cluster import new_scratch_path
from wavefold.llm.columns import trimmed
from wavefold.llm.jaccard_join import drop_near_duplicates
from wavefold.llm.line_dedup import dedup_lines
from wavefold.llm.mixing import sample_mixture
from wavefold.llm.quality import apply_quality_rules
from wavefold.llm.queries import PIECE_MODEL, MIXTURE_CONFIG
from wavefold.llm.sentence_pieces import encode
from wavefold.llm.tables import read_corpus
from wavefold.llm.tokenizer_files import resolve_tokenizer_path
from wavefold.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents and lines that fail the quality rules. Null and empty texts are dropped."""
    return _as_documents(apply_quality_rules(docs).filter("kept"), "clean_text")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences. Drop a document only if this removes all of its words."""
    deduplicated_df = dedup_lines(docs)
    return _as_documents(
        deduplicated_df.filter(
            (col("n_deleted_lines") == 0) | (trimmed(col("text")) != "")
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates or duplicate rows, and all texts without words."""
    return drop_near_duplicates(_as_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample using ``MIXTURE_CONFIG``, with one row per sampled document and epoch. Drop texts without words."""
    return _as_documents(sample_mixture(docs, MIXTURE_CONFIG))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row. Null and empty texts yield no tokens."""
    return encode(docs, resolve_tokenizer_path(PIECE_MODEL)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each as Parquet in ``<output_dir>/<name>``.

    ``output_dir`` must be a new directory. It defaults to a scratch path in the cluster's shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _as_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    n_chars = length(text_col).cast("long").alias("n_chars")
    return df.select("doc_id", col(text_col).alias("text"), "lang", "source", n_chars)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the stages' tables")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.data_dir, args.output)
    encoded_df.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
