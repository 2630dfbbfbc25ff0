"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from wavefold.cluster import new_scratch_path
from wavefold.llm.jaccard_join import similarity_classes
from wavefold.llm.language_id import identify_languages, train_language_filters
from wavefold.llm.line_dedup import dedup_lines
from wavefold.llm.mixing import MixtureConfig, Weights, sample_mixture
from wavefold.llm.quality import apply_quality_rules
from wavefold.llm.sentence_pieces import round_trip
from wavefold.llm.tables import read_corpus
from wavefold.llm.token_shards import read_token_shards, write_token_shards
from wavefold.llm.tokenizer_files import resolve_tokenizer_path
from wavefold.llm.vector_search import quantize, top_inner_products
from wavefold.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

# Unlisted sources default to the web domain.
MIXTURE_CONFIG = MixtureConfig(
    domain_of_source={f"src{n}": "books" for n in range(10, 16)}
    | {f"src{n}": "academic" for n in range(16, 20)},
    other_domain="web",
    domains=Weights({"web": 0.5, "books": 0.3, "academic": 0.2}),
    languages=Weights({"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, other=0.02),
    max_epochs=2,
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed, along with the removed line numbers."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as compressed token ids to the new directory ``output_dir``, then read back a summary."""
    output_dir = output_dir or new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus using ``MIXTURE_CONFIG``, returning one row per sampled document and epoch."""
    mixture = sample_mixture(read_corpus(spark, data_dir), MIXTURE_CONFIG)
    return mixture.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens", "leaf_budget"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, cleaned text and pass/fail flag."""
    return apply_quality_rules(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")


QUALITY_METRICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM tokens WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 others by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents (``held_out``) is excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return similarity_classes(read_corpus(spark, data_dir))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the text decoded from them."""
    return round_trip(
        read_corpus(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
