"""Identify languages with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
stored with one bit per language in every cell, so the AND of an n-gram's cells is the bitmask of all languages
that contain it. The predicted language is the one whose bit is set most often, after correcting each count
for the false-positive rate of that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    octet_length,
    shiftrightunsigned,
)

from wavefold.cluster import checkpoint, collect_at_most, create_local_df
from wavefold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from wavefold.llm.batches import (
    DictionaryEncodedWords,
    code_points,
    map_slices,
    utf8_bytes,
)
from wavefold.llm.columns import sanitize_text

UNDETERMINED = "und"

# Exceeds the number of written languages. With the default cell count, a model takes 128 KB per language.
MAX_LANGUAGES = 4096


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection thresholds and Bloom filter parameters."""

    orders: tuple[int, ...] = (2, 3, 4)
    min_frequency: float = 5e-6
    """Minimum relative frequency of an n-gram in its language. Also bounds the number of n-grams per filter."""
    min_dominance: float = 0.3
    """Minimum ratio of that frequency to the n-gram's highest in any language. Excludes quoted foreign text."""
    n_cells: int = 2**20
    n_hashes: int = 3


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Language ``i`` is bit ``i % 8`` of the cells in ``planes[i // 8]``."""

    design: FilterConfig
    languages: tuple[str, ...]
    """Sorted by amount of training text, descending."""
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false-positive rate of each language's Bloom filter."""
        set_bits = [
            np.count_nonzero(self.planes[i // 8] & 1 << i % 8)
            for i in range(len(self.languages))
        ]
        return (np.array(set_bits) / self.design.n_cells) ** self.design.n_hashes


def train_language_filters(
    docs: DataFrame, config: FilterConfig = FilterConfig()
) -> LanguageFilters:
    """Train on the full ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

    Texts without letters are ignored; if no others remain, the model has no languages. Only the filter cells
    are collected to the driver, and their number is bounded regardless of corpus size.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    )
    partial_counts = map_slices(
        labelled,
        lambda batch: _count_ngrams(batch, config),
        "lang string, ngram long, n long",
        octet_length("text"),
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = collect_at_most(
        counts.groupBy("lang").agg(F.sum("n").alias("total")),
        MAX_LANGUAGES,
        "languages",
    )
    totals.sort(key=lambda row: (-row.total, row.lang))
    language_rows = [
        (row.lang, row.total, i // 8, 1 << i % 8) for i, row in enumerate(totals)
    ]
    languages = create_local_df(
        docs.sparkSession, language_rows, "lang string, total long, plane int, bit int"
    )

    frequency = col("n") / col("total")
    low = col("ngram").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("ngram", 32)
    probes = array(
        *(
            (low + i * high).bitwiseAND(0xFFFFFFFF) % config.n_cells
            for i in range(config.n_hashes)
        )
    )
    cells = (
        counts.join(broadcast(languages), "lang")
        .filter(frequency >= config.min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency >= config.min_dominance * col("highest"))
        .select("plane", "bit", explode(probes).alias("cell"))
        .groupBy("plane", "cell")
        .agg(bit_or("bit").alias("mask"))
        .toArrow()
    )
    planes = np.zeros((-(-len(totals) // 8), config.n_cells), np.uint8)
    planes[cells["plane"].to_numpy(), cells["cell"].to_numpy()] = cells[
        "mask"
    ].to_numpy()
    return LanguageFilters(config, tuple(row.lang for row in totals), planes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, predicted from its full ``text`` alone.

    The score, from 0 to 1, estimates the fraction of the text's n-grams that belong to the language. Ties go
    to the language with more training text. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model has no languages. Duplicate rows and null ids are processed like any other row.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    fp_rates = filters.false_positive_rates()

    def predict_batch(batch: pa.RecordBatch) -> list:
        model = broadcast_filters.value
        hits, n_ngrams = _count_hits(batch["text"], model)
        # Correct for false positives: solve hit_rate = s + fp_rate * (1 - s) for the true fraction s.
        fractions = (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        fractions = np.column_stack([fractions, np.where(has_letter, -np.inf, np.inf)])
        best = fractions.argmax(axis=1)
        scores = np.where(
            best < len(model.languages), fractions.max(axis=1).clip(0, 1), 0.0
        )
        return [
            batch["doc_id"],
            pa.array([*model.languages, UNDETERMINED]).take(best),
            scores,
        ]

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return map_slices(
        texts,
        predict_batch,
        "doc_id long, lang_pred string, score double",
        octet_length("text"),
    )


def _hash_ngrams(
    words: pa.StringArray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-word counts for each order, using each word's lowercased, space-padded letters."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )
    lengths = pc.utf8_length(letters).to_numpy().astype(np.int64) + 2
    characters = code_points(
        utf8_bytes(pc.binary_join_element_wise(" ", letters, " ", ""))[0]
    ).astype(np.uint64)
    for order in orders:
        ngrams_per_word = np.where(lengths > 2, np.maximum(lengths - order + 1, 0), 0)
        yield window_hashes(
            characters,
            concat_ranges(lengths_to_offsets(lengths)[:-1], ngrams_per_word),
            order,
        ), ngrams_per_word


def _count_ngrams(batch: pa.RecordBatch, config: FilterConfig) -> list[pa.Array]:
    partial_counts = []
    for language in batch["lang"].unique():
        words = DictionaryEncodedWords.split(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        word_counts = np.bincount(words.index, minlength=len(words.distinct))
        for hashes, ngrams_per_word in _hash_ngrams(words.distinct, config.orders):
            weighted = pa.table(
                {
                    "ngram": hashes.view(np.int64),
                    "n": np.repeat(word_counts, ngrams_per_word),
                }
            )
            ngram_counts = weighted.group_by("ngram", use_threads=False).aggregate(
                [("n", "sum")]
            )
            partial_counts.append(
                ngram_counts.append_column(
                    "lang", pa.repeat(language, ngram_counts.num_rows)
                )
            )
    counts = pa.concat_tables(partial_counts)
    return [counts[name].combine_chunks() for name in ("lang", "ngram", "n_sum")]


def _count_hits(
    texts: pa.StringArray, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hits per language and its total n-gram count."""
    config = filters.design
    words = DictionaryEncodedWords.split(texts)
    hits = np.zeros((len(texts), len(filters.languages)))
    n_ngrams = np.zeros(len(texts))
    for hashes, ngrams_per_word in _hash_ngrams(words.distinct, config.orders):
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(
            np.uint32
        )
        probes = [(low + i * high) % config.n_cells for i in range(config.n_hashes)]
        offsets = lengths_to_offsets(ngrams_per_word)
        n_ngrams += segment_sums(ngrams_per_word[words.index], words.offsets)
        for plane_index, plane in enumerate(filters.planes):
            masks = np.bitwise_and.reduce([plane.take(cells) for cells in probes])
            for bit in range(min(8, len(filters.languages) - 8 * plane_index)):
                hits_per_word = segment_sums(masks >> bit & 1, offsets)
                hits[:, 8 * plane_index + bit] += segment_sums(
                    hits_per_word[words.index], words.offsets
                )
    return hits, n_ngrams
