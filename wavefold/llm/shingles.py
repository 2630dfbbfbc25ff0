"""Word shingle hashing, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wavefold.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from wavefold.llm.batches import DictionaryEncodedWords

SIGNATURE_LENGTH = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)
_MATRIX_COLUMNS = 4096


def shingle_hashes(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased shingles of ``shingle_size`` words, and the per-text offsets.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = DictionaryEncodedWords.split(texts)
    vocab = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    n_words = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.index]
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return window_hashes(
        padded, concat_ranges(starts[:-1], n_shingles), shingle_size
    ), lengths_to_offsets(n_shingles)


def minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature from ``SIGNATURE_LENGTH`` permutations, keeping 16 bits per minimum.

    Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_LENGTH), np.uint16)
    tokens = hashes.astype(np.uint32) | 1
    permuted = np.empty_like(tokens)
    for position, multiplier in enumerate(_MULTIPLIERS):
        signatures[non_empty, position] = (
            np.minimum.reduceat(
                np.multiply(tokens, multiplier, permuted), offsets[non_empty]
            )
            >> 1
        )
    return signatures.view(np.int16)


def jaccard_matrix(
    hashes: np.ndarray, offsets: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between sets ``row_ids`` and ``column_ids``. Sets must be non-empty."""
    n_sets = len(offsets) - 1
    tokens = np.unique(hashes, return_inverse=True)[1]
    entries = np.sort(tokens * n_sets + np.repeat(np.arange(n_sets), np.diff(offsets)))
    tokens, set_ids = np.divmod(entries[run_offsets(entries)[:-1]], n_sets)
    set_sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(tokens) > 1
    set_ids = set_ids[is_shared[tokens]]
    tokens = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    n_shared = np.count_nonzero(is_shared)
    intersection_sizes = np.zeros((len(row_ids), len(column_ids)))
    for block_start in range(0, n_shared, _MATRIX_COLUMNS):
        block = slice(
            *np.searchsorted(tokens, [block_start, block_start + _MATRIX_COLUMNS])
        )
        membership = np.zeros(
            (n_sets, min(_MATRIX_COLUMNS, n_shared - block_start)), np.float32
        )
        membership[set_ids[block], tokens[block] - block_start] = 1
        intersection_sizes += membership[row_ids] @ membership[column_ids].T
    return intersection_sizes / (
        set_sizes[row_ids, None] + set_sizes[column_ids] - intersection_sizes
    )
