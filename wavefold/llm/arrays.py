"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

import numpy as np

# An odd constant near 2**64 divided by the golden ratio, used as a polynomial hash multiplier and seed increment.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the segments at ``indices``, in that order."""
    lengths = np.diff(offsets)[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    values: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``window_size`` uint64 values beginning at each index in ``starts``."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return mix64(hashes[starts])
