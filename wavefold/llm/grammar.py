"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are replaced by new symbols until no frequent pair remains. Instead of
replacing one pair at a time, each pass replaces every occurrence that is more frequent than the two pairs it
overlaps, so compression takes only tens of vectorised NumPy passes.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wavefold.llm.arrays import lengths_to_offsets, run_offsets

# Storing a rule costs about three symbols, so it must replace at least four pairs to save space.
MIN_PAIR_COUNT = 4

_MAGIC = b"RPR1"
_HEADER = struct.Struct("<4sI")
_ARRAY_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``n_terminals`` are token ids; symbol ``n_terminals + r`` expands to ``left[r], right[r]``."""

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    """The number of token ids each rule expands to."""
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        sizes, offsets = self._sizes, self._offsets
        stop = offsets[-1] if stop is None else stop
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(f"{start}:{stop} is not a range of {offsets[-1]} ids.")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        pos = offsets[first:last] - offsets[first]

        token_ids = np.empty(offsets[last] - offsets[first], "<u4")
        while len(symbols):
            token_ids[pos] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            rule_ids = symbols[nonterminal_idx] - self.n_terminals
            pos = pos[nonterminal_idx]
            left = self.left[rule_ids]
            symbols = np.concatenate([left, self.right[rule_ids]])
            pos = np.concatenate([pos, pos + sizes[left]])
        return token_ids[start - offsets[first] : stop - offsets[first]]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])

    def to_bytes(self) -> bytes:
        """Serialize as ``RPR1``, ``n_terminals``, ``left``, ``right``, ``lengths`` and ``sequence`` (little-endian).

        Each array is stored as a 32-bit length, a one-byte bit width, and its bit planes, least significant
        first, each padded to a byte boundary.
        """
        parts = [_HEADER.pack(_MAGIC, self.n_terminals)]
        for values in (self.left, self.right, self.lengths, self.sequence):
            values = values.astype(np.uint32)
            bit_width = int(values.max(initial=0)).bit_length()
            parts.append(_ARRAY_HEADER.pack(len(values), bit_width))
            parts += [
                np.packbits(values & (1 << bit) != 0, bitorder="little").tobytes()
                for bit in range(bit_width)
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        """Deserialize a grammar written by ``to_bytes``."""
        magic, n_terminals = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("This is not a compressed token shard.")
        arrays, offset = [], _HEADER.size
        for _ in range(4):
            count, bit_width = _ARRAY_HEADER.unpack_from(data, offset)
            offset = offset + _ARRAY_HEADER.size
            plane_bytes = -(-count // 8)
            values = np.zeros(count, np.uint32)
            for bit in range(bit_width):
                plane = np.unpackbits(
                    np.frombuffer(data, np.uint8, plane_bytes, offset),
                    count=count,
                    bitorder="little",
                )
                values |= plane.astype(np.uint32) << bit
                offset += plane_bytes
            arrays.append(values.astype(np.int64))
        return cls(n_terminals, *arrays)


def compress(token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Compress ``token_ids`` until no pair in the grammar's sequence has ``min_count`` non-overlapping occurrences."""
    symbols = token_ids.astype(np.int64)
    n_terminals = int(symbols.max(initial=0)) + 1
    sizes = np.ones(n_terminals, np.int64)
    left = right = np.empty(0, np.int64)
    # Track the left and right symbol positions of each candidate pair. An infrequent pair can never become
    # frequent, nor can any pair derived from it, so it is pruned permanently.
    left_pos = np.arange(max(len(symbols) - 1, 0))
    right_pos = left_pos + 1

    while len(left_pos):
        left_symbols = symbols[left_pos]
        right_symbols = symbols[right_pos]
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        pair_ids, counts = _factorize_with_counts(
            left_symbols * len(sizes) + right_symbols
        )
        overlap_idx = _overlapping_repeats(left_symbols == right_symbols, overlaps_next)
        counts -= np.bincount(pair_ids[overlap_idx], minlength=len(counts))

        priority = _priorities(counts, min_count)[pair_ids]
        is_candidate = priority > 0
        selected_idx = _local_maxima(priority, overlaps_next, overlap_idx)
        is_rule = (
            np.bincount(pair_ids[selected_idx], minlength=len(counts)) >= min_count
        )
        selected_idx = selected_idx[is_rule[pair_ids[selected_idx]]]

        rule_ids = (np.cumsum(is_rule) - 1)[pair_ids[selected_idx]]
        rule_pair_idx = np.empty(np.count_nonzero(is_rule), np.intp)
        rule_pair_idx[rule_ids] = selected_idx
        symbols[left_pos[selected_idx]], symbols[right_pos[selected_idx]] = (
            len(sizes) + rule_ids,
            -1,
        )
        left = np.append(left, left_symbols[rule_pair_idx])
        right = np.append(right, right_symbols[rule_pair_idx])
        sizes = np.append(
            sizes,
            sizes[left_symbols[rule_pair_idx]] + sizes[right_symbols[rule_pair_idx]],
        )

        predecessor_idx = selected_idx[overlaps_next[selected_idx]]
        left_pos[predecessor_idx + 1] = left_pos[predecessor_idx]
        is_candidate[selected_idx] = False
        remaining_idx = np.flatnonzero(is_candidate)
        left_pos = left_pos[remaining_idx]
        right_pos = right_pos[remaining_idx]
    return Grammar(n_terminals, left, right, sizes[n_terminals:], symbols[symbols >= 0])


def _factorize_with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index among the sorted distinct keys, and the count of each distinct key."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)[1:]
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    counts = np.diff(run_offsets(packed >> index_bits))
    codes = np.empty(len(keys), np.int32)
    codes[packed & ((1 << index_bits) - 1)] = np.repeat(
        np.arange(len(counts), dtype=np.int32), counts
    )
    return codes, counts


def _overlapping_repeats(
    is_repeat: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the index of every second pair in a run of one symbol, so that ``aa`` is counted once in ``aaa``."""
    repeat_idx = np.flatnonzero(is_repeat)
    continues_run = (np.diff(repeat_idx, prepend=-2) == 1) & overlaps_next[
        repeat_idx - 1
    ]
    run_starts = np.maximum.accumulate(np.where(continues_run, 0, repeat_idx))
    return repeat_idx[(repeat_idx - run_starts) % 2 == 1]


def _priorities(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Score pairs by count, or 0 if infrequent. Breaking ties by hash spreads replacements across a long repeat."""
    tiebreakers = np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF
    return np.where(counts >= min_count, counts << 32 | tiebreakers, 0)


def _local_maxima(
    priority: np.ndarray, overlaps_next: np.ndarray, overlap_idx: np.ndarray
) -> np.ndarray:
    """Find frequent pairs that outrank those they overlap. The top pair always does, which guarantees progress."""
    priority[overlap_idx] = 0
    is_local_max = priority > 0
    is_disjoint = ~overlaps_next[:-1]
    is_local_max[:-1] &= is_disjoint | (priority[:-1] > priority[1:])
    is_local_max[1:] &= is_disjoint | (priority[1:] > priority[:-1])
    return np.flatnonzero(is_local_max)
