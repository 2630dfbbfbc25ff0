"""Vectorized SentencePiece BPE encoding and decoding that match the sentencepiece library's output.

Pieces never span words, so all distinct words in a batch slice are processed together in one flat array. Each
pass merges the highest-priority pair in every word, breaking ties leftmost first, and drops finished words.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_size, col, octet_length

from wavefold.llm.arrays import lengths_to_offsets, concat_ranges, take_segments
from wavefold.llm.batches import (
    DictionaryEncodedWords,
    binary_array,
    code_points,
    flatten,
    list_array,
    map_slices,
    utf8_bytes,
)
from wavefold.llm.columns import sanitize_text
from wavefold.llm.piece_model import CONTROL_BYTE, SPACE_MARK, PieceModel

# Vectorized merging takes one pass per merge. For longer words, a priority queue is faster and keeps the merge order.
MAX_VECTORISED_WORD = 256

# Python's "surrogateescape" turns each invalid byte into one of these code points.
_INVALID_BYTES = {
    0xDC00 + byte: "" if byte == CONTROL_BYTE else "�" for byte in range(0x80, 0x100)
}


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenize each ``text`` without truncation or BOS/EOS tokens, returning ``doc_id`` and ``ids``.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``; other columns are
    ignored. Null or empty text produces no token ids.
    """

    def encode_batch(model: PieceModel, texts: pa.StringArray) -> list:
        return [list_array(*encode_texts(model, texts))]

    return _map_with_model(
        docs,
        sanitize_text(),
        octet_length("value"),
        model_path,
        encode_batch,
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Null arrays decode to empty text, null token ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id raises an error.
    """

    def decode_batch(model: PieceModel, id_lists: pa.ListArray) -> list:
        ids, offsets = flatten(id_lists)
        return [decode_ids(model, ids.to_numpy(), offsets)]

    ids = array_compact(col("ids").cast("array<int>"))
    return _map_with_model(
        encoded_df,
        ids,
        4 * array_size("value"),
        model_path,
        decode_batch,
        "decoded string",
    )


def round_trip(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode and decode in one step, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    The decoded text equals the input, except that a literal ``▁`` becomes a space.
    """

    def round_trip_batch(model: PieceModel, texts: pa.StringArray) -> list:
        ids, offsets = encode_texts(model, texts)
        return [list_array(ids, offsets), decode_ids(model, ids, offsets)]

    return _map_with_model(
        docs,
        sanitize_text(),
        octet_length("value"),
        model_path,
        round_trip_batch,
        "ids array<int>, decoded string",
    )


def _map_with_model(
    df: DataFrame,
    value: Column,
    size: Column,
    model_path: str | Path,
    batch_fn: Callable[[PieceModel, pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    model_file = Path(model_path).read_bytes()
    _load_model(
        model_file
    )  # Fail fast on an unsupported model, before any task starts.
    model_broadcast = df.sparkSession.sparkContext.broadcast(model_file)

    def process_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *batch_fn(_load_model(model_broadcast.value), batch["value"]),
        ]

    input_df = df.select(col("doc_id").cast("long"), value.alias("value"))
    return map_slices(input_df, process_batch, f"doc_id long, {schema}", size)


@lru_cache(maxsize=2)
def _load_model(model_file: bytes) -> PieceModel:
    return PieceModel(model_file)


def encode_texts(
    model: PieceModel, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
    )

    # A word is a run of spaces followed by a run of non-space characters.
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = DictionaryEncodedWords.of(
        binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )

    ids, word_offsets = take_segments(
        *_encode_words(model, words.distinct), words.index
    )
    return ids, word_offsets[words.offsets]


def _encode_words(
    model: PieceModel, words: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(words)
    is_first_byte = data & 0xC0 != 0x80
    char_starts = np.flatnonzero(is_first_byte)
    symbols = model.character_ids[code_points(data)]

    # Also split at boundaries that no piece can span, to keep words short in scripts without spaces.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~model.can_touch(symbols[:-1], symbols[1:])
    is_boundary[lengths_to_offsets(is_first_byte)[offsets]] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)

    pieces = np.empty_like(symbols)
    is_short = lengths <= MAX_VECTORISED_WORD
    positions = concat_ranges(starts[is_short], lengths[is_short])
    pieces[positions] = _merge_words(model, symbols[positions], lengths[is_short])
    for start, stop in zip(starts[~is_short], boundaries[1:][~is_short], strict=True):
        pieces[start:stop] = _merge_long_word(model, symbols[start:stop].tolist())

    # Store each piece id at its first byte. Out-of-vocabulary characters fall back to one id per byte.
    ids = np.full(len(data), model.none, np.int32)
    ids[char_starts] = pieces
    needs_fallback = np.repeat(
        symbols == model.none, np.diff(char_starts, append=len(data))
    )
    ids[needs_fallback] = model.byte_ids[data[needs_fallback]]
    has_token = ids != model.none
    return ids[has_token], lengths_to_offsets(has_token)[offsets]


def _merge_words(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply BPE merges and return the id of the final piece starting at each position, or ``model.none``."""
    pieces = np.full_like(symbols, model.none)
    original_positions = np.arange(len(symbols), dtype=np.int32)
    offsets = lengths_to_offsets(lengths)
    # The piece that would result from merging each symbol with the next one in the same word.
    candidates = np.full_like(symbols, model.none)
    candidates[:-1] = model.merged(symbols[:-1], symbols[1:])
    candidates[offsets[1:] - 1] = model.none

    while len(lengths):
        best_merges = np.minimum.reduceat(
            model.ranks[candidates] << 32 | np.arange(len(symbols)), offsets[:-1]
        )
        is_active = best_merges >> 32 != model.none
        keep_mask = np.repeat(is_active, lengths)
        finished = np.flatnonzero(~keep_mask)
        pieces[original_positions[finished]] = symbols[finished]

        merge_positions = best_merges[is_active] & 0xFFFFFFFF
        symbols[merge_positions] = candidates[merge_positions]
        keep_mask[merge_positions + 1] = False
        remaining = np.flatnonzero(keep_mask)
        symbols = symbols[remaining]
        candidates = candidates[remaining]
        original_positions = original_positions[remaining]

        index_in_word = merge_positions - offsets[:-1][is_active]
        lengths = lengths[is_active] - 1
        offsets = lengths_to_offsets(lengths)
        merge_positions = offsets[:-1] + index_in_word
        candidates[merge_positions] = model.none
        changed = np.concatenate(
            [
                merge_positions[index_in_word > 0] - 1,
                merge_positions[index_in_word < lengths - 1],
            ]
        )
        candidates[changed] = model.merged(symbols[changed], symbols[changed + 1])
    return pieces


def _merge_long_word(model: PieceModel, symbols: list[int]) -> list[int]:
    """Apply the same merges as ``_merge_words`` to a single word, using a priority queue over a linked list."""
    end = len(symbols)
    next_index = list(range(1, end + 2))
    prev_index = list(range(-1, end))
    queue: list[tuple[int, int, int, int]] = []

    def push_candidate(left: int) -> None:
        if (
            left >= 0
            and (right := next_index[left]) < end
            and (symbols[left], symbols[right]) in model.merges
        ):
            piece = model.merges[symbols[left], symbols[right]]
            heapq.heappush(queue, (model.ranks.item(piece), left, right, piece))

    for position in range(end):
        push_candidate(position)
    while queue:
        _, left, right, piece = heapq.heappop(queue)
        if model.merges.get((symbols[left], symbols[right])) == piece:
            symbols[left], symbols[right] = piece, model.none
            next_index[left] = next_index[right]
            prev_index[next_index[right]] = left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols


def decode_ids(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Decode each segment of ``ids``, delimited by ``offsets``, to text."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.none:
        raise ValueError(f"Ids must lie between 0 and {model.none - 1}.")
    data, byte_offsets = take_segments(model.surfaces, model.surface_offsets, ids)
    is_text_token = ~model.is_control[ids]
    # Strip the leading space added during encoding.
    has_prefix = np.append(model.opens_word[ids[is_text_token]], False)[
        lengths_to_offsets(is_text_token)[offsets[:-1]]
    ]
    return [
        _decode_utf8_lenient(data[start:stop].tobytes()).removeprefix(
            " " if prefixed else ""
        )
        for (start, stop), prefixed in zip(
            pairwise(byte_offsets[offsets]), has_prefix, strict=True
        )
    ]


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
