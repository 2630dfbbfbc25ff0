"""Encode text with the tokenizers library, caching token ids per word to avoid repeated work."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wavefold.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    take_segments,
)
from wavefold.llm.batches import DictionaryEncodedWords, binary_array, utf8_bytes
from wavefold.llm.columns import WHITE_SPACE

MAX_CACHE_BYTES = 96 * 1024 * 1024

_CACHE_SLOT_BITS = 23
_BATCH_TEXTS, _STEMS_PER_TEXT = 256, 64

# Latin-1 letters, whose category and lowercase mapping are stable across Unicode versions, and sentence punctuation.
_STEM = r"[A-Za-zÀ-ÖØ-öø-ÿ]+"
_MARKS = ".,;:!?"

# The concatenated token ids of a batch of texts, and the offsets of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Caching encoder that returns the same token ids as encoding each full text without special tokens.

    The tokenizer spends most of its time on repeated words, so if it discards whitespace, texts are encoded word
    by word from a cache. If it is also case-insensitive, splits on punctuation and uses an end-of-word suffix,
    ``Word,`` is looked up as the stem ``word`` and ``,``. Each property is verified on sample inputs before use.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache()

        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            not set("".join(added_tokens)) & set(WHITE_SPACE)
            and self._drops_white_space()
        )
        self._by_stem = (
            not any(re.match(f"{_STEM}|[{_MARKS}]", token) for token in added_tokens)
            and self._parts_stems()
        )

    def encode(self, texts: pa.StringArray) -> Encoded:
        """Return the token ids and offsets for ``texts``, which must not contain nulls."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        if self._cache.n_bytes > MAX_CACHE_BYTES:
            self._cache = _WordCache()
        cache = self._cache
        words = DictionaryEncodedWords.split(texts)

        stems = pc.ascii_rtrim(words.distinct, _MARKS)
        use_stem = (
            pc.match_substring_regex(stems, f"^{_STEM}$").to_numpy(zero_copy_only=False)
            & self._by_stem
        )
        stems = stems.filter(use_stem)
        entry_ids = np.zeros((len(use_stem), 2), np.intp)
        entry_ids[use_stem, 0] = cache.entries(pc.utf8_lower(stems), self._encode_stems)
        entry_ids[use_stem, 1] = cache.entries(
            _strip_prefixes(words.distinct.filter(use_stem), stems), self._encode_each
        )
        entry_ids[~use_stem, 0] = cache.entries(
            words.distinct.filter(~use_stem), self._encode_each
        )

        ids, entry_offsets = take_segments(cache.ids, cache.offsets, entry_ids.ravel())
        ids, word_offsets = take_segments(ids, entry_offsets[::2], words.index)
        return ids, word_offsets[words.offsets]

    def _encode_stems(self, stems: list[str]) -> Encoded:
        """Encode stems in space-joined batches, which is much faster, and split the ids at end-of-word tokens."""
        ids, _ = self._encode_each(
            [" ".join(batch) for batch in _batched(stems, _STEMS_PER_TEXT)]
        )
        return ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)

    def _encode_each(self, texts: Sequence[str]) -> Encoded:
        encoded = [
            encoding.ids
            for batch in _batched(texts, _BATCH_TEXTS)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )

    def _drops_white_space(self) -> bool:
        samples = ("a", "Z", "1", ".", "'s", "\N{COMBINING ACUTE ACCENT}", "語")
        return all(
            self._splits(a + space + b, a, b)
            for a, space, b in product(samples, WHITE_SPACE, samples)
        )

    def _parts_stems(self) -> bool:
        stems = [
            f"{chr(code)}a{chr(code)}"
            for code in range(256)
            if re.match(_STEM, chr(code))
        ]
        return all(
            map(np.array_equal, self._encode_stems(stems), self._encode_each(stems))
        ) and all(
            self._splits(stem + punct, stem.lower(), punct)
            for stem, punct in product(stems, _MARKS)
        )

    def _splits(self, text: str, *parts: str) -> bool:
        return np.array_equal(self._encode_each([text])[0], self._encode_each(parts)[0])


class _WordCache:
    """Cache of words and their token ids, stored in flat arrays. Entry 0 is the empty string.

    Each hash table slot points to its most recently inserted entry. Lookups compare the stored word, so a hash
    collision only causes a word to be re-encoded.
    """

    def __init__(self) -> None:
        self.ids = np.empty(0, np.uint32)
        self.offsets = np.zeros(2, np.int64)
        self._words = pa.array([""])
        self._slots = np.zeros(2**_CACHE_SLOT_BITS, np.int32)

    @property
    def n_bytes(self) -> int:
        return self._words.nbytes + self.ids.nbytes + self.offsets.nbytes

    def entries(
        self, words: pa.StringArray, encode: Callable[[list[str]], Encoded]
    ) -> np.ndarray:
        """Return the cache entry index of each word. Cache misses are encoded with ``encode`` and inserted."""
        words = words.dictionary_encode()
        slots = _hash_words(words.dictionary) >> np.uint64(64 - _CACHE_SLOT_BITS)
        entry_ids = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entry_ids), words.dictionary).to_numpy(
            zero_copy_only=False
        )
        if new_words := words.dictionary.filter(is_miss):
            ids, offsets = encode(new_words.to_numpy(zero_copy_only=False).tolist())
            entry_ids[is_miss] = self._slots[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self.ids, self.offsets = np.append(self.ids, ids), np.append(
                self.offsets, len(self.ids) + offsets[1:]
            )
        return entry_ids[words.indices.to_numpy()]


def _hash_words(words: pa.StringArray) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, GOLDEN_GAMMA))
    return mix64(
        np.diff(
            lengths_to_offsets((data * powers[positions]).view(np.int64))[offsets]
        ).view(np.uint64)
    )


def _strip_prefixes(words: pa.StringArray, prefixes: pa.StringArray) -> pa.StringArray:
    """Remove the corresponding prefix from each word."""
    data, offsets = utf8_bytes(words)
    lengths = np.diff(offsets) - pc.binary_length(prefixes).to_numpy()
    return binary_array(
        data[concat_ranges(offsets[1:] - lengths, lengths)], lengths_to_offsets(lengths)
    ).view(pa.string())


def _batched(texts: Sequence[str], size: int) -> list[Sequence[str]]:
    return [texts[start : start + size] for start in range(0, len(texts), size)]
