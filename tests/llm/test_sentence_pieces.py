from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import documents, random_sentence, with_conflicting_columns
from tests.support import collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.piece_model import PieceModel
from wavefold.llm.queries import PIECE_MODEL, piece_round_trips
from wavefold.llm.sentence_pieces import decode, decode_ids, encode, encode_texts
from wavefold.llm.tokenizer_files import resolve_tokenizer_path
from wavefold.sources.tables import read_table

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
MODEL = PieceModel(MODEL_PATH.read_bytes())
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_PATH))

FRAGMENTS = [
    *" \n\t▁a=😀\x00�",
    "  ",
    " " * 17,
    "the",
    "ing",
    "--",
    "<s>",
    "<0x41>",
    "日本",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        TEXTS | st.builds(str.__mul__, TEXTS, st.just(130)), min_size=1, max_size=4
    )
)
def test_encoding_matches_reference_tokenizer(texts):
    ids, offsets = encode_texts(MODEL, pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        REFERENCE_PROCESSOR.encode(text) for text in texts
    ]
    assert decode_ids(MODEL, ids, offsets) == [
        REFERENCE_PROCESSOR.decode(REFERENCE_PROCESSOR.encode(text)) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 2)
        | st.integers(0, 280)
        | st.integers(0, 31_999)
        | st.just(REFERENCE_PROCESSOR["▁"]),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ids):
    assert decode_ids(MODEL, np.array(ids), np.array([0, len(ids)])) == [
        REFERENCE_PROCESSOR.decode(ids)
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_sentence(1, 50_000)),
        (5, "a" * 100_000),
    ]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows), "ids"), MODEL_PATH
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, REFERENCE_PROCESSOR.encode(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(decode(encoded_df, MODEL_PATH)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encode(documents(spark, []), MODEL_PATH).count() == 0


def test_decoding_ignores_null_ids(spark):
    encoded_df = create_local_df(
        spark,
        [(1, None), (2, [None, *REFERENCE_PROCESSOR.encode("x")])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_rows(decode(encoded_df, MODEL_PATH)) == [(1, ""), (2, "x")]


def test_rejects_non_bpe_models():
    unigram_trainer_spec = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(MODEL_PATH.read_bytes() + unigram_trainer_spec)


def test_query_matches_reference_tokenizer(spark, small_data):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    ):
        ids = REFERENCE_PROCESSOR.encode(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(piece_round_trips(spark, small_data)) == expected
