from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_sentence, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tests.support import settings as spark_settings
from wavefold.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from wavefold.llm.queries import END_ID, WORD_TOKENIZER, stored_token_ids
from wavefold.llm.text_encoder import TextEncoder
from wavefold.llm.token_shards import read_token_shards, write_token_shards
from wavefold.llm.tokenizer_files import resolve_tokenizer_path
from wavefold.sources.tables import read_table


def brute_force_token_records(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 12)
        )
    ),
    st.data(),
)
def test_compression_round_trips_any_token_range(phrase_counts, data):
    ids = [token for phrase, count in phrase_counts for token in phrase * count]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    assert all(
        n < MIN_PAIR_COUNT
        for (a, b), n in Counter(pairwise(grammar.sequence)).items()
        if a != b
    )


@pytest.mark.parametrize("cache_bytes", [0, 10**6])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, cache_bytes):
    monkeypatch.setattr("wavefold.llm.text_encoder.MAX_CACHE_BYTES", cache_bytes)
    tokenizer_json = resolve_tokenizer_path(WORD_TOKENIZER).read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from([*" \n.,!'sAÉßİΣ7", "<|endoftext|>"]) | st.characters(
        max_codepoint=0x36F
    )

    @settings(deadline=None, max_examples=300)
    @given(st.text() | st.lists(fragments).map("".join))
    def assert_encodings_match(text):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


@pytest.mark.parametrize("ids", [np.zeros(100_000), np.tile(np.arange(500), 200)])
def test_repetitive_input_has_high_compression_ratio(ids):
    assert len(compress(ids).to_bytes()) < len(ids) / 30


@pytest.mark.parametrize("tokenizer_name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_name):
    edge_case_text = " It'S  ΣΑΣ e ́ x y\x1cz\r\n<|endoftext|>12 日本😀 "
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, edge_case_text),
        (3, edge_case_text),
        (4, random_sentence(0, 20_000)),
    ]
    rows += [(n, random_sentence(n % 7, 30)) for n in range(10, 90)]
    docs = with_conflicting_columns(documents(spark, reversed(rows)), "start")
    path = str(tmp_path / "store")
    with spark_settings(spark, LARGE_DATA_CONF):
        write_token_shards(
            docs, path, resolve_tokenizer_path(tokenizer_name), END_ID, shard_bytes=1000
        )
        expected = list(brute_force_token_records(rows, tokenizer_name))
        assert collect_sorted_rows(read_token_shards(spark, path)) == expected
    assert collect_sorted_rows(read_token_shards(spark, path, (2, 31))) == [
        row for row in expected[1:] if 2 <= row[0] <= 31
    ]
    doc_ids_by_shard = [
        ids
        for file in sorted(tmp_path.glob("store/*.parquet"))
        for ids in pq.read_table(file)["doc_ids"]
    ]
    assert [doc_id for ids in doc_ids_by_shard for doc_id in ids.as_py()] == [
        doc_id for doc_id, _ in rows
    ]


def test_handles_empty_input(spark, tmp_path):
    write_token_shards(
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    assert read_token_shards(spark, str(tmp_path / "store")).count() == 0


def test_query_matches_reference_tokenizer(spark, small_data):
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in brute_force_token_records(rows, WORD_TOKENIZER)
    ]
    assert collect_sorted_rows(stored_token_ids(spark, small_data)) == expected
