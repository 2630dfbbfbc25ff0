"""Store a corpus as grammar-compressed token ids, and read back all documents or a range of them.

The store is a directory of Parquet files whose names sort in document order. Each row is a shard: a few
megabytes of consecutive documents that are compressed together and can be decoded independently. Its columns are:

- ``shard``: a shard id that increases with the document ids;
- ``n_ids``, ``first_doc_id``, ``last_doc_id``: token count and document id range, used for data skipping;
- ``doc_ids``, ``doc_offsets``: the document ids and their token offsets;
- ``grammar``: the rules, their expansion lengths and the remaining sequence (``Grammar.to_bytes``).
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from wavefold.llm.batches import SLICE_BYTES, binary_array, map_slices
from wavefold.llm.columns import sanitize_text
from wavefold.llm.grammar import Grammar, compress
from wavefold.llm.text_encoder import TextEncoder
from wavefold.operators.joins import join_lookup
from wavefold.operators.ranking import running_totals

_SHARD_SCHEMA = "n_ids long, first_doc_id long, last_doc_id long, doc_ids array<long>, doc_offsets array<long>, grammar binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Each shard is one large, already compressed value. Small row groups limit how many a reader holds in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

    ``tokenizer_path`` is a JSON file for the tokenizers library; no special tokens are added. A shard holds
    about ``shard_bytes`` of text, or a single larger document.

    Null or empty text is stored as just the EOS token. Rows are not deduplicated. Null ids sort first,
    and texts with the same id are ordered by hash. Other columns are ignored, and empty input produces
    an empty store.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batch: pa.RecordBatch) -> list:
        ids, offsets = _load_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        doc_ids = batch["doc_id"]
        bounds = pc.min_max(doc_ids).as_py()
        shard = (
            len(ids),
            bounds["min"],
            bounds["max"],
            doc_ids.to_pylist(),
            offsets,
            compress(ids).to_bytes(),
        )
        return [[value] for value in shard]

    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = docs.select(
        col("doc_id").cast("long"), sanitize_text()
    ).repartitionByRange(*sort_keys)
    shards = map_slices(
        partitioned.sortWithinPartitions(*sort_keys),
        encode_shard,
        _SHARD_SCHEMA,
        octet_length("text"),
        shard_bytes,
    )
    # The partitions are sorted, so shard ids are deterministic across task retries.
    shards.select(monotonically_increasing_id().alias("shard"), "*").write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_shards(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If the inclusive ``doc_id_range`` is given,
    shards outside it are skipped and only the matching documents are decompressed.
    """
    shards = spark.read.parquet(path)
    shard_offsets = running_totals(
        shards.select("shard", "n_ids"), [], ["shard"], ["n_ids"]
    ).select(
        "shard",
        (col("running_n_ids") - col("n_ids")).alias("start"),
        lit(1).alias("n_rows"),
    )
    if doc_id_range is not None:
        shards = shards.filter(
            (col("last_doc_id") >= doc_id_range[0])
            & (col("first_doc_id") <= doc_id_range[1])
        )

    def decode_shard(shard: pa.RecordBatch) -> list:
        doc_ids = shard["doc_ids"][0].values
        offsets = shard["doc_offsets"][0].values.to_numpy()
        if doc_id_range is not None:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + np.searchsorted(non_null_ids, doc_id_range[0])
            stop = max(
                start,
                doc_ids.null_count
                + np.searchsorted(non_null_ids, doc_id_range[1], "right"),
            )
            doc_ids = doc_ids[start:stop]
            offsets = offsets[start : stop + 1]
        ids = Grammar.from_bytes(shard["grammar"][0].as_py()).expand(
            offsets[0], offsets[-1]
        )
        global_offsets = shard["start"][0].as_py() + offsets[:-1]
        return [
            doc_ids,
            global_offsets,
            np.diff(offsets),
            binary_array(ids, offsets - offsets[0]),
        ]

    with_offsets = join_lookup(
        shards, shard_offsets, ["shard"], ["shard"], "inner", "n_rows"
    )
    return map_slices(
        with_offsets, decode_shard, _DOCUMENT_SCHEMA, lit(1), slice_size=1
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> TextEncoder:
    # Each task has one core, so disable the tokenizer's own multithreading by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
