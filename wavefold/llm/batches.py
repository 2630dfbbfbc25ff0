"""Run vectorised Python over a table in slices of bounded size, and take the texts of a slice apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavefold.cluster import distribute_package
from wavefold.llm.arrays import lengths_to_offsets, run_offsets

# Working arrays take some tens of bytes per byte of text, so this keeps a worker within a few hundred MB.
SLICE_BYTES = 3 * 1024 * 1024

_SIZE_COLUMN = "_size"


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: Column,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to runs of consecutive rows whose ``size`` adds up to about ``slice_size`` at most.

    It returns one array or list for each column of ``schema``. A slice is never empty, and a row is never cut.
    """
    distribute_package(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_batch_by_size(batch, slice_size):
                yield pa.record_batch(list(function(rows)), schema=fields)

    return df.withColumn(_SIZE_COLUMN, greatest(size, lit(1))).mapInArrow(run, struct)


def _split_batch_by_size(
    batch: pa.RecordBatch, slice_size: int
) -> Iterator[pa.RecordBatch]:
    before = lengths_to_offsets(batch[_SIZE_COLUMN].to_numpy())
    n_slices = -(-before[-1] // slice_size)
    for start, stop in pairwise(run_offsets(before[:-1] * n_slices // before[-1])):
        yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The words of some texts. Work on a word is done once, in ``distinct``, and handed out through ``index``."""

    distinct: pa.StringArray
    index: np.ndarray
    """For every word of every text, its place in ``distinct``."""
    offsets: np.ndarray
    """Where each text's words start in ``index``."""

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> DictionaryEncodedWords:
        """From all words in order, and the offsets of their texts."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    @classmethod
    def split(cls, texts: pa.StringArray) -> DictionaryEncodedWords:
        """Cut texts, none of them null, at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        words = cls.of(parts.values, parts.offsets.to_numpy())
        real = words.index != pc.index(words.distinct, "").as_py()
        return cls(
            words.distinct, words.index[real], lengths_to_offsets(real)[words.offsets]
        )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, end to end, and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(utf8: np.ndarray) -> np.ndarray:
    """The characters that the bytes encode."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One byte string for each segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """One list for each segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The items of the lists, end to end, and their offsets. A null list counts as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
