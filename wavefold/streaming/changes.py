"""Convert a stream of versions into a changelog of inserts and retractions, so that aggregates reflect edits.

Spark's built-in streaming aggregations can track each response's latest version, but cannot emit the version it
replaced, so this operator manages that state itself. Passing a state entry to Python takes milliseconds however
small it is, so responses are hashed into buckets with one state entry each. A micro-batch of any size then makes
at most one call per bucket, and writes state only for buckets in which a response changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# More buckets reduce the state rewritten per edit; fewer reduce the number of Python calls for a large batch.
NUM_STATE_BUCKETS = 2**14

_NEWEST_FIRST = [("saved_at", "descending"), ("delivery_id", "descending")]
_INT64_MIN = -(2**63)


def latest_version_changelog(
    versions_df: DataFrame, n_slots: int = NUM_STATE_BUCKETS
) -> DataFrame:
    """Return a changelog with ``change`` and all input columns except ``response_id, saved_at, delivery_id``.

    ``change`` is 1 when a version becomes the latest for its response, and -1 when it is superseded.
    Duplicate and stale versions emit no rows. The bucket count ``n_slots`` must not change for a given checkpoint.
    """
    key_exprs = {
        "response_id": col("response_id"),
        "saved_at": unix_micros("saved_at"),
        "delivery_id": col("delivery_id"),
    }
    value_columns = [name for name in versions_df.columns if name not in key_exprs]
    bucket = when(isnull("response_id"), -1).otherwise(
        pmod(xxhash64("response_id"), lit(n_slots))
    )
    # Fill null keys with a sentinel; a single null would make pandas cast the column to float and lose precision.
    non_null_keys = (
        coalesce(expr, lit(_INT64_MIN)).alias(name) for name, expr in key_exprs.items()
    )
    bucketed_df = versions_df.select(
        *non_null_keys, *value_columns, bucket.alias("_slot")
    )
    row_schema = to_arrow_schema(
        bucketed_df.drop("_slot").schema.toNullable(), timestamp_utc=False
    )

    # These functions are nested so that they are serialized with the query and executors need not import them.
    def compute_latest_mask(batch: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the latest row per response. The sort is stable, so ties keep the first row."""
        sort_indices = pc.sort_indices(batch, _NEWEST_FIRST).to_numpy()
        _, first_indices = np.unique(
            batch["response_id"].to_numpy()[sort_indices], return_index=True
        )
        mask = np.zeros(len(batch), bool)
        mask[sort_indices[first_indices]] = True
        return mask

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(compute_latest_mask(batch))

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_batches = []
        for pdf in pdfs:
            batch = pa.record_batch(
                [pa.array(pdf[field.name], field.type) for field in row_schema],
                schema=row_schema,
            )
            new_batches = list(
                deduplicate_batches([pa.concat_batches([*new_batches, batch])])
            )
        state_batches = (
            [pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), row_schema)]
            if state.exists
            else []
        )
        rows = pa.concat_batches([*state_batches, *new_batches])
        is_latest = compute_latest_mask(rows)
        was_latest = np.arange(len(rows)) < sum(map(len, state_batches))
        change = is_latest.astype(np.int32) - was_latest
        if change.any():
            state.update((rows.filter(is_latest).serialize().to_pybytes(),))
            yield rows.select(value_columns).append_column(
                "change", pa.array(change)
            ).filter(change != 0).to_pandas()

    output_schema = bucketed_df.select(*value_columns, lit(1).alias("change")).schema
    # Deduplicate before the shuffle to limit skew from responses with very many versions.
    return (
        bucketed_df.mapInArrow(deduplicate_batches, bucketed_df.schema)
        .groupBy("_slot")
        .applyInPandasWithState(
            update_state,
            output_schema,
            "newest binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
