"""Tables that are loaded incrementally without full rewrites. Loads are idempotent and safe to interrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from wavefold.operators.revisions import get_newer_versions, get_latest_versions
from wavefold.operators.schema import pad_columns, select_columns
from wavefold.sources.storage import StoragePath
from wavefold.sources.versions import VERSIONS_DIR, VersionedFolder

# Ordering columns that determine the latest version of a response.
VERSION_ORDER = ("saved_at", "delivery_id")

# Compact once the deltas reach this fraction of the base table's size, or exceed its file count by this many.
# This bounds write amplification: the rewrite costs a bounded multiple of the merged data.
COMPACTION_RATIO_THRESHOLD = 0.25
COMPACTION_FILE_THRESHOLD = 1_000


class WaveStore:
    """A plain Parquet table, readable by any tool, with one independently loaded and replaced partition per wave."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)

    def load(self, df: DataFrame, wave: int) -> None:
        """Overwrite the partition for ``wave`` with its rows from ``df``, leaving other partitions unchanged."""
        self._folder(wave).write(df.filter(col("wave") == wave).drop("wave"))

    def waves(self) -> list[int]:
        """Return the waves that are fully loaded."""
        names = (self.root / VERSIONS_DIR).names()
        started_waves = [
            int(name.removeprefix("wave="))
            for name in names
            if name.startswith("wave=")
        ]
        return [wave for wave in started_waves if self._folder(wave).exists()]

    def read(self) -> DataFrame:
        """Read all loaded waves. Filters on ``wave`` benefit from partition pruning."""
        paths = [str(self._folder(wave).current()) for wave in self.waves()]
        if not paths:
            raise FileNotFoundError(f"No wave has been loaded into {self.root}.")
        df = self.spark.read.option("basePath", str(self.root)).parquet(*paths)
        return select_columns(
            df, ["wave", *(name for name in df.columns if name != "wave")]
        )

    def _folder(self, wave: int) -> VersionedFolder:
        return VersionedFolder(self.spark, str(self.root), f"wave={wave}")


class ResponseStore:
    """A merge-on-read table of a wave's raw responses, with upserts for late-arriving and edited responses.

    Edits are scattered across a wave, so in-place updates would rewrite it on every merge. Instead, each merge
    appends delta files without reading existing rows, and reads resolve the latest version of each response.
    ``compact`` applies the deltas to the base table at ``<path>/responses``, after which they are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._copy = VersionedFolder(spark, path, "responses")

    def initialize(self, wave_df: DataFrame) -> None:
        """Create the base table from the exported wave if it does not already exist."""
        if not self._copy.exists():
            answer_columns = [name for name in wave_df.columns if name != "response_id"]
            padded_df = pad_columns(
                wave_df, {"delivery_id": "bigint", "saved_at": "timestamp"}
            )
            self._copy.write(
                select_columns(
                    padded_df,
                    ["response_id", "delivery_id", "saved_at", *answer_columns],
                )
            )

    def merge(self, df: DataFrame) -> None:
        """Upsert response versions. Duplicate and stale versions have no effect."""
        schema = self._copy.read().schema
        latest_df = get_latest_versions(
            select_columns(df, schema.names).to(schema), "response_id", VERSION_ORDER
        )
        latest_df.write.mode("append").parquet(str(self._merges()))

    def read(self) -> DataFrame:
        """Return the latest row per response. ``delivery_id`` and ``saved_at`` are null for unedited responses."""
        base_df = self._copy.read()
        delta_path = self._merges()
        if not delta_path.exists():
            return base_df
        delta_df = self.spark.read.schema(base_df.schema).parquet(str(delta_path))
        upserts_df = get_newer_versions(
            delta_df,
            base_df.filter(isnotnull("saved_at")),
            "response_id",
            VERSION_ORDER,
        )
        return base_df.join(upserts_df, "response_id", "left_anti").unionByName(
            upserts_df
        )

    def compact(self) -> None:
        """Apply pending deltas to the base table so that reads become a plain scan again."""
        if self._merges().exists():
            self._copy.write(self.read())

    def compact_if_due(self) -> None:
        """Run ``compact`` if the deltas have reached the size or file count threshold."""
        if self._merges().exists():
            (n_files, n_bytes), (n_base_files, n_base_bytes) = (
                self._merges().usage(),
                self._copy.current().usage(),
            )
            if (
                n_bytes >= COMPACTION_RATIO_THRESHOLD * n_base_bytes
                or n_files >= n_base_files + COMPACTION_FILE_THRESHOLD
            ):
                self.compact()

    def _merges(self) -> StoragePath:
        """Return the path of the pending deltas. It is scoped to the base version, so a new version has none."""
        version_dir = self._copy.version()
        if version_dir is None:
            raise FileNotFoundError("The store has not been initialized.")
        return version_dir / "merges"
