"""A merge-on-read table with one row per key, where upsert cost scales with the size of the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, regexp_extract, struct

from meshwatch.sources import files
from meshwatch.sources.tables import create_small_df

_MAX_CHANGE_FOLDERS = 256


class KeyedTable:
    """A table stored as a full snapshot in ``snapshots/batch=<id>`` plus later upserts in ``changes/batch=<id>``.

    Changes are compacted into a new snapshot once they reach the last snapshot's size or the folder limit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = keys
        self._written: list[files.OwnedPath] = []

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update or insert rows by key. Idempotent when a batch is retried."""
        paths = self._current()
        if batch_id in paths:
            return
        snapshot_size, *change_sizes = (
            (files.total_size(self._spark, path) for path in paths.values())
            if paths
            else [0]
        )
        if (
            sum(change_sizes) < snapshot_size
            and len(change_sizes) < _MAX_CHANGE_FOLDERS
        ):
            self._write(changes_df, f"changes/batch={batch_id}")
            return
        stale_folders, self._written = self._written, []
        df = (
            changes_df.unionByName(
                self.read().join(changes_df, list(self._keys), "anti")
            )
            if paths
            else changes_df
        )
        self._write(df, f"snapshots/batch={batch_id}")
        for folder in stale_folders:
            folder.remove()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._current()
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *paths.values(), recursiveFileLookup=True
        )
        if len(paths) == 1:
            return df
        batch_id = regexp_extract("_metadata.file_path", r"batch=(\d+)/[^/]*$", 1).cast(
            "bigint"
        )
        latest_row = max_by(struct(*df.columns), batch_id).alias("row")
        return df.groupBy(*self._keys).agg(latest_row).select("row.*")

    def _current(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent changes, keyed by batch ID."""
        snapshots, changes = (
            self._batches(subfolder) for subfolder in ("snapshots", "changes")
        )
        return dict(
            snapshots[-1:] + [change for change in changes if change > snapshots[-1]]
        )

    def _batches(self, subfolder: str) -> list[tuple[int, str]]:
        names = files.children(self._spark, f"{self._folder}/{subfolder}")
        return sorted(
            (int(name.partition("=")[2]), f"{self._folder}/{subfolder}/{name}")
            for name in names
        )

    def _write(self, df: DataFrame, relative_path: str) -> None:
        self._written.append(
            files.create_once(
                self._spark,
                f"{self._folder}/{relative_path}",
                df.hint("rebalance").write.parquet,
            )
        )
