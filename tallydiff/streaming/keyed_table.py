"""A table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.plans.groups import latest_per_key
from tallydiff.sources.versioned import VersionedTable
from tallydiff.streaming.sinks import write_noop


class KeyedTable:
    """A merge-on-read table: batches write only changed rows, and reads return the latest per key.

    Recent changes are compacted periodically to keep reads cheap. ``day_column``, one of the keys,
    partitions the table so that days that no longer change are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        day_column: str | None = None,
    ):
        self._table = VersionedTable(spark, path, day_column)
        self._keys = list(keys)

    def upsert(self, changes: DataFrame, batch: str) -> None:
        """Write one new row per changed key, unless the batch is already committed.

        ``changes`` is fully consumed either way, so that the streaming query's state advances.
        """
        if batch in self._table:
            write_noop(changes)
            return
        rows = changes.withColumn("version", F.lit(self._table.version))
        self._table.append(rows, batch, self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Keys are unique within a folder, so only days with multiple folders need deduplication.
        """
        partitions = self._table.folders_by_day()
        compacted = [folders[0] for folders in partitions if len(folders) == 1]
        to_merge = [
            folder for folders in partitions if len(folders) > 1 for folder in folders
        ]
        if not to_merge:
            return self._table.read().drop("version")
        rows = self._newest(self._table.read_folders(to_merge))
        if compacted:
            rows = rows.unionByName(self._table.read_folders(compacted))
        return rows.drop("version")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, ["version"])
