"""A versioned table with atomic batch commits.

Overwriting files in place can lose data if a job fails mid-write. Instead, Spark writes each batch
to a new folder under ``data/``, and a small numbered file under ``commits/`` then records the batch
id and the table's active folders. Readers use the latest commit, so they never see a partial
batch, and a retried job can detect that its batch is already committed.

A table supports one writer at a time. Nothing is ever deleted;
:meth:`VersionedTable.unused_folders` lists the folders that a retention job may remove.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydiff.functions.columns import named
from tallydiff.sources.filesystem import Folder

_DAY = "stored_day"
_PIECE = "_piece"
_FOLDERS_BEFORE_FOLDING = 8


class VersionedTable:
    """A snapshot of the table at ``path`` as of when it is opened, plus this instance's commits.

    ``version`` is the number of committed batches. With ``day_column``, a non-null date or
    timestamp, the table is partitioned by day and a batch reads and rewrites only affected days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._day_column = day_column
        self._format = file_format
        self._log = Folder(spark, f"{path}/commits")
        self.version = self._count_commits()

    def __contains__(self, batch: str) -> bool:
        return self.version_after(batch) is not None

    def version_after(self, batch: str) -> int | None:
        """Return the version created by ``batch``, or None if it has not been committed."""
        if self._log.has(_batch_marker(batch)):
            return int(self._log.read_text(_batch_marker(batch)))
        is_latest = self.version and self._read_commit(self.version)["batch"] == batch
        return self.version if is_latest else None

    @property
    def folders(self) -> list[str]:
        """The active data folders that make up the table, oldest first."""
        return self._read_commit(self.version)["folders"] if self.version else []

    def folders_by_day(self) -> list[list[str]]:
        """Group the active folders by day, oldest first. An unpartitioned table has one group."""
        by_day = defaultdict(list)
        for folder in self.folders:
            by_day[_partition_day(folder)].append(folder)
        return list(by_day.values())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the whole table as of ``version``, which defaults to the current version."""
        if not self.version:
            raise FileNotFoundError(f"No batch has been committed to {self._path}")
        commit = self._read_commit(version or self.version)
        return self._load(commit["folders"], commit)

    def folders_overlapping(self, rows: DataFrame) -> list[str]:
        """Return the active folders for the days in ``rows``, or all of them if unpartitioned."""
        active_folders = self.folders
        if not active_folders or self._day_column is None:
            return active_folders
        days = rows.select(
            F.col(self._day_column).cast("date").cast("string")
        ).distinct()
        # Safe to collect: one small row per calendar day, regardless of batch size.
        partitions = {f"{_DAY}={day}" for (day,) in days.collect()}
        return [
            folder for folder in active_folders if _partition_day(folder) in partitions
        ]

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read a subset of the active folders."""
        return self._load(folders, self._read_commit(self.version))

    def commit(
        self,
        rows: DataFrame,
        batch: str,
        replacing: Collection[str] = (),
        piece: Column | None = None,
    ) -> None:
        """Atomically add ``rows`` and remove the folders in ``replacing`` from the active set.

        Day-partitioned writes use range partitioning on time, so Spark runs the last stage of
        ``rows`` twice to sample the boundaries. If that is expensive, pass ``piece`` to assign each
        row to a shard within its day.
        """
        if batch in self:
            raise ValueError(f"Batch {batch!r} is already in {self._path}")
        folders = sorted(set(self.folders) - set(replacing)) + self._write(rows, piece)
        if self._log.has(_commit_name(self.version + 1)):
            raise RuntimeError(
                f"Another writer changed {self._path}; run batch {batch!r} again"
            )
        # The previous writer may have failed after committing but before writing its batch marker.
        self._mark_newest()
        metadata = {
            "batch": batch,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
        }
        self._log.publish_text(_commit_name(self.version + 1), json.dumps(metadata))
        self.version += 1
        self._mark_newest()

    def append(
        self,
        rows: DataFrame,
        batch: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        piece: Column | None = None,
    ) -> None:
        """Append ``rows`` unless the batch is already committed, compacting folders as needed.

        Accumulated small, recent folders are rewritten with the batch, applying ``merge`` if given.
        A folder is compacted only once the newer ones together are at least as large. This keeps
        the folder count per day logarithmic and avoids rewriting a large table for a small batch.
        """
        if batch in self:
            return
        to_compact = [
            folder
            for folders in self.folders_by_day()
            for folder in self._piled_up(folders)
        ]
        if to_compact:
            rows = rows.unionByName(self.read_folders(to_compact))
            rows = merge(rows) if merge else rows
        self.commit(rows, batch, replacing=to_compact, piece=piece)

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest commit. Call only when no job is writing."""
        referenced = {folder.partition("/")[0] for folder in self.folders}
        existing = Folder(self._spark, f"{self._path}/data").names()
        return [
            f"{self._path}/data/{name}" for name in existing if name not in referenced
        ]

    def _count_commits(self) -> int:
        """Count commits by binary search, since listing a long log would slow down every batch."""
        upper = 1
        while self._log.has(_commit_name(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper), True, key=lambda n: not self._log.has(_commit_name(n))
        )

    def _mark_newest(self) -> None:
        if self.version:
            marker = _batch_marker(self._read_commit(self.version)["batch"])
            if not self._log.has(marker):
                self._log.publish_text(marker, str(self.version))

    def _piled_up(self, folders: list[str]) -> list[str]:
        if len(folders) < _FOLDERS_BEFORE_FOLDING:
            return []
        sizes = [
            Folder(self._spark, f"{self._path}/data/{name}").size() for name in folders
        ]
        for start in range(len(folders) - _FOLDERS_BEFORE_FOLDING + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return folders[start:]
        return []

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._log.read_text(_commit_name(version)))

    def _load(self, folders: Collection[str], commit: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.format(self._format).load(
            [f"{self._path}/data/{name}" for name in folders]
        )

    def _write(self, rows: DataFrame, piece: Column | None) -> list[str]:
        folder = f"{self.version:010d}-{uuid4().hex[:12]}"
        target = f"{self._path}/data/{folder}"
        if self._day_column is None:
            rows.write.format(self._format).save(target)
            return [folder]
        tiebreaker = next(name for name in rows.columns if name != self._day_column)
        sort_keys = [_DAY, self._day_column, named(tiebreaker)]
        with_day = rows.withColumn(_DAY, F.col(self._day_column).cast("date"))
        if piece is not None and self._spark._jconf.adaptiveExecutionEnabled():
            # Adaptive query execution coalesces small partitions and splits skewed ones.
            shuffled = (
                with_day.withColumn(_PIECE, piece)
                .hint("rebalance", _DAY, _PIECE)
                .drop(_PIECE)
            )
        else:
            # Range partitioning limits the days per task and spreads a large day over many tasks.
            shuffled = with_day.repartitionByRange(*sort_keys)
        shuffled.sortWithinPartitions(*sort_keys).write.partitionBy(_DAY).format(
            self._format
        ).save(target)
        return [f"{folder}/{day}" for day in Folder(self._spark, target).names()]


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _batch_marker(batch: str) -> str:
    return f"batch={quote(batch, safe='')}"


def _partition_day(folder: str) -> str:
    return folder.partition("/")[2]
