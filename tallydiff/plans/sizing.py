"""Broadcast and partitioning heuristics based on input size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.session import SHUFFLE_PARTITIONS

# Spark's default lower and upper bounds on the split size of a file scan.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 256 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Catalyst uses to choose a join strategy, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, or fewer if they would be nearly empty.

    Intended for state and cached data, where adaptive execution cannot coalesce small partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    count_by_size = estimated_bytes(df) // _MIN_SPLIT_BYTES
    return min(shuffle_partitions(df.sparkSession), max(cores, count_by_size))


def partition_count_for_size(df: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count that gives each at most ``bytes_per_partition`` of source data.

    Intended for stages that need many times their input size in memory, which adaptive execution
    ignores when coalescing partitions. The count grows with the input and may exceed the session's
    shuffle partition count, which is used only if the size is unknown. If more than one partition
    is needed, the result is at least one per core.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if size >= spark._jconf.defaultSizeInBytes():
        return shuffle_partitions(spark)
    if size <= bytes_per_partition:
        return 1
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size / bytes_per_partition)
    )


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that would leave half the cores idle during expensive per-row work.

    This happens with small files, and with medium-sized files that have few row groups. Large scans
    are returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(scan)
    if not _MIN_REPARTITION_BYTES < size < cores * _MAX_SPLIT_BYTES:
        return scan
    if (
        size / _MIN_SPLIT_BYTES <= cores / 2
        or _count_nonempty_partitions(scan) <= cores / 2
    ):
        return scan.repartition(cores)
    return scan


def _count_nonempty_partitions(scan: DataFrame) -> int:
    """Count non-empty partitions by running a job that reads no columns."""
    return scan.select(F.spark_partition_id()).distinct().count()
