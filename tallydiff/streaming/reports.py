"""Streaming comparison of each app's latest reported day with its previous reported day.

Each micro-batch appends the latest two days for every app it contains, without reading the existing
table. Stored rows are merged on read or during compaction. Two reports per app are enough, because
a day that falls out of the top two can never re-enter it, regardless of what arrives later or in
what order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydiff.functions.metrics import BASE_PREFIX, KEY, METRICS
from tallydiff.operators.reports import get_latest_reports, parse_reports
from tallydiff.plans.groups import top_per_group
from tallydiff.sources.versioned import VersionedTable
from tallydiff.streaming.sinks import Sink


def start_latest_compare(reports: DataFrame, sink: Sink, year: int) -> StreamingQuery:
    """Start a query that upserts the apps in each micro-batch. Late reports are never dropped."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table = _table(batch_df.sparkSession, sink.path)
        table.append(
            _get_latest_two_days(batch_df), batch_name, merge=_get_latest_two_days
        )

    return sink.start_batches(parse_reports(reports, year), write_batch)


def read_latest_compare(spark: SparkSession, path: str) -> DataFrame:
    """Return each app's latest report date and metrics, plus the previous ones (null if none)."""

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(name)))

    return (
        _get_latest_two_days(_table(spark, path).read())
        .groupBy(KEY)
        .agg(
            *(value_at_rank(1, name).alias(name) for name in ("report_date", *METRICS)),
            value_at_rank(2, "report_date").alias("base_date"),
            *(value_at_rank(2, name).alias(BASE_PREFIX + name) for name in METRICS),
        )
    )


def _get_latest_two_days(reports_df: DataFrame) -> DataFrame:
    return top_per_group(
        get_latest_reports(reports_df), [KEY], [F.desc("report_date")], 2
    )


def _table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/latest")
