"""Incremental batch upserts into versioned tables.

Each batch is applied atomically, and already committed batches are skipped, so an interrupted job
can safely be rerun with the same batch id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY
from tallydiff.operators.changes import upsert_apps
from tallydiff.operators.reports import (
    get_latest_reports,
    parse_reports,
    get_rejected_reports,
)
from tallydiff.sources.versioned import VersionedTable


def upsert_baseline(snapshot: DataFrame, store: str, batch_id: str) -> None:
    """Upsert a snapshot into the stored baseline by app id."""
    table = VersionedTable(snapshot.sparkSession, store)
    if batch_id in table:
        return
    if table.version:
        baseline = upsert_apps(snapshot, table.read().drop("action"))
    else:
        baseline = (
            snapshot.where(F.isnotnull(KEY))
            .distinct()
            .withColumn("action", F.lit("inserted"))
        )
    table.commit(baseline, batch_id, replacing=table.folders)


def read_baseline(spark: SparkSession, store: str) -> DataFrame:
    """Read the baseline, including the ``action`` the latest batch applied to each row."""
    return VersionedTable(spark, store).read()


def upsert_daily_metrics(
    reports: DataFrame, store: str, batch_id: str, year: int
) -> None:
    """Upsert reports into ``<store>/metrics``, rewriting only the affected date partitions.

    The latest report per app and day is kept, regardless of which batch it arrived in. Reports
    without a valid app id or date are written to ``<store>/quarantine``.
    """
    quarantine = VersionedTable(reports.sparkSession, f"{store}/quarantine")
    if batch_id not in quarantine:
        quarantine.commit(get_rejected_reports(reports, year), batch_id)

    table = _open_daily_table(reports.sparkSession, store)
    if batch_id not in table:
        parsed_reports = parse_reports(reports, year)
        affected_partitions = table.folders_overlapping(parsed_reports)
        if affected_partitions:
            parsed_reports = parsed_reports.unionByName(
                table.read_folders(affected_partitions)
            )
        table.commit(
            get_latest_reports(parsed_reports), batch_id, replacing=affected_partitions
        )


def read_daily_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Read the daily metrics table, which has one typed row per app and day."""
    return _open_daily_table(spark, store).read()


def _open_daily_table(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/metrics", day_column="report_date")
