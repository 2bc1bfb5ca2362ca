"""Version history (SCD Type 2) of the daily metrics, for point-in-time queries.

``<store>/reports`` also retains no-op reports, since a late-arriving report that precedes them can
turn them into changes. ``<store>/versions`` is rebuilt from it per day, so batches may arrive in
any order and replaying a batch is idempotent.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.operators.reports import parse_report_dates
from tallydiff.operators.versions import deduplicate_reports, build_report_versions
from tallydiff.sources.versioned import VersionedTable


def add_to_history(reports: DataFrame, store: str, batch_id: str, year: int) -> None:
    """Merge a batch of reports into the history, rewriting only the affected date partitions."""
    report_log, versions = (
        _open_table(reports.sparkSession, store, name)
        for name in ("reports", "versions")
    )
    dated_reports = parse_report_dates(reports, year)
    if batch_id not in report_log:
        affected_partitions = report_log.folders_overlapping(dated_reports)
        merged = (
            dated_reports.unionByName(report_log.read_folders(affected_partitions))
            if affected_partitions
            else dated_reports
        )
        report_log.commit(
            deduplicate_reports(merged), batch_id, replacing=affected_partitions
        )
    if batch_id not in versions:
        rebuilt = build_report_versions(
            report_log.read_folders(report_log.folders_overlapping(dated_reports))
        )
        versions.commit(
            rebuilt, batch_id, replacing=versions.folders_overlapping(dated_reports)
        )


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Read all versions for each app and day, with their validity intervals."""
    return _open_table(spark, store, "versions").read()


def read_snapshot_as_of(
    spark: SparkSession, store: str, day: date, as_of: datetime
) -> DataFrame:
    """Read each app's five string fields for ``day`` from the version valid at ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_effective = (F.col("valid_from") <= as_of_ts) & (
        F.isnull("valid_to") | (as_of_ts < F.col("valid_to"))
    )
    return (
        read_history(spark, store)
        .where((F.col("report_date") == day) & is_effective)
        .select(KEY, *METRICS, F.lit(f"{day:%m%d}").alias("dt"))
    )


def _open_table(spark: SparkSession, store: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/{name}", day_column="report_date")
