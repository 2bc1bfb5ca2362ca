"""Version history (SCD Type 2) of each app's daily metrics.

An app may restate a day any number of times, so that day's reports are range-partitioned rather
than sorted in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.plans.groups import latest_per_key
from tallydiff.plans.ordered import with_number_and_next_row, with_previous_row


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the report with the highest id for each app, report date and ``received_at``."""
    return latest_per_key(reports, [KEY, "report_date", "received_at"], ["report_id"])


def build_report_versions(reports: DataFrame) -> DataFrame:
    """Return the first report per app and day, plus each later report that changes a metric.

    Metrics are compared as exact strings. ``version`` starts at 1 for each app and day, and is
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    Expects at most one report per app, day and ``received_at``.
    """
    timeline = reports.select(
        F.struct(KEY, "report_date").alias("app_day"),
        "received_at",
        "report_id",
        F.struct(*METRICS).alias("figures"),
    )
    with_previous = with_previous_row(timeline, "app_day", ["received_at"])
    changes = with_previous.where(
        ~F.col("figures").eqNullSafe(F.col("previous.figures"))
    )
    return with_number_and_next_row(
        changes.drop("previous"), "app_day", ["received_at"]
    ).select(
        "app_day.*",
        F.col("number").alias("version"),
        "report_id",
        "figures.*",
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
    )
