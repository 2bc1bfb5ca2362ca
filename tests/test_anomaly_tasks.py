"""Test that anomaly scoring scales by adding tasks rather than increasing task size."""

from datetime import date

from pyspark.sql import functions as F

from tallydiff.functions.metrics import METRICS
from tallydiff.models.anomalies import score_daily_anomalies
from tallydiff.plans.sizing import estimated_bytes
from tests.support import largest_partition_share
from tests.test_task_sizes import write_padded_table


def test_scoring_partition_size_is_bounded_for_large_history(spark):
    row_id = F.col("id")
    reports = spark.range(20000).select(
        F.floor(row_id / 5).cast("string").alias("app_id"),
        F.date_add(F.lit(date(2024, 2, 12)), (row_id % 5).cast("int")).alias(
            "report_date"
        ),
        *(row_id.alias(metric) for metric in METRICS),
    )
    daily = write_padded_table(reports, 1280)
    assert (
        largest_partition_share(score_daily_anomalies(daily)) * estimated_bytes(daily)
        < 3 << 20
    )
