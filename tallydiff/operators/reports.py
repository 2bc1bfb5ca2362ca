"""Clean daily app reports and compare each day with earlier days.

Reports are always reduced to one row per app and day first. Window partitions therefore hold at
most one row per calendar day, regardless of how many reports an app sends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydiff.functions.metrics import (
    BASE_PREFIX,
    KEY,
    METRICS,
    parse_month_day,
    parse_whole_number,
)
from tallydiff.operators.compare import find_field_differences
from tallydiff.plans.groups import latest_per_key


def parse_report_dates(reports: DataFrame, year: int) -> DataFrame:
    """Parse ``dt`` as a ``report_date`` in ``year``, dropping reports with no app id or valid date."""
    report_date = parse_month_day("dt", year).alias("report_date")
    parsed = reports.select(KEY, report_date, *METRICS, "report_id", "received_at")
    return parsed.where(F.isnotnull(KEY) & F.isnotnull("report_date"))


def parse_reports(reports: DataFrame, year: int) -> DataFrame:
    """Apply :func:`parse_report_dates` and parse metrics as whole numbers, or null if invalid."""
    return parse_report_dates(reports, year).withColumns(
        {m: parse_whole_number(m) for m in METRICS}
    )


def get_rejected_reports(reports: DataFrame, year: int) -> DataFrame:
    """Return the reports that :func:`parse_reports` drops, with the rejection ``reason``."""
    reason = F.when(F.isnull(KEY), "no_app_id").when(
        parse_month_day("dt", year).isNull(), "bad_dt"
    )
    return reports.withColumn("reason", reason).where(F.isnotnull("reason"))


def get_latest_reports(parsed_reports: DataFrame) -> DataFrame:
    """Return the latest report received per app and day, breaking ties by highest ``report_id``."""
    return latest_per_key(
        parsed_reports, [KEY, "report_date"], ["received_at", "report_id"]
    )


def build_daily_metrics(reports: DataFrame, year: int) -> DataFrame:
    """Parse reports and deduplicate them to the latest row per app and day."""
    return get_latest_reports(parse_reports(reports, year))


def find_metric_corrections(parsed_reports: DataFrame) -> DataFrame:
    """Return metrics whose final value for a day, ``curr_value``, differs from the first reported.

    ``seconds_later`` is the delay between the first and final report, which indicates how long a
    day's comparison can still change.
    """
    report = F.struct("received_at", "report_id", *METRICS)
    first, final = F.col("first"), F.col("final")
    compared = (
        parsed_reports.groupBy(KEY, "report_date")
        .agg(F.min(report).alias("first"), F.max(report).alias("final"))
        .select(
            KEY,
            "report_date",
            (final["received_at"] - first["received_at"])
            .cast("bigint")
            .alias("seconds_later"),
            *(final[metric].alias(metric) for metric in METRICS),
            *(first[metric].alias(BASE_PREFIX + metric) for metric in METRICS),
        )
    )
    return find_field_differences(
        compared, METRICS, keep=[KEY, "report_date", "seconds_later"]
    )


def trailing_days_window(max_lag_days: int, min_lag_days: int) -> WindowSpec:
    """Return a per-app window from ``max_lag_days`` to ``min_lag_days`` calendar days earlier."""
    day_number = F.unix_date("report_date")
    return (
        Window.partitionBy(KEY)
        .orderBy(day_number)
        .rangeBetween(-max_lag_days, -min_lag_days)
    )


def compare_with_earlier_days(
    daily_metrics: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """For each lag, pair each row with the same app's row exactly ``lag_days`` earlier, if any."""
    base_metrics = F.struct(
        *(F.col(metric).alias(BASE_PREFIX + metric) for metric in METRICS)
    )
    candidates = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.first(base_metrics).over(trailing_days_window(lag, lag)).alias("base"),
        )
        for lag in lags
    ]
    return (
        daily_metrics.withColumn("candidates", F.array(*candidates))
        .select("*", F.inline("candidates"))
        .where(F.isnotnull("base"))
        .select(KEY, "report_date", "lag_days", *METRICS, "base.*")
    )


def find_date_gaps(parsed_reports: DataFrame) -> DataFrame:
    """Return missing date ranges between each app's first date and the latest date of any app."""
    report_dates = parsed_reports.select(KEY, "report_date").distinct()
    last_day = report_dates.agg(F.max("report_date")).scalar()
    next_day = F.lead("report_date").over(
        Window.partitionBy(KEY).orderBy("report_date")
    )
    return (
        report_dates.withColumn("next_day", next_day)
        .withColumn("last_missing", F.coalesce(F.date_sub("next_day", 1), last_day))
        .select(
            KEY,
            F.date_add("report_date", 1).alias("first_missing"),
            "last_missing",
            F.datediff("last_missing", "report_date").alias("n_days"),
            F.isnotnull("next_day").alias("resumed"),
        )
        .where(F.col("n_days") > 0)
    )


def detect_baseline_anomalies(
    daily_metrics: DataFrame,
    days: int = 7,
    min_days: int = 4,
    min_mean: int = 10,
    factor: int = 2,
) -> DataFrame:
    """Return metrics at least ``factor`` times above or below their mean over the previous ``days``.

    Baselines with fewer than ``min_days`` non-null values or a mean below ``min_mean`` are too
    noisy to alert on. Thresholds use integer arithmetic, so exact boundary values are included.
    """
    baseline_window = trailing_days_window(days, 1)
    baselines = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("curr_value"),
            F.sum(metric).over(baseline_window).alias("base_sum"),
            F.count(metric).over(baseline_window).cast("int").alias("n_days"),
        )
        for metric in METRICS
    ]
    base_sum = F.col("base_sum")
    n_days = F.col("n_days")
    scaled = F.col("curr_value") * n_days
    direction = F.when(scaled >= factor * base_sum, "up").when(
        factor * scaled <= base_sum, "down"
    )
    return (
        daily_metrics.withColumn("baselines", F.array(*baselines))
        .select(KEY, "report_date", F.inline("baselines"))
        .where(
            (n_days >= min_days)
            & (base_sum >= min_mean * n_days)
            & direction.isNotNull()
        )
        .select(
            KEY,
            "report_date",
            "metric",
            "curr_value",
            (base_sum / n_days).alias("base_mean"),
            "n_days",
            direction.alias("direction"),
        )
    )


def aggregate_daily_totals(daily_metrics: DataFrame) -> DataFrame:
    """Compute daily totals, buyer share and orders per buyer over apps with no null metrics."""
    is_complete = (
        F.isnotnull("order_num") & F.isnotnull("dau") & F.isnotnull("deal_user_cnt")
    )

    def sum_metric(metric: str) -> Column:
        return F.sum(F.when(is_complete, F.col(metric)).otherwise(0))

    return daily_metrics.groupBy("report_date").agg(
        F.count("*").alias("n_apps"),
        F.count_if(is_complete).alias("n_complete"),
        *(sum_metric(metric).alias(metric) for metric in METRICS),
        F.try_divide(sum_metric("deal_user_cnt"), sum_metric("dau")).alias(
            "buyer_share"
        ),
        F.try_divide(sum_metric("order_num"), sum_metric("deal_user_cnt")).alias(
            "orders_per_buyer"
        ),
    )
