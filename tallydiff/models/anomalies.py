"""Daily anomaly scores based on each app's trend and weekly seasonality.

Each app and metric gets its own model of ln(1 + value): a linear trend, a weekend effect and a
regularised day-of-week effect. All models are fitted at once with window aggregates, after one
shuffle, on at most one row per app, metric and calendar day. Adding apps increases the number of
tasks rather than their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.plans.sizing import partition_count_for_size

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
_CLIP_STDDEVS = 3
_MIN_STDDEV = 0.02
# Shrink each day-of-week effect by adding this many pseudo-observations with zero effect.
_WEEKDAY_SHRINKAGE = 8
# Each window re-sorts a task's rows, which adds up to about 100 times their stored size.
_STORED_BYTES_PER_TASK = 2 << 20


def score_daily_anomalies(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the metrics, their ``expected_`` values and an anomaly ``score`` per app and day.

    Each ``deviation_`` column is a signed z-score: the residual divided by the metric's typical
    noise. The score is the root mean square of the three, or null if the day has no numeric value.
    ``is_unusual`` flags scores at or above ``threshold``.
    """
    stack_args = [arg for metric in METRICS for arg in (F.lit(metric), F.col(metric))]
    parallelism = daily.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, partition_count_for_size(daily, _STORED_BYTES_PER_TASK)
    )
    series = daily.repartition(num_partitions, KEY).select(
        KEY,
        "report_date",
        F.stack(F.lit(len(METRICS)), *stack_args).alias("metric", "value"),
    )

    def pivot_by_metric(prefix: str, value: Column) -> list[Column]:
        return [
            F.max(F.when(F.col("metric") == m, value)).alias(prefix + m)
            for m in METRICS
        ]

    expected = F.when(F.isnotnull("fit"), F.greatest(F.expm1("fit"), F.lit(0.0)))
    daily_scores = (
        _with_z_score(_with_fit(series.withColumn("y", F.log1p("value"))))
        .groupBy(KEY, "report_date")
        .agg(
            *pivot_by_metric("", F.col("value")),
            *pivot_by_metric("expected_", expected),
            *pivot_by_metric("deviation_", F.col("z")),
            F.sqrt(F.avg(F.col("z") ** 2)).alias("score"),
        )
    )
    return daily_scores.withColumn(
        "is_unusual", (F.col("score") >= threshold).eqNullSafe(True)
    )


def _with_fit(series: DataFrame) -> DataFrame:
    """Add the fitted value ``fit``, first clipping around the median to limit outlier influence."""
    y = F.col("y")
    day = F.unix_date("report_date")
    weekday = F.weekday("report_date")
    series_window = Window.partitionBy(KEY, "metric")
    day_type_window = Window.partitionBy(KEY, "metric", weekday >= 5)
    weekday_window = Window.partitionBy(KEY, "metric", weekday)

    median = F.col("centre")
    clip_margin = F.col("reach")
    robust_stddev = _MAD_TO_STDDEV * F.median(F.abs(y - median)).over(series_window)
    clipped = F.when(
        y.isNotNull(),
        F.least(F.greatest(y, median - clip_margin), median + clip_margin),
    )
    slope = F.regr_slope(F.col("clipped") - F.col("level"), "offset").over(
        series_window
    )
    detrended = F.col("clipped") - F.col("trend")
    seasonality = F.sum(detrended).over(weekday_window) / (
        F.count(detrended).over(weekday_window) + _WEEKDAY_SHRINKAGE
    )
    return (
        series.withColumn("centre", F.median(y).over(day_type_window))
        .withColumn(
            "reach", _CLIP_STDDEVS * F.greatest(robust_stddev, F.lit(_MIN_STDDEV))
        )
        .withColumn("clipped", clipped)
        .withColumns(
            {
                "level": F.avg("clipped").over(day_type_window),
                "offset": day - F.avg(F.when(y.isNotNull(), day)).over(day_type_window),
            }
        )
        .withColumn("trend", F.col("level") + F.zeroifnull(slope) * F.col("offset"))
        .withColumn("fit", F.col("trend") + F.zeroifnull(seasonality))
    )


def _with_z_score(fitted: DataFrame) -> DataFrame:
    """Add the z-score ``z``, with a Poisson noise floor because small counts vary by chance."""
    residual = F.col("y") - F.col("fit")
    robust_stddev = _MAD_TO_STDDEV * F.median(F.abs(residual)).over(
        Window.partitionBy(KEY, "metric")
    )
    poisson_stddev = F.exp(-F.col("fit") / 2)
    return fitted.withColumn(
        "z", residual / F.greatest(robust_stddev, poisson_stddev, F.lit(_MIN_STDDEV))
    )
