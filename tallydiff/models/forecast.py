"""One-day-ahead forecasts of each app's orders."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY
from tallydiff.operators.reports import trailing_days_window
from tallydiff.plans.workspace import materialize

_RIDGE_PENALTY = 10.0


def forecast_orders(daily: DataFrame, start_date: date) -> DataFrame:
    """Return ``predicted``, actual and previous-day orders from ``start_date`` onwards.

    One ridge regression for all apps is fitted in a single pass on the days before ``start_date``.
    It uses ln(1 + orders) to put apps of all sizes on one scale, and predicts the deviation from
    the app's four-week mean. With less history, predictions shrink towards that mean.
    """
    features = _build_features()
    examples = materialize(
        daily.select(
            KEY,
            "report_date",
            "order_num",
            F.first("order_num")
            .over(trailing_days_window(1, 1))
            .alias("base_order_num"),
            *(value.alias(name) for name, value in features.items()),
        ).where(F.isnotnull("order_num") & F.isnotnull("base_order_num")),
        "forecast-examples",
    )
    is_train = F.col("report_date") < start_date
    level = F.col("level")
    predictors = [F.lit(1.0), *map(F.col, features)]
    weights = _fit_ridge_weights(
        examples.where(is_train), predictors, F.log1p("order_num") - level
    )
    log_prediction = sum(
        (weight * predictor for weight, predictor in zip(weights, predictors)), level
    )
    predicted = F.greatest(F.expm1(log_prediction), F.lit(0.0))
    return examples.where(~is_train).select(
        KEY, "report_date", "order_num", "base_order_num", predicted.alias("predicted")
    )


def _fit_ridge_weights(
    train_df: DataFrame, predictors: list[Column], target: Column
) -> list[float]:
    product_sums = (
        F.zeroifnull(F.sum(x * y)) for x in predictors for y in (*predictors, target)
    )
    moments = np.reshape(train_df.agg(*product_sums).first(), (len(predictors), -1))
    regularised_gram = moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(predictors))
    return np.linalg.solve(regularised_gram, moments[:, -1]).tolist()


def _build_features() -> dict[str, Column]:
    """Build features: the app's four-week mean, and deviations for recent and similar days."""
    month_window = trailing_days_window(28, 1)
    week_window = trailing_days_window(7, 1)
    day_window = trailing_days_window(1, 1)
    is_weekend = F.weekday("report_date") >= 5
    features = {"level": F.avg(F.log1p("order_num")).over(month_window)}
    for metric in ("order_num", "dau"):
        log_value = F.log1p(metric)
        weekend_mean = F.avg(F.when(is_weekend, log_value)).over(month_window)
        workday_mean = F.avg(F.when(~is_weekend, log_value)).over(month_window)
        rolling_means = {
            "yesterday": F.avg(log_value).over(day_window),
            "week": F.avg(log_value).over(week_window),
            "similar_days": F.when(is_weekend, weekend_mean).otherwise(workday_mean),
        }
        for name, mean in rolling_means.items():
            features[f"{metric}_{name}"] = F.coalesce(
                mean - F.avg(log_value).over(month_window), F.lit(0.0)
            )
    return features
