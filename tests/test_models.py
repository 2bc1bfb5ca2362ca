"""Tests for the models on held-out data and synthetic data with known structure."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydiff.models.anomalies import score_daily_anomalies
from tallydiff.models.classifier import CorpusModel, get_text_labels
from tallydiff.models.forecast import forecast_orders
from tallydiff.models.segments import segment_apps
from tallydiff.models.topics import compute_topic_mixtures
from tallydiff.queries import history
from tallydiff.queries.sql_parts import parse_integer
from tests.support import assert_same_rows, make_df, run_sql, to_tuples

DAILY_SCHEMA = "app_id string, report_date date, order_num bigint, dau bigint, deal_user_cnt bigint"
MONDAY = date(2024, 2, 12)
LABELS_SQL = r"""
    SELECT text_id, min(corpus) FROM text_lines
    GROUP BY text_id HAVING bool_or(regexp_matches(line, '\w'))"""


def make_synthetic_history(num_apps, multipliers=None):
    """Yield five weeks of daily metrics per app, with an upward trend and weekend peaks.

    ``multipliers`` maps ``(app, day)`` to a factor that scales that day's metrics.
    """
    rng = random.Random(3)
    for app in range(num_apps):
        for day in range(35):
            level = 500 * (app + 1) * 1.01**day * (2 if day % 7 >= 5 else 1)
            level *= (multipliers or {}).get((app, day), 1)
            metrics = [
                int(level * factor * rng.uniform(0.95, 1.05)) for factor in (2, 10, 1)
            ]
            yield str(app), MONDAY + timedelta(day), *metrics


def test_order_forecast_covers_dates_with_previous_day_data(spark, tables_dir):
    forecast = history.order_forecast(spark, tables_dir).toArrow()
    sql = f"""
        SELECT app_id, report_date, order_num, base_order_num FROM ({history.PERIOD_COMPARE_SQL})
        WHERE lag_days = 1 AND report_date >= '2024-03-11' AND order_num + base_order_num >= 0"""
    assert_same_rows(forecast.drop("predicted"), to_tuples(run_sql(tables_dir, sql)))

    actual, previous_day, predicted = (
        np.log1p(column.to_numpy()) for column in forecast.columns[2:]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < np.abs(previous_day - actual).mean()


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    first_day = MONDAY + timedelta(28)

    def forecast_first_day(multipliers):
        forecast = forecast_orders(
            make_df(spark, make_synthetic_history(8, multipliers), DAILY_SCHEMA),
            first_day,
        )
        return forecast.where(F.col("report_date") == first_day).select(
            "app_id", "predicted"
        )

    future_spikes = {(app, day): 50 for app in range(8) for day in range(28, 35)}
    assert_same_rows(
        forecast_first_day(future_spikes), to_tuples(forecast_first_day(None))
    )


def test_single_training_row_affects_forecast(spark):
    def forecast(*training_rows):
        rows = [*training_rows, ("a", 7, 100), ("a", 8, 100)]
        daily = make_df(
            spark,
            [(app, MONDAY + timedelta(d), n, n, n) for app, d, n in rows],
            DAILY_SCHEMA,
        )
        return forecast_orders(daily, MONDAY + timedelta(8)).first().predicted

    assert forecast() == pytest.approx(100)
    assert 110 < forecast(("b", 0, 100), ("b", 1, 200)) < 200


def test_only_injected_spikes_and_outages_are_flagged_as_anomalies(spark):
    daily = make_df(
        spark,
        make_synthetic_history(4, {(0, 9): 2, (1, 20): 0.5, (2, 34): 0}),
        DAILY_SCHEMA,
    )
    anomalies = score_daily_anomalies(daily).where("is_unusual")
    actual = anomalies.select(
        "app_id", F.datediff("report_date", F.lit(MONDAY)), F.col("deviation_dau") > 0
    )
    assert_same_rows(actual, [("0", 9, True), ("1", 20, False), ("2", 34, False)])
    (expected_dau,) = anomalies.where("app_id = '0'").select("expected_dau").first()
    assert expected_dau == pytest.approx(5000 * 1.01**9, rel=0.1)


def test_metric_anomaly_model_scores_every_day_with_non_null_metric(spark, tables_dir):
    scored = history.metric_anomaly_model(spark, tables_dir).toArrow()
    sql = f"SELECT * EXCLUDE (report_id, received_at) FROM ({history.DAILY_METRICS_UPSERT_SQL})"
    assert_same_rows(scored.select(range(5)), to_tuples(run_sql(tables_dir, sql)))
    for *metrics, score in to_tuples(
        scored.select(["order_num", "dau", "deal_user_cnt", "score"])
    ):
        assert score is None if metrics == [None] * 3 else 0 <= score < np.inf


def test_app_segments_are_compact_and_converged(spark, tables_dir):
    segments = (
        history.app_segments(spark, tables_dir).orderBy("log_users", "app_id").toArrow()
    )
    sql = f"""
        SELECT app_id, ln(1 + avg(a)), ln(1 + avg(b)), ln(1 + avg(c))
        FROM (SELECT app_id, {parse_integer("order_num")} AS a, {parse_integer("dau")} AS b,
                     {parse_integer("deal_user_cnt")} AS c FROM curr_snapshot)
        WHERE app_id IS NOT NULL AND a + b + c >= 0 GROUP BY app_id"""
    assert_same_rows(segments.drop("segment"), to_tuples(run_sql(tables_dir, sql)))

    points = np.column_stack(segments.columns[1:4])
    labels = segments["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    baseline_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(points, 5)
    )
    assert ((points - centroids[labels]) ** 2).sum() < baseline_sse


@pytest.mark.parametrize("sizes", [["5"], ["5", "5"], ["5", "5", "900"]])
def test_fewer_distinct_apps_than_segments(spark, sizes):
    snapshot = make_df(
        spark, [(str(i), n, n, n) for i, n in enumerate(sizes)], "curr_snapshot"
    )
    assignments = segment_apps(snapshot).select("log_users", "segment").distinct()
    assert sorted(segment for _, segment in to_tuples(assignments)) == list(
        range(len(set(sizes)))
    )


def test_classifier_predicts_majority_class_for_unseen_words_and_null_if_untrained(
    spark,
):
    labeled_rows = [(1, "oak elm", "trees"), (2, "oak", "trees"), (3, "cod", "fish")]
    rows = [*labeled_rows, (4, "cod cod cod cod", None), (5, "granite", None)]
    lines = make_df(spark, rows, "text_id int, line string, corpus string")
    labels = get_text_labels(lines)
    unlabeled = labels.where("corpus IS NULL")
    predictions = CorpusModel.fit(lines, labels).predict(lines, unlabeled)
    assert_same_rows(predictions, [(4, None, "fish"), (5, None, "trees")])
    untrained_predictions = CorpusModel.fit(lines, unlabeled).predict(lines, unlabeled)
    assert_same_rows(untrained_predictions, [(4, None, None), (5, None, None)])


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(5)
    topic_words = [
        [f"{name}{i}" for i in range(10)] for name in ("sea", "farm", "city")
    ]
    rows = [
        (
            i,
            " ".join(
                [*rng.choices(topic_words[i % 3], k=60), *["the"] * 40, f"rare{i}"]
            ),
        )
        for i in range(150)
    ]
    lines = make_df(spark, rows, "text_id bigint, line string")
    mixtures = compute_topic_mixtures(lines, topics=3, leading_words=5, steps=10)
    for text_id, label in to_tuples(
        mixtures.groupBy("text_id").agg(F.max_by("leading_words", "weight"))
    ):
        assert set(label.split()) <= set(topic_words[text_id % 3])


def test_topic_model_recovers_topics_despite_many_common_words(spark):
    rng = random.Random(6)
    common_words = [f"common{i}" for i in range(2200)]
    topic_words = [[f"subject{s}_{i}" for i in range(20)] for s in range(4)]
    rows = [
        (
            i,
            " ".join(
                [
                    *rng.sample(common_words, 2190),
                    *rng.choices(topic_words[i % 4], k=300),
                ]
            ),
        )
        for i in range(40)
    ]
    mixtures = compute_topic_mixtures(
        make_df(spark, rows, "text_id bigint, line string")
    )
    labels = to_tuples(
        mixtures.groupBy("text_id").agg(F.max_by("leading_words", "weight"))
    )
    assert len(labels) == 40
    assert all(
        set(label.split()) <= set(topic_words[text_id % 4]) for text_id, label in labels
    )
