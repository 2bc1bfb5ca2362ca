"""Tests that compare approximate results with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydiff.functions.metrics import METRICS
from tallydiff.operators.change_percentiles import change_percentiles
from tallydiff.operators.events import extract_app_events, estimate_active_users
from tallydiff.operators.vocabulary import estimate_heavy_words, fit_power_law
from tallydiff.operators.word_graph import rank_by_centrality
from tallydiff.queries import changes, history
from tallydiff.queries.comparisons import SNAPSHOT_TABLE_COMPARE_SQL
from tallydiff.queries.sql_parts import parse_integer
from tallydiff.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    read_stored_rows,
    to_tuples,
)

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def approx_count(expected, rel_tolerance):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


def test_heavy_hitters_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id < 2000 THEN 'heavy' WHEN id % 201 = 0 THEN 'light' ELSE string(id) END"
    lines = spark.range(200_000, numPartitions=7).select(
        F.expr(word_expr).alias("line")
    )
    expected = [("heavy", pytest.approx(2000, abs=500), 200_000)]
    assert to_tuples(estimate_heavy_words(lines, 0.01)) == expected


def assert_percentiles(rows, exact):
    _, percents, sizes, estimates = zip(*sorted(rows))
    assert percents == PERCENTS
    assert set(sizes) == {len(exact)}
    assert list(estimates) == sorted(estimates)
    for pct, estimate in zip(percents, estimates):
        min_rank = bisect_left(exact, estimate) + 1
        max_rank = bisect_right(exact, estimate)
        tolerance = len(exact) / 200 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= pct * len(exact) / 100 <= max_rank + tolerance


def test_approx_change_quantiles(spark, tables_dir):
    rows = to_tuples(changes.approx_change_quantiles(spark, tables_dir))
    for metric in METRICS:
        sql = f"""
            SELECT ({parse_integer(metric)} - base) / base AS change
            FROM (SELECT *, {parse_integer("base_" + metric)} AS base FROM ({SNAPSHOT_TABLE_COMPARE_SQL}))
            WHERE base > 0 AND change IS NOT NULL ORDER BY change"""
        exact = run_sql(tables_dir, sql)["change"].to_pylist()
        assert_percentiles([row for row in rows if row[0] == metric], exact)


@pytest.mark.parametrize("usable_bases", [7, 901])
def test_percentiles_with_hot_key_on_both_sides(spark, usable_bases):
    rng = np.random.default_rng(1)
    sizes = {
        "crowded": (1503, usable_bases),
        "lopsided": (usable_bases, 300),
        "small": (2, 3),
    }
    current, base, exact = [], [("crowded", "0")] * 500, []
    for app, (n_curr, n_base) in sizes.items():
        curr_dau, base_dau = rng.integers(0, 10**6, n_curr), rng.integers(
            1, n_curr * 1000, n_base
        )
        current += [(app, str(value)) for value in curr_dau]
        base += [(app, str(value)) for value in base_dau]
        exact += ((curr_dau[:, None] - base_dau) / base_dau).ravel().tolist()
    snapshots = (
        make_df(spark, rows, "app_id string, dau string") for rows in (current, base)
    )
    assert_percentiles(
        to_tuples(change_percentiles(*snapshots, PERCENTS, ["dau"])), sorted(exact)
    )


def test_approx_key_overlap(spark, tables_dir):
    snapshots = [
        read_stored_rows(tables_dir, name, "app_id")
        for name in ("curr_snapshot", "base_snapshot")
    ]
    current, base = (set(rows) - {(None,)} for rows in snapshots)
    expected = (
        *map(len, snapshots),
        *(approx_count(len(keys), 0.03) for keys in (current, base, current | base)),
        pytest.approx(len(current & base), abs=max(2, 0.05 * len(current | base))),
    )
    assert to_tuples(changes.approx_key_overlap(spark, tables_dir)) == [expected]


def test_approx_active_users(spark, tables_dir):
    events = extract_app_events(read_table(spark, tables_dir, "events")).dropna(
        subset="user_id"
    )
    users = defaultdict(set)
    for app, day, user in to_tuples(events.select("app_id", "report_date", "user_id")):
        users[app, day].add(user)
    expected = []
    for app, day in sorted(users):
        weekly_users = set().union(
            *(users.get((app, day - timedelta(lag)), ()) for lag in range(7))
        )
        expected.append(
            (
                app,
                day,
                approx_count(len(users[app, day]), 0.05),
                approx_count(len(weekly_users), 0.05),
            )
        )
    assert sorted(to_tuples(history.approx_active_users(spark, tables_dir))) == expected


def test_active_user_estimates_at_high_cardinality(spark):
    events = spark.range(120_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id / 60000)) AS ts",
        "id % 90000 AS user_id",
        """'{"k": 1}' AS props""",
    )
    estimates = (
        estimate_active_users(events).orderBy("report_date").select("dau", "wau")
    )
    dau = approx_count(60_000, 0.05)
    assert to_tuples(estimates) == [(dau, dau), (dau, approx_count(90_000, 0.05))]


def test_power_law_fit_handles_many_tied_counts(spark):
    lines = spark.range(150_003).selectExpr(
        "'c' AS corpus", "string(id % 150000) AS line"
    )
    x = np.log(np.arange(1, 150_001))
    y = np.log([2] * 3 + [1] * 149_997)
    expected_fit = [*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2]
    assert_same_rows(fit_power_law(lines, "corpus"), [("c", 150_000, *expected_fit)])


def assert_close_to_page_rank(ranks, lines, tolerance):
    neighbours = defaultdict(set)
    for line in lines:
        words = brute_force.words(line)
        for a, b in zip(words, words[1:]):
            if a != b:
                neighbours[a].add(b)
                neighbours[b].add(a)
    index = {word: i for i, word in enumerate(sorted(neighbours))}
    source, target = np.array(
        [(index[a], index[b]) for a in index for b in neighbours[a]]
    ).T
    degrees = np.bincount(source)
    scores = np.ones(len(index))
    for _ in range(200):
        scores = 0.15 + 0.85 * np.bincount(target, (scores / degrees)[source])

    actual_words, actual_degrees, actual_scores = zip(*sorted(to_tuples(ranks)))
    assert (list(actual_words), list(actual_degrees)) == (list(index), list(degrees))
    np.testing.assert_allclose(actual_scores, scores, rtol=tolerance)


def test_page_rank_converges_on_large_star_and_path_graphs(spark):
    lines = [f"hub leaf{i}" for i in range(5000)] + [
        " ".join(map(str, range(300))),
        "solo solo",
    ]
    ranks = rank_by_centrality(
        make_df(spark, zip(lines), "line string"), tolerance=0.001
    )
    assert_close_to_page_rank(ranks, lines, 0.001)
