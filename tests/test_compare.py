"""Tests for snapshot comparison, formulas, filters and request batches."""

import json
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tallydiff.jobs.compare import Comparison, compare_json_snapshots
from tallydiff.operators.compare import (
    compare_snapshots,
    flat_join,
    join_as_structs,
    with_spot_check,
)
from tallydiff.operators.expressions import apply_formula, apply_where
from tallydiff.operators.requests import RequestBatch
from tallydiff.operators.reshape import select_column_at, flatten_structs
from tallydiff.queries import comparisons
from tests.support import assert_same_rows, make_df, run_sql, to_tuples


def test_join_keys_match_as_strings_and_duplicates_fan_out(spark):
    current = make_df(spark, zip(["001", "001", "002", "", None]), "app_id string")
    base = make_df(spark, zip(["001", "001", "001", "2", "", None]), "app_id string")
    assert_same_rows(
        compare_snapshots(current, base), [("001", "001")] * 6 + [("", "")]
    )


@pytest.mark.usefixtures("as_if_large")
def test_custom_join_key_and_prefix_preserve_column_names(spark):
    current = make_df(spark, [("k", "now")], "`a.key` string, database_id string")
    base = make_df(spark, [("then", "k")], "database_id string, `a.key` string")
    compared = compare_snapshots(current, base, "a.key")
    assert compared.columns == [
        "a.key",
        "database_id",
        "base_a.key",
        "base_database_id",
    ]
    assert_same_rows(compared, [("k", "now", "k", "then")])
    assert flat_join(current, base, "a.key", "old_").columns[2:] == ["old_database_id"]


@pytest.mark.parametrize("other", ["base_x", "BASE_X"])
def test_prefixed_column_name_collision_raises(spark, other):
    df = make_df(spark, [("1", "2", "3")], f"app_id string, x string, {other} string")
    with pytest.raises(ValueError, match="base_x"):
        compare_snapshots(df, df)
    with pytest.raises(ValueError, match="base_x"):
        flatten_structs(join_as_structs(df, df), {"current": "", "base": "base_"})
    assert compare_snapshots(df, df, prefix="old_").count() == 1


def test_compare_accepts_dataframes_or_paths_and_resolves_fields_by_name(
    spark, tmp_path
):
    current = [
        '{"app_id": "001", "order_num": "101", "dau": "102", "deal_user_cnt": "103", "dt": "0201"}'
    ]
    (tmp_path / "base.jsonl").write_text(
        '{"app_id": "001", "dau": "101", "order_num": "102", "deal_user_cnt": "103", "dt": "0202"}'
    )
    compared = compare_json_snapshots(
        spark,
        make_df(spark, zip(current), "body string"),
        f"{tmp_path}/base.jsonl",
        f"{tmp_path}/out",
        Comparison(formula="z=dau+base_dau", where="where z > 200"),
    )
    expected = (
        "001",
        "101",
        "102",
        "103",
        "0201",
        "001",
        "102",
        "101",
        "103",
        "0202",
        203,
    )
    assert_same_rows(compared, [expected])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/compared"), [expected])


def test_record_fields_can_reuse_internal_column_names(spark, tmp_path):
    names = ["side", "body", "reason", "outcome", "record"]
    records = make_df(
        spark, [(json.dumps({name: name for name in names}),)], "body string"
    )
    config = Comparison(names, key="side")
    compared = compare_json_snapshots(spark, records, records, str(tmp_path), config)
    assert_same_rows(compared, [names * 2])


@pytest.mark.parametrize(
    "options", [{"key": "nope"}, {"formula": "z=nope+1"}, {"prefix": ""}]
)
def test_invalid_options_fail_before_writing_output(spark, tmp_path, options):
    records = make_df(spark, [("{}",)], "body string")
    with pytest.raises((AnalysisException, ValueError)):
        compare_json_snapshots(
            spark, records, records, str(tmp_path), Comparison(**options)
        )
    assert not list(tmp_path.iterdir())


def test_formulas_and_filters_respect_numeric_option(spark):
    df = make_df(spark, [("07", "7"), ("9", "10"), ("x", "x")], "a string, b string")
    products = [("07", "7", 49), ("9", "10", 90), ("x", "x", None)]
    assert_same_rows(apply_formula(df, " z = a * b "), products)
    assert_same_rows(
        apply_formula(df, "a=a=b").select("a"), [(True,), (False,), (None,)]
    )
    concatenated = apply_formula(df, "z=a||b", numeric=False)
    assert_same_rows(concatenated.select("z"), zip(["077", "910", "xx"]))
    assert_same_rows(apply_where(df, "where a=b"), [("x", "x")])
    assert_same_rows(apply_where(df, "WHERE a=b", numeric=True), [("07", "7")])


@pytest.mark.parametrize(
    "step, text",
    [
        (apply_formula, "a+b"),
        (apply_formula, "z="),
        (apply_where, "where"),
        (apply_where, "a=b"),
    ],
)
def test_malformed_expressions_are_rejected(spark, step, text):
    with pytest.raises(ValueError, match="has the form"):
        step(make_df(spark, [], "a string, b string"), text)


@pytest.mark.parametrize("position", [-1, 2])
def test_out_of_range_column_position_raises(spark, position):
    with pytest.raises(IndexError):
        select_column_at(make_df(spark, [], "a string, b string"), position)


def test_spot_check_renders_uniformly_sampled_field(spark, tables_dir):
    actual = comparisons.spot_check(spark, tables_dir)
    pairs = run_sql(tables_dir, comparisons.SNAPSHOT_TABLE_COMPARE_SQL)
    assert_same_rows(actual.drop("probe"), to_tuples(pairs))

    rows = to_tuples(actual)
    for *values, probe in rows:
        position = int(probe[0])
        assert (
            probe
            == f"{position}: {'null' if values[position] is None else values[position]}"
        )
    pairs_per_app = Counter(row[0] for row in rows)
    counts = Counter(int(row[-1][0]) for row in rows if pairs_per_app[row[0]] == 1)
    for position in range(10):
        assert abs(counts[position] - counts.total() / 10) <= 2 * math.sqrt(
            counts.total()
        )


def test_spot_check_depends_on_seed_but_not_partitioning(spark):
    df = make_df(
        spark, [(str(i), "x", None) for i in range(100)], "a string, b string, c string"
    )
    expected = to_tuples(with_spot_check(df, seed=1))
    assert_same_rows(with_spot_check(df.repartition(7), seed=1), expected)
    assert set(to_tuples(with_spot_check(df, seed=2))) != set(expected)


@pytest.fixture(scope="module")
def payloads(spark):
    contents = [
        [{"app_id": "1", "n": "5"}, {"app_id": "1", "n": "x", "extra": "9"}],
        [
            {"app_id": "2", "n": "1"},
            {"n": "3", "app_id": "1"},
            {"app_id": "3", "n": "1"},
        ],
        [],
        [{"n": "1"}],
        [{"app_id": "1", "n": "1", "base_n": "2"}],
        [{"app_id": "1", "n": 1}],
        {"app_id": "1"},
    ]
    return make_df(
        spark, enumerate(map(json.dumps, contents)), "payload_id bigint, payload string"
    )


def test_each_request_gets_first_matching_status(spark, payloads):
    cases = [
        (0, 1, "ok", 2),
        (1, 2, "ok", 0),
        (0, 0, "ok", 4),
        (6, None, "missing_payload", None),
        (2, 6, "malformed", None),
        (2, 5, "empty_current", None),
        (3, 5, "no_key", None),
        (4, 5, "name_clash", None),
        (0, 5, "bad_record", None),
    ]
    requests = make_df(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], "compare_requests"
    )
    statuses = RequestBatch(requests, payloads).statuses().drop("n_curr", "n_base")
    assert_same_rows(statuses, [(i, *case[2:]) for i, case in enumerate(cases)])


def test_formula_and_filter_are_applied_per_request(spark, payloads):
    expressions = [
        ("z=n-base_n", None),
        ("n=n-base_n", "where n<base_n"),
        (None, "where n>base_n"),
        ("z=n+extra", None),
        ("z=n+n\n", None),
        (None, "where z>n"),
    ]
    rows = [(i, 0, 1, *exprs) for i, exprs in enumerate(expressions)]
    batch = RequestBatch(make_df(spark, rows, "compare_requests"), payloads)
    assert_same_rows(
        batch.evaluated_pairs(),
        [
            (0, 0, 1, "1", 2),
            (0, 1, 1, "1", None),
            (1, 0, 1, "1", 2),
            (2, 0, 1, "1", None),
        ],
    )
    assert_same_rows(
        batch.unusable_expressions().select("request_id", "problem"),
        [(3, "bad_formula"), (4, "bad_formula"), (5, "bad_filter")],
    )
