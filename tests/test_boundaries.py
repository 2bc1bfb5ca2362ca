"""Test query boundary conditions against hand-computed expected rows."""

import json
import math
from datetime import date, datetime

import pytest

from tallydiff.functions.metrics import FIELDS
from tallydiff.queries import comparisons, history, records, requests, words
from tests.support import assert_same_rows, write_tables


def march_date(day):
    return date(2024, 3, day)


def march_timestamp(hour, day=20):
    return datetime(2024, 3, day, hour)


def make_json_body(app_id, orders="1", users="1"):
    return json.dumps(dict(zip(FIELDS, (app_id, orders, users, "0", "0317"))))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_alerts_require_at_least_four_days_mean_of_ten_and_twofold_change(run):
    series = {
        "doubled": {1: 10, 2: 10, 3: 10, 4: 10, 8: 20},
        "almost": {1: 10, 2: 10, 3: 10, 4: 11, 8: 20},
        "halved": {1: 10, 2: 10, 3: 10, 4: 10, 8: 5},
        "eight days back": {1: 10, 2: 10, 3: 10, 4: 10, 9: 99},
        "small mean": {1: 10, 2: 10, 3: 10, 4: 9, 5: 99},
        "three numbers": {1: 10, 2: "N/A", 3: 10, 4: 10, 5: 99},
    }
    days = [
        (app, day, str(n))
        for app, values in series.items()
        for day, n in values.items()
    ]
    reports = [
        (i, a, n, None, None, f"03{day:02d}", march_timestamp(0))
        for i, (a, day, n) in enumerate(days)
    ]
    assert_same_rows(
        run(history.rolling_baseline_alerts, app_reports=reports),
        [
            ("doubled", march_date(8), "order_num", 20, 10.0, 4, "up"),
            ("halved", march_date(8), "order_num", 5, 10.0, 4, "down"),
        ],
    )


def test_gaps_include_leap_day_and_extend_to_last_valid_date(run):
    days = [
        ("a", "0228"),
        *[("a", "0301")] * 2,
        ("b", "0303"),
        (None, "0309"),
        ("b", "310"),
    ]
    reports = [
        (i, app, None, None, None, dt, march_timestamp(0))
        for i, (app, dt) in enumerate(days)
    ]
    leap_day = date(2024, 2, 29)
    expected = [
        ("a", leap_day, leap_day, 1, True),
        ("a", march_date(2), march_date(3), 2, False),
    ]
    assert_same_rows(run(history.reporting_gaps, app_reports=reports), expected)


def test_schema_drift_skips_invalid_payloads_and_breaks_ties_by_id(run):
    payloads = [
        (9, "f", '[{"a": 1, "b": null}]', march_timestamp(1)),
        (1, "f", '[1, {"x": 1}]', march_timestamp(2)),
        (3, "f", "[{}]", march_timestamp(3)),
        (2, "f", '[{"\\u0061": 1, "B": 1}, {"late": 1}]', march_timestamp(3)),
        (4, "F", '[{"z": 1}]', march_timestamp(4)),
        (5, None, '[{"y": 1}]', march_timestamp(5)),
    ]
    changes = [
        (2, "B", 9, "added"),
        (2, "b", 9, "dropped"),
        *((3, c, 2, "dropped") for c in "aB"),
    ]
    assert_same_rows(
        run(records.schema_drift, snapshot_payloads=payloads).drop("feed"), changes
    )


def test_baseline_chains_use_earliest_valid_request_and_stop_at_cycles(run):
    edges = [(2, 2, 0), (2, 99, 0), (2, 7, 2), (2, 1, 1), (2, 7, 1), (3, 2, 0)]
    edges += [(4, 5, 0), (5, 4, 0), (6, 5, 0)]
    chains = run(
        requests.baseline_chains,
        snapshot_payloads=[(i, None, None, march_timestamp(0)) for i in range(1, 8)],
        compare_requests=[
            (i, c, b, None, None, march_timestamp(hour))
            for i, (c, b, hour) in enumerate(edges)
        ],
    )
    rooted = [(1, None, 1, 0), (2, 1, 1, 1), (3, 2, 1, 2), (7, None, 7, 0)]
    assert_same_rows(
        chains, [*rooted, (4, 5, None, None), (5, 4, None, None), (6, 5, None, None)]
    )


def test_corrections_compare_first_and_last_reports_numerically(run):
    reports = [
        (1, "a", "5", "07", "1", "0301", march_timestamp(1)),
        (2, "a", "9", "9", "9", "0301", march_timestamp(3)),
        (3, "a", "6", "7", "N/A", "0301", march_timestamp(3)),
        (4, "a", "8", "8", "8", "0302", march_timestamp(4)),
    ]
    changes = [("order_num", 6, 5), ("deal_user_cnt", None, 1)]
    expected = [("a", march_date(1), 7200, *change) for change in changes]
    assert_same_rows(run(history.report_corrections, app_reports=reports), expected)


def test_exception_report_compares_fields_numerically(run):
    current = {
        "a": ("9", "1000"),
        "b": ("9", "0200"),
        "c": ("9", "100"),
        "d": ("N/A", "500"),
    }
    base = {"a": ("10", "999"), "b": ("10", "200"), "c": ("10", "5"), "d": ("10", "5")}
    rows = [
        (0, side, make_json_body(app, *values), march_timestamp(0))
        for side, apps in (("current", current), ("base", base))
        for app, values in apps.items()
    ]
    report = run(comparisons.snapshot_exception_report, metric_records=rows)
    assert_same_rows(
        report.select("app_id", "dau", "base_dau", "gain"), [("a", "1000", "999", -1)]
    )


def test_consolidation_prefers_latest_record_then_wide_format(run):
    def make_long_body(*values):
        return json.dumps(
            [
                {"column": k, "value": v}
                for k, v in json.loads(make_json_body(*values)).items()
            ]
        )

    wide = [(1, "current", make_json_body("a", "1"), march_timestamp(1))] * 2
    wide += [
        (2, "current", make_json_body("", "7"), march_timestamp(1)),
        (3, "base", make_json_body("a"), march_timestamp(9)),
    ]
    long = [
        (5, make_long_body("a", "2"), march_timestamp(1)),
        (2, make_long_body("", "7"), march_timestamp(2)),
        (6, make_long_body("a", None), march_timestamp(9)),
    ]
    snapshot = run(records.snapshot_consolidate, metric_records=wide, metric_pairs=long)
    expected = [("a", "1", "wide", 1, 2, True), ("", "7", "long", 2, 2, False)]
    assert_same_rows(snapshot.drop("dau", "deal_user_cnt", "dt"), expected)


def test_user_flows_include_inactive_day_but_stop_at_last_active_day(run):
    visits = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 2), (1, 5), (None, 9)]
    events = [
        (0, march_timestamp(0, day), user, "view", 0.0, '{"k": 7}')
        for user, day in visits
    ]
    expected = [
        ("007", march_date(1), 2, 0, 2, 0, 0, 0),
        ("007", march_date(2), 2, 2, 1, 1, 0, 1),
        ("007", march_date(3), 0, 2, 0, 0, 0, 2),
        ("007", march_date(5), 1, 0, 0, 0, 1, 0),
    ]
    assert_same_rows(run(history.active_user_flows, events=events), expected)


@pytest.mark.parametrize("old_files", [0, 1])
def test_word_count_rerun_is_rejected_then_overwrites_output(run, old_files):
    first_written = datetime(2024, 2, 29, 23) if old_files else march_timestamp(0, 1)
    files = [
        (1, "a.txt", b"to be", first_written),
        (2, "b.txt", b"to", march_timestamp(0, 1)),
    ]
    expected = [(3, "replaced", "to: 2"), (3, "replaced", "be: 1")]
    for line in ["to: 1", "be: 1"] * old_files:
        expected += [(1, "written", line), (2, "refused", line)]
    assert_same_rows(run(words.word_count_rerun, text_files=files), expected)
