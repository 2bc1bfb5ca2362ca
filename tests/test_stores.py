"""Tests for atomic, idempotent writes to versioned tables."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallydiff.jobs.history import add_to_history, read_history, read_snapshot_as_of
from tallydiff.jobs.ingest import publish_snapshots
from tallydiff.jobs.upserts import (
    read_baseline,
    read_daily_metrics,
    upsert_baseline,
    upsert_daily_metrics,
)
from tallydiff.jobs.word_count import (
    add_to_counts,
    get_batch_count_changes,
    read_counts,
)
from tallydiff.session import session_settings
from tallydiff.sources import versioned
from tallydiff.sources.versioned import VersionedTable
from tests.support import assert_same_rows, make_df, stop_at_commit


def test_count_batch_is_applied_exactly_once_across_failures_and_retries(
    spark, tmp_path
):
    table_path = str(tmp_path)
    first_df, second_df = (
        make_df(spark, [(line,)], "line string") for line in (" a b", "b c")
    )
    add_to_counts(first_df, table_path, "day 1/2")
    with stop_at_commit("before"):
        add_to_counts(second_df, table_path, "day 2/2")
    assert_same_rows(read_counts(spark, table_path), [("", 1), ("a", 1), ("b", 1)])

    with stop_at_commit("after"):
        add_to_counts(second_df, table_path, "day 2/2")
    add_to_counts(second_df, table_path, "day 2/2")
    add_to_counts(first_df, table_path, "day 1/2")
    expected = [("", 1, 0, 1), ("a", 1, 0, 1), ("b", 1, 1, 2), ("c", 0, 1, 1)]
    assert_same_rows(get_batch_count_changes(spark, table_path, "day 2/2"), expected)
    assert (
        get_batch_count_changes(spark, table_path, "day 1/2")
        .where("n_added = n")
        .count()
        == 3
    )


def test_baseline_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table_path = str(tmp_path)
    initial_df = make_df(
        spark, [("1", "old"), ("2", "old")], "app_id string, dau string"
    )
    updates_df = make_df(
        spark, [("new", "2"), ("new", "3")], "dau string, app_id string"
    )
    upsert_baseline(initial_df, table_path, "monday")
    with stop_at_commit("before"):
        upsert_baseline(updates_df, table_path, "tuesday")
    assert_same_rows(
        read_baseline(spark, table_path).drop("action"), [("1", "old"), ("2", "old")]
    )

    expected = [("old", "1", "kept"), ("new", "2", "updated"), ("new", "3", "inserted")]
    for _ in range(2):
        upsert_baseline(updates_df, table_path, "tuesday")
        assert_same_rows(read_baseline(spark, table_path), expected)
    upsert_baseline(updates_df, table_path, "tuesday under another name")
    assert_same_rows(
        read_baseline(spark, table_path).drop("action"), [row[:2] for row in expected]
    )


def test_upsert_rewrites_only_affected_partitions_and_keeps_latest_report(
    spark, tmp_path
):
    def upsert(batch_id, *reports):
        rows = [
            (i, app, n, n, n, dt, datetime(2024, 3, day))
            for i, app, n, dt, day in reports
        ]
        upsert_daily_metrics(
            make_df(spark, rows, "app_reports"), str(tmp_path), batch_id, 2024
        )
        return read_daily_metrics(spark, str(tmp_path))

    first_batch = [
        (1, "a", "1", "0301", 2),
        (2, "a", "2", "0302", 5),
        (3, "b", "3", "0302", 3),
    ]
    second_batch = [
        (4, "a", "4", "0302", 4),
        (5, "b", "N/A", "0302", 3),
        (6, None, "6", "0303", 4),
    ]
    before_df = upsert("first", *first_batch)
    with stop_at_commit("after"):
        upsert("second", *second_batch)
    after_df = upsert("second", *second_batch)

    expected = [("a", 1, 1), ("a", 2, 2), ("b", 2, None)]
    assert_same_rows(after_df.selectExpr("app_id", "day(report_date)", "dau"), expected)
    shared_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert {Path(file).parent.name for file in shared_files} == {
        "stored_day=2024-03-01"
    }
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(quarantine_df.select("report_id", "reason"), [(6, "no_app_id")])


def test_commit_rejects_duplicate_batch_and_stale_writer(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(1), "a")
    with pytest.raises(ValueError, match="already in"):
        table.commit(spark.range(2), "a")
    with pytest.raises(RuntimeError, match="Another writer"):
        stale_table.commit(spark.range(3), "b")
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,)])


def test_replaced_folders_stay_readable_and_are_reported_as_unused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1), "a")
    table.commit(
        spark.range(5, 6), "b", replacing=table.folders_overlapping(spark.range(0))
    )
    assert_same_rows(table.read(), [(5,)])
    assert_same_rows(table.read(table.version_after("a")), [(0,)])
    assert_same_rows(spark.read.parquet(*table.unused_folders()), [(0,)])


def test_batch_is_recorded_when_writer_fails_right_after_commit(spark, tmp_path):
    with stop_at_commit("after"):
        VersionedTable(spark, str(tmp_path)).commit(spark.range(1), "a")
    for batch_id in "bcade":
        VersionedTable(spark, str(tmp_path)).append(spark.range(1), batch_id)
    table = VersionedTable(spark, str(tmp_path))
    assert [table.version_after(batch_id) for batch_id in "abcdef"] == [
        1,
        2,
        3,
        4,
        5,
        None,
    ]


def test_compaction_merges_small_batches_and_skips_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_FOLDERS_BEFORE_FOLDING", 3)
    table = VersionedTable(spark, str(tmp_path), "day")
    day = F.lit(date(2024, 3, 1))
    table.append(spark.range(-100_000, 0).withColumn("day", day), "large")
    (large_folder,) = table.folders
    for i in range(12):
        table.append(spark.range(i, i + 1).withColumn("day", day), str(i))
        assert large_folder in table.folders and len(table.folders) <= 4
    assert_same_rows(table.read().where("id >= 0").select("id"), zip(range(12)))


@pytest.mark.parametrize("published", [False, True])
def test_partitioned_write_limits_file_count_and_splits_skewed_partition(
    spark, tmp_path, as_if_large, published
):
    df = spark.range(9000).selectExpr(
        "string(id) AS app_id",
        "DATE '2024-02-01' + int(if(id % 3 = 0, 0, id % 35)) AS report_date",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        if published:
            stored_df = publish_snapshots(df.distinct(), f"{tmp_path}/out")
        else:
            table = VersionedTable(spark, str(tmp_path), "report_date")
            table.commit(df.distinct(), "batch")
            stored_df = table.read()
    files = stored_df.inputFiles()
    assert len(files) <= 64 + 35
    assert sum("=2024-02-01" in file for file in files) > 15


def test_history_handles_out_of_order_batches_and_point_in_time_reads(spark, tmp_path):
    table_path = str(tmp_path)
    report_date = date(2024, 3, 1)

    def at_hour(hour):
        return datetime(2024, 3, 10, hour)

    def add_batch(batch_id, *reports):
        rows = [
            (i, "a", orders, None, None, "0301", at_hour(hour))
            for i, orders, hour in reports
        ]
        add_to_history(make_df(spark, rows, "app_reports"), table_path, batch_id, 2024)

    add_batch("ends", (1, "5", 1), (4, "5", 4))
    late_reports = [(2, "9", 2), (3, "05", 2), (3, "05", 2)]
    with stop_at_commit("after"):
        add_batch("middle", *late_reports)
    for _ in range(2):
        add_batch("middle", *late_reports)

    versions = read_history(spark, table_path).select(
        "version", "report_id", "valid_from", "valid_to"
    )
    assert_same_rows(
        versions,
        [
            (1, 1, at_hour(1), at_hour(2)),
            (2, 3, at_hour(2), at_hour(4)),
            (3, 4, at_hour(4), None),
        ],
    )
    for hour, orders in {0: [], 1: ["5"], 2: ["05"], 9: ["5"]}.items():
        snapshot_df = read_snapshot_as_of(spark, table_path, report_date, at_hour(hour))
        assert_same_rows(snapshot_df, [("a", n, None, None, "0301") for n in orders])
