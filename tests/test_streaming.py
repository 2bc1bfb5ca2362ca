"""Tests for streaming jobs across restarts, late data and micro-batch boundaries."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tallydiff.functions.metrics import FIELDS
from tallydiff.plans import joins
from tallydiff.sources import versioned
from tallydiff.sources.tables import SCHEMAS
from tallydiff.sources.versioned import VersionedTable
from tallydiff.streaming import records, reports, word_counts
from tallydiff.streaming.inbox import Inbox, replay
from tallydiff.streaming.keyed_table import KeyedTable
from tallydiff.streaming.sinks import Sink
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    stages_run,
    stop_at_commit,
    to_tuples,
)

START_TIME = datetime(2024, 3, 10)
EPOCH_OFFSET_MINUTES = (datetime(1970, 1, 1) - START_TIME) // timedelta(minutes=1)


def timestamp_at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_line(text, event_minute=0, arrival_minute=0):
    return (
        1,
        1,
        text,
        None,
        None if event_minute is None else timestamp_at(event_minute),
        timestamp_at(arrival_minute),
    )


def make_record(record_id, minutes, app_id="a", side="current"):
    return (
        record_id,
        side,
        json.dumps(dict.fromkeys(FIELDS, app_id)),
        timestamp_at(minutes),
    )


def split_by_side(df):
    return df.where("side = 'current'"), df.where("side = 'base'")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a named table's rows to the inbox and returns its stream."""

    def append_rows(table_name, *rows):
        inbox = Inbox(spark, f"{tmp_path}/inbox", SCHEMAS[table_name])
        inbox.deliver(make_df(spark, rows, table_name))
        return inbox.stream()

    return append_rows


@pytest.fixture
def sink(request, tmp_path):
    return Sink(f"{tmp_path}/job", state_partitions=getattr(request, "param", 2))


@pytest.fixture
def folders_read(monkeypatch):
    """Record the folders that ``VersionedTable`` reads during the test."""
    loaded_folders = []
    original_load = VersionedTable._load

    def load_spy(table, folders, commit):
        loaded_folders.extend(folders)
        return original_load(table, folders, commit)

    monkeypatch.setattr(VersionedTable, "_load", load_spy)
    return loaded_folders


@pytest.mark.parametrize("moment", ["before", "after"])
def test_running_counts_recover_after_failure(spark, deliver, sink, moment):
    def run_batch(text):
        lines = deliver("text_lines", make_line(text))
        word_counts.start_running_counts(lines, sink).awaitTermination()

    with stop_at_commit(moment):
        run_batch("a b")
    run_batch("b c")
    counts = word_counts.read_running_counts(spark, sink.path)
    assert_same_rows(counts, [("a", 1), ("b", 2), ("c", 1)])


def test_job_runs_with_processing_time_trigger_and_preserves_session_config(
    spark, deliver, sink
):
    original_conf = spark.conf.getAll
    lines = deliver("text_lines", make_line("a"))
    query = word_counts.start_running_counts(lines, replace(sink, every="1 second"))
    try:
        query.processAllAvailable()
        deliver("text_lines", make_line("a"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(word_counts.read_running_counts(spark, sink.path), [("a", 2)])
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_hourly_counts_keep_rows_at_lateness_limit_and_evict_closed_windows(
    spark, deliver, sink
):
    def run_batch(*lines):
        query = word_counts.start_hourly_counts(deliver("text_lines", *lines), sink)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    run_batch(
        make_line("a", 59, 60), make_line("b", 179, 179), make_line("future", 9000, 179)
    )
    run_batch(
        make_line("a", 59, 179),
        make_line("late", 58, 179),
        make_line("undated", None, 179),
        make_line("c", 600, 600),
    )
    assert run_batch(make_line("c", 601, 601)) == 1
    expected = [
        (timestamp_at(0), "a", 2),
        (timestamp_at(120), "b", 1),
        (timestamp_at(600), "c", 2),
    ]
    assert_same_rows(word_counts.read_hourly_counts(spark, sink.path), expected)

    late_sink = Sink(f"{sink.path}-late")
    word_counts.start_setting_aside(deliver("text_lines"), late_sink).awaitTermination()
    rejected_df = spark.read.parquet(f"{late_sink.path}/rows").select("line")
    assert_same_rows(rejected_df, zip(["future", "late", "undated"]))


def test_hourly_batch_is_evaluated_once_before_write(spark, deliver, sink):
    lines = deliver("text_lines", make_line("a b c d e f"))
    with stages_run(spark) as stages:
        word_counts.start_hourly_counts(lines, sink).awaitTermination()
    assert sum(not (s.shuffleWriteRecords() or s.outputRecords()) for s in stages) == 1


@pytest.mark.parametrize("moment", ["before", "after"])
def test_hourly_counts_recover_after_failure(spark, deliver, sink, moment):
    def run_batch(text):
        word_counts.start_hourly_counts(
            deliver("text_lines", make_line(text)), sink
        ).awaitTermination()

    with stop_at_commit(moment):
        run_batch("a b")
    run_batch(None)
    run_batch("b c")
    counts = word_counts.read_hourly_counts(spark, sink.path)
    assert_same_rows(
        counts,
        [
            (timestamp_at(0), "a", 1),
            (timestamp_at(0), "b", 2),
            (timestamp_at(0), "c", 1),
        ],
    )


def test_scheduled_job_checkpoints_state_as_snapshots_without_changelogs(deliver, sink):
    word_counts.start_hourly_counts(
        deliver("text_lines", make_line("a")), sink
    ).awaitTermination()
    state_files = Path(sink.path, "checkpoint/state").rglob("1.*")
    assert {path.suffix for path in state_files} - {".crc"} == {".zip"}


def test_scheduled_job_unloads_state_store_from_executors(spark, deliver, sink):
    query = word_counts.start_hourly_counts(deliver("text_lines", make_line("a")), sink)
    query.awaitTermination()
    state = spark._jvm.org.apache.spark.sql.execution.streaming.state
    store_id = state.StateStoreId(f"file:{sink.path}/checkpoint/state", 0, 0, "default")
    assert not state.StateStore.isLoaded(
        state.StateStoreProviderId(store_id, query._jsq.runId())
    )


def test_hourly_counts_of_edge_case_lines_persist_across_trigger_changes(
    spark, deliver, sink
):
    edge_cases = [
        make_line("a a"),
        make_line("a a"),
        make_line(None),
        make_line(""),
        make_line("!"),
        make_line("a", None),
    ]
    for trigger_interval in ("1 second", None, "1 second"):
        lines = deliver("text_lines", *edge_cases)
        query = word_counts.start_hourly_counts(
            lines, replace(sink, every=trigger_interval)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        word_counts.read_hourly_counts(spark, sink.path), [(timestamp_at(0), "a", 12)]
    )


def test_hourly_counts_at_and_before_the_epoch(spark, deliver, sink):
    for minutes in (
        EPOCH_OFFSET_MINUTES - 9001,
        EPOCH_OFFSET_MINUTES - 1,
        EPOCH_OFFSET_MINUTES,
    ):
        lines = deliver("text_lines", make_line("a", minutes, minutes))
        word_counts.start_hourly_counts(lines, sink).awaitTermination()
    expected = [
        (timestamp_at(EPOCH_OFFSET_MINUTES - minutes), "a", 1)
        for minutes in (9060, 60, 0)
    ]
    assert_same_rows(word_counts.read_hourly_counts(spark, sink.path), expected)


@pytest.mark.parametrize("moment", ["before", "after"])
def test_ingest_deduplicates_records_regardless_of_lateness(
    spark, deliver, sink, moment
):
    def run_batch(*rows):
        records.start_ingest(deliver("metric_records", *rows), sink).awaitTermination()

    invalid_record = make_record(2, 0, app_id=None)
    with stop_at_commit(moment):
        run_batch(
            make_record(1, 0),
            make_record(1, 0),
            invalid_record,
            make_record(3, 100_000),
        )
    run_batch(make_record(1, 0), invalid_record, make_record(4, -100_000))
    for output_name, expected_ids in {
        "accepted": [1, 3, 4],
        "quarantined": [2],
    }.items():
        stored_df = records.open_output(spark, sink.path, output_name).read()
        assert_same_rows(stored_df.select("record_id"), zip(expected_ids))


def test_compare_with_base_recovers_after_failure(spark, deliver, sink):
    base_df = make_df(spark, [("a", "1"), ("a", "1")], "base_snapshot")

    def run_batch(*rows):
        stream = deliver("metric_records", *rows)
        records.start_compare_with_base(stream, base_df, sink).awaitTermination()

    with stop_at_commit("after"):
        run_batch(make_record(1, 0), make_record(2, 0, app_id="unknown"))
    run_batch(make_record(1, 0), make_record(3, 5))
    compared_df = records.open_output(spark, sink.path, "compared").read()
    assert_same_rows(compared_df.select("record_id"), zip([1, 1, 3, 3]))


def test_base_snapshot_is_stored_and_scanned_for_hot_keys_once(
    spark, deliver, sink, as_if_large
):
    base_df = make_df(spark, [("a", "1")] * 50 + [("b", "2")], "base_snapshot")
    with (
        patch.object(
            records, "find_hot_keys", wraps=joins.find_hot_keys
        ) as startup_spy,
        patch.object(joins, "find_hot_keys", wraps=joins.find_hot_keys) as batch_spy,
    ):
        for record_id, snapshot_df in enumerate([base_df, base_df.limit(0)]):
            stream = deliver("metric_records", make_record(record_id, 0))
            records.start_compare_with_base(
                stream, snapshot_df, sink
            ).awaitTermination()
    assert startup_spy.call_count == 1
    assert all("record_id" in call.args[0].columns for call in batch_spy.call_args_list)
    assert records.open_output(spark, sink.path, "compared").read().count() == 100


@pytest.fixture
def match_sides(spark, deliver, sink):
    def run_batch(*rows):
        streams = split_by_side(deliver("metric_records", *rows))
        records.start_two_sided_compare(*streams, sink).awaitTermination()
        return records.read_two_sided_pairs(spark, sink.path).select(
            "record_id", "base_record_id"
        )

    return run_batch


@pytest.mark.parametrize("moment", ["before", "after"])
def test_stream_join_matches_records_across_restart(match_sides, moment):
    early_records = [make_record(i, 0) for i in range(5)]
    with stop_at_commit(moment):
        match_sides(
            *early_records, make_record(9, 0, "b"), make_record(10, 60, "b", "base")
        )
    pairs = match_sides(
        make_record(10, 60, "b", "base"),
        make_record(11, 60, "a", "base"),
        make_record(12, 61, "a", "base"),
        make_record(13, 120, "b"),
        make_record(14, 121, "b"),
    )
    assert_same_rows(pairs, [*((i, 11) for i in range(5)), (9, 10), (13, 10)])


def test_stream_join_matches_out_of_order_records_at_and_before_the_epoch(match_sides):
    times = [0, EPOCH_OFFSET_MINUTES, EPOCH_OFFSET_MINUTES - 10_000]
    match_sides(*(make_record(i, minutes) for i, minutes in enumerate(times)))
    pairs = match_sides(
        *(make_record(i, t - 30, side="base") for i, t in enumerate(times))
    )
    assert_same_rows(pairs, [(0, 0), (1, 1), (2, 2)])


@pytest.mark.parametrize("sink", [8], indirect=True)
def test_stream_join_splits_new_hot_key_after_restart(match_sides, as_if_large):
    partition_shares = []

    def skew_join_spy(*args):
        joined_df = joins.skew_join(*args)
        partition_shares.append(largest_partition_share(joined_df))
        return joined_df

    match_sides(
        *(make_record(-i, 0, f"quiet{i}") for i in range(2, 50)),
        make_record(-1, 0, side="base"),
    )
    with patch.object(records, "skew_join", skew_join_spy):
        assert match_sides(*(make_record(i, 1) for i in range(600))).count() == 600
    assert max(partition_shares) < 1 / 2


def test_stream_join_prunes_date_partitions(match_sides, folders_read):
    for day in (0, 5, 5):
        folders_read.clear()
        match_sides(make_record(day, 1440 * day + 600))
    assert {folder.partition("=")[2] for folder in folders_read} == {"2024-03-15"}


def test_stream_join_skips_earlier_hours_within_date_partition(spark, match_sides):
    match_sides(*(make_record(i, i % 300, f"app{i}") for i in range(2000)))
    with stages_run(spark) as stages:
        pairs = match_sides(make_record(-1, 600), make_record(-2, 601, side="base"))
    assert 0 < sum(stage.inputRecords() for stage in stages) < 100
    assert_same_rows(pairs, [(-1, -2)])


@pytest.mark.parametrize("sink", [8], indirect=True)
def test_stream_join_is_evaluated_once_and_limits_file_count(
    spark, match_sides, as_if_large
):
    times = [0] * 300 + [1440 * day for day in range(1, 10)] * 5
    rows = [
        make_record(i, t, f"app{i}", s)
        for i, t in enumerate(times)
        for s in ("current", "base")
    ]
    with stages_run(spark) as stages:
        pairs = match_sides(*rows)
    assert (
        sum(
            stage.shuffleReadRecords() - stage.shuffleWriteRecords() for stage in stages
        )
        == 0
    )
    assert_same_rows(pairs, [(i, i) for i in range(len(times))])
    files_per_day = Counter(path.split("/")[-2] for path in pairs.inputFiles())
    assert files_per_day.pop("stored_day=2024-03-10") > 2
    assert set(files_per_day.values()) == {1}


def test_stream_join_resumes_from_table_without_numeric_timestamps(
    match_sides, monkeypatch
):
    monkeypatch.setattr(versioned, "_FOLDERS_BEFORE_FOLDING", 2)
    with patch.object(records, "_with_arrival", lambda df, table: df):
        match_sides(make_record(1, 0))
        match_sides(make_record(2, 1), make_record(3, 2))
    pairs = match_sides(make_record(1, 0), make_record(4, 60, side="base"))
    assert_same_rows(pairs, [(1, 4), (2, 4), (3, 4)])


def test_stream_join_handles_nulls_reused_ids_and_all_invalid_batches(match_sides):
    undated_record = (*make_record(7, 0)[:3], None)
    match_sides((1, "current", None, timestamp_at(0)))
    match_sides(
        make_record(1, 0),
        make_record(1, 0),
        make_record(None, 1),
        make_record(2, 2, side=None),
        undated_record,
    )
    match_sides(make_record(3, 3, app_id=None))
    match_sides(undated_record)
    pairs = match_sides(
        make_record(1, 10),
        make_record(4, 20, side="base"),
        make_record(4, 20, side="base"),
    )
    assert_same_rows(pairs, [(1, 4), (1, 4), (None, 4)])


def test_latest_compare_handles_late_and_corrected_reports(spark, deliver, sink):
    def run_batch(*rows):
        report_rows = [
            (i, "a", str(i), None, None, dt, timestamp_at(minutes))
            for i, dt, minutes in rows
        ]
        stream = deliver("app_reports", *report_rows)
        reports.start_latest_compare(stream, sink, 2024).awaitTermination()
        latest_df = reports.read_latest_compare(spark, sink.path)
        return latest_df.select(
            "report_date", "order_num", "base_date", "base_order_num"
        )

    with stop_at_commit("before"):
        run_batch((1, "0301", 0), (2, "0305", 50))
    latest_df = run_batch(
        (3, "0305", 40), (4, "0303", 60), (5, "0303", 60), (6, "0301", 70)
    )
    assert_same_rows(latest_df, [(date(2024, 3, 5), 2, date(2024, 3, 3), 5)])


def test_single_app_batch_does_not_scan_stored_apps(spark, deliver, sink, folders_read):
    for num_apps in (500, 1):
        rows = [
            (i, str(i), "1", None, None, f"030{num_apps % 9}", timestamp_at(0))
            for i in range(num_apps)
        ]
        reports.start_latest_compare(
            deliver("app_reports", *rows), sink, 2024
        ).awaitTermination()
    assert not folders_read
    assert (
        reports.read_latest_compare(spark, sink.path).dropna(subset="base_date").count()
        == 1
    )


def test_keyed_table_compaction_preserves_upserts(spark, sink, monkeypatch):
    monkeypatch.setattr(versioned, "_FOLDERS_BEFORE_FOLDING", 3)
    table = KeyedTable(spark, sink.path, ["key"])
    for step in range(5):
        updates_df = make_df(spark, [(-1, -step), (step, 0)], "key int, value int")
        table.upsert(updates_df, f"step {step}")
    assert_same_rows(table.read(), [(-1, -4), *((step, 0) for step in range(5))])
    assert len(VersionedTable(spark, sink.path).unused_folders()) == 3


def test_keyed_table_merges_only_updated_partitions(spark, sink):
    table = KeyedTable(spark, sink.path, ["day", "key"], "day")
    schema = "day date, key int, n int"
    unchanged_rows = [(date(2024, 3, 1), key, 1) for key in (None, *range(100))]
    original_row, updated_row = ((date(2024, 3, 2), None, n) for n in (5, 2))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(spark, [], schema), "empty")
    assert_same_rows(table.read(), [])
    table.upsert(make_df(spark, [*unchanged_rows, original_row], schema), "first")
    table.upsert(make_df(spark, [updated_row], schema), "second")
    with stages_run(spark) as stages:
        assert_same_rows(table.read(), [*unchanged_rows, updated_row])
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 2


def test_replay_delivers_rows_exactly_once_in_order(spark):
    rows = [(timestamp_at(minutes // 2),) for minutes in range(400)]
    df = make_df(spark, reversed(rows), "arrived timestamp_ntz")
    deliveries = replay(df, "arrived", deliveries=4)
    inbox_snapshots = [
        sorted(to_tuples(spark.read.parquet(inbox.path))) for inbox in deliveries
    ]
    assert inbox_snapshots == [rows[:100], rows[:200], rows[:300], rows]
