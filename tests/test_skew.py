"""Tests that skew-resistant plans match their naive equivalents and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallydiff.plans.groups import latest_per_key, top_per_group, with_group_totals
from tallydiff.plans.joins import find_hot_keys, salt_join_inputs, skew_join
from tallydiff.plans.ordered import (
    with_number_and_next_row,
    with_previous_row,
    with_running_sums,
)
from tallydiff.plans.workspace import materialize
from tallydiff.queries import comparisons
from tallydiff.session import session_settings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    largest_partition_share,
    to_tuples,
    write_tables,
)

NUM_PARTITIONS = 16


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)}):
        yield


def make_skewed_df(spark, hot_key, value_col="value", num_rows=6000):
    """Return a DataFrame with ``hot_key`` in a third of the rows and six rows per other key."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.floor(F.col("id") / 9)
    )
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(value_col))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("left_key, right_key", [(1, 2), (1, 1), (None, None), (-5, 1)])
def test_salted_join_matches_plain_join(spark, how, left_key, right_key):
    left = make_skewed_df(spark, left_key, "a", 600)
    right = make_skewed_df(spark, right_key, "b", 300)
    assert_same_rows(
        skew_join(left, right, ["key"], how), to_tuples(left.join(right, "key", how))
    )


@pytest.mark.parametrize(
    "hot_side, hot_key, how", [(0, 1, "inner"), (1, 1, "inner"), (0, None, "left")]
)
def test_hot_key_is_split_across_partitions(spark, hot_side, hot_key, how):
    join_inputs = [spark.range(700).toDF("key")]
    join_inputs.insert(hot_side, make_skewed_df(spark, hot_key))
    assert (
        largest_partition_share(join_inputs[0].join(join_inputs[1], "key", how)) > 1 / 3
    )
    assert (
        largest_partition_share(skew_join(*join_inputs, ["key"], how))
        < 2 / NUM_PARTITIONS
    )


def test_duplicate_rows_are_split_across_partitions(spark):
    duplicates = spark.range(6000, numPartitions=40).select(
        (F.col("id") * 0).alias("key")
    )
    joined = skew_join(duplicates, spark.range(700).toDF("key"), ["key"])
    assert largest_partition_share(joined) < 1 / 4


@pytest.mark.parametrize(
    "name", ["inner_join", "prefix_flatten", "snapshot_table_compare"]
)
def test_queries_split_hot_key_duplicates_from_single_file(spark, tmp_path, name):
    apps = [(str(app), "1", "1", "1", "0317") for app in range(4000)]
    tables = {"curr_snapshot": apps + apps[:1] * 2000, "base_snapshot": apps}
    joined = getattr(comparisons, name)(spark, write_tables(tmp_path, tables))
    assert largest_partition_share(joined) < 2.5 / NUM_PARTITIONS


def test_salt_uses_row_position_only_when_well_defined(spark):
    materialized = materialize(make_skewed_df(spark, 1), "skewed")
    for df, num_position_salts in (
        (materialized.where("value > 5"), 2),
        (materialized.distinct(), 0),
    ):
        plan = (
            skew_join(df, df.toDF("key", "other"), ["key"])
            ._jdf.queryExecution()
            .analyzed()
        )
        assert plan.toString().count("SPARK_PARTITION_ID") == 2 - num_position_salts


def test_nested_rows_from_single_partition_are_split(spark):
    df = make_skewed_df(spark, 1).coalesce(1)
    nested = df.select("key", F.struct("value"), F.create_map("key", "key"))
    assert (
        largest_partition_share(
            skew_join(nested, spark.range(700).toDF("key"), ["key"])
        )
        < 1 / 6
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    df = make_skewed_df(spark, 1)
    hot_keys = find_hot_keys(df, ["key"])
    original, retried = (
        salt_join_inputs(attempt, df, ["key"], hot_keys, {})[0]
        for attempt in (df, df.sortWithinPartitions(F.desc("value")))
    )
    assert_same_rows(retried, to_tuples(original))


def test_only_hot_keys_are_salted(spark):
    assert len(find_hot_keys(make_skewed_df(spark, 1), ["key"])) == 1
    assert find_hot_keys(make_skewed_df(spark, 1), ["key", "value"]) == {}


def test_group_totals_match_window_aggregates(spark):
    df = make_skewed_df(spark, 1)
    window = Window.partitionBy("key")
    actual = with_group_totals(df, "key", n=F.count("*"), top=F.max("value"))
    expected = df.select("*", F.count("*").over(window), F.max("value").over(window))
    assert_same_rows(actual, to_tuples(expected))
    assert largest_partition_share(actual) < 2 / NUM_PARTITIONS


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_matches_row_number_window(spark, k):
    df = make_skewed_df(spark, 1)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = df.withColumn("place", row_number).where(F.col("place") <= k)
    assert_same_rows(
        top_per_group(df, ["key"], [F.desc("value")], k), to_tuples(expected)
    )


def test_groups_are_reduced_before_shuffle(spark):
    df = make_skewed_df(spark, 1)
    assert "3, Partial" in get_executed_plan(top_per_group(df, ["key"], ["value"], 3))
    assert "partial_max" in get_executed_plan(latest_per_key(df, ["key"], ["value"]))


def test_running_sums_match_global_window(spark):
    df = make_skewed_df(spark, 1)
    order_by = [F.desc("key"), "value"]
    actual = with_running_sums(df, order_by, so_far=F.col("value"))
    running_sum = F.sum("value").over(Window.orderBy(*order_by))
    assert_same_rows(
        actual, to_tuples(df.select("*", running_sum, F.lit(sum(range(6000)))))
    )
    assert largest_partition_share(actual) < 2 / NUM_PARTITIONS


def test_previous_row_matches_lag(spark):
    df = make_skewed_df(spark, 1)
    actual = with_previous_row(df, "key", ["value"]).select(
        "key", "value", "previous.value"
    )
    lag = F.lag("value").over(Window.partitionBy("key").orderBy("value"))
    assert_same_rows(actual, to_tuples(df.select("*", lag)))
    assert largest_partition_share(actual) < 2 / NUM_PARTITIONS


def test_number_and_next_row_match_row_number_and_lead(spark):
    df = make_skewed_df(spark, 1)
    window = Window.partitionBy("key").orderBy("value")
    numbered = with_number_and_next_row(df, "key", ["value"])
    actual = numbered.withColumn("next", F.col("next.value"))
    expected = df.select("*", F.row_number().over(window), F.lead("value").over(window))
    assert_same_rows(actual, to_tuples(expected))
    assert largest_partition_share(actual) < 2 / NUM_PARTITIONS
