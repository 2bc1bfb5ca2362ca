"""Tests that stages buffering rows in memory scale task count, not task size, with input."""

import re

from pyspark.sql import functions as F

from tallydiff.operators.texts import profile_texts
from tallydiff.plans.sizing import estimated_bytes, shuffle_partitions
from tallydiff.plans.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan


def write_padded_table(df, bytes_per_row):
    """Materialize ``df`` with a synthetic column of hashes to inflate its size on disk."""
    seeds = F.sequence(F.lit(1), F.lit(bytes_per_row // 128))
    row_hash = F.xxhash64(*df.columns)
    padding = F.transform(
        seeds, lambda seed: F.sha2(F.concat_ws(" ", row_hash, seed), 512)
    )
    return materialize(df.withColumn("bulk", padding), "bulky")


def test_profile_texts_scans_large_input_once_with_bounded_task_size(spark):
    row_id = F.col("id")
    line_variants = F.array(
        F.lit(None), F.lit(""), F.lit("é!"), F.concat(F.lit("a a w"), row_id % 400)
    )
    df = spark.range(48000).select(
        F.floor(row_id / 24000).alias("text_id"),
        (row_id % 24000 % 20000).alias("line_no"),
        F.get(line_variants, (row_id % 4).cast("int")).alias("line"),
    )
    lines = write_padded_table(df, 1280)
    profiles = profile_texts(lines)
    assert_same_rows(
        profiles,
        [
            (text_id, 24000, 4000, 6000, 6000, 6000, 6000, 18000, 101, 8)
            for text_id in (0, 1)
        ],
    )

    plan = get_executed_plan(profiles)
    partition_counts = [
        int(n)
        for n in re.findall(r"hashpartitioning\(text_id\S+ \D[^)]* (\d+)\)", plan)
    ]
    assert (plan.count("FileScan"), plan.count("regexp_extract_all(line")) == (1, 1)
    assert (
        min(partition_counts)
        >= estimated_bytes(lines) / (8 << 20)
        > shuffle_partitions(spark)
    )
    assert len(partition_counts) == 2
