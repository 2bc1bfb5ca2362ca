"""Tests for intermediate result storage and scan parallelism."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import IterationCheckpointer, materialize, scratch_path


def make_session_without_checkpoint_dir(master):
    spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    context = spark.sparkContext
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    return spark


def test_materialize_writes_to_unique_paths_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_files, second_files = (
        materialize(spark.range(1), "numbers").inputFiles() for _ in range(2)
    )
    assert first_files and all(
        checkpoint_dir in file for file in first_files + second_files
    )
    assert not set(first_files) & set(second_files)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer, state_df = IterationCheckpointer("doubling"), spark.range(3)
    for _ in range(3):
        state_df = checkpointer.store(state_df.selectExpr("2 * id AS id"))
    assert sorted(row.id for row in state_df.collect()) == [0, 8, 16]
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/doubling-*")))
        == 1
    )


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert "tallydiff-" in scratch_path(
        make_session_without_checkpoint_dir("local[2]"), "x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(make_session_without_checkpoint_dir("yarn"), "x")


@pytest.mark.parametrize("row_groups, is_spread", [(1, True), (16, False)])
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, row_groups, is_spread
):
    random_table = pa.table({"x": np.random.default_rng(0).random(2**21)})
    pq.write_table(
        random_table, tmp_path / "noise.parquet", row_group_size=2**21 // row_groups
    )
    df = spark.read.parquet(str(tmp_path))
    assert (ensure_parallelism(df) is not df) == is_spread
