"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallydiff.session import is_local, session_settings
from tallydiff.sources.filesystem import Folder
from tallydiff.sources.tables import write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TableWriter = Callable[[DataFrame, str], DataFrame]
"""Writes a DataFrame to a new path and returns the written table."""


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names.

    All paths of one application lie under its id, so they can be cleared together once it ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/tallydiff/{app_id}/{label}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return that table.

    This truncates the lineage like a checkpoint, while downstream steps still get column pruning
    and accurate size statistics for join planning. Upstream shuffle files are removed immediately.
    """
    return _write_with_shuffle_cleanup(df, scratch_path(df.sparkSession, label))


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, label), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest state on disk."""

    def __init__(self, label: str, writer: TableWriter = write_table):
        self._label = label
        self._write = writer
        self._newest = None

    def store(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` the next state, then delete the previous checkpoint."""
        previous_path, self._newest = self._newest, scratch_path(
            df.sparkSession, self._label
        )
        checkpointed = _write_with_shuffle_cleanup(df, self._newest, self._write)
        if previous_path:
            Folder(df.sparkSession, previous_path).remove()
        return checkpointed


def _write_with_shuffle_cleanup(
    df: DataFrame, path: str, writer: TableWriter = write_table
) -> DataFrame:
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return writer(df, path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydiff-"))
    return sc.getCheckpointDir()
