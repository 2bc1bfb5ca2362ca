"""Helpers for building inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydiff.sources.filesystem import Folder
from tallydiff.sources.tables import SCHEMAS


def make_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples; ``ddl`` is a DDL schema or a standard table name."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_tables(tables_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def read_stored_rows(tables_dir, name, *columns):
    return to_tuples(
        pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns) or None)
    )


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result):
    """Return the rows of a DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected tuples in any order, with float tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def extract_floats(rows):
        ordered = sorted(rows, key=non_float_key)
        return [value for row in ordered for value in row if isinstance(value, float)]

    actual = to_tuples(actual)
    expected = list(expected)
    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    assert not (
        actual_counts - expected_counts or expected_counts - actual_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


def largest_partition_share(df):
    partitions = df.withColumn("partition", F.spark_partition_id()).toPandas()[
        "partition"
    ]
    return partitions.value_counts(normalize=True).max()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("+- == Initial Plan ==", 1)[0]
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds()})
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    retained_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    attempts = map(context.statusStore().lastStageAttempt, retained_ids)
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


@contextmanager
def stop_at_commit(failure_point):
    """Inject a failure ``before`` or ``after`` the block's first commit and assert it is raised."""
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if failure_point == "after":
            original_publish(folder, name, text)
        raise RuntimeError("simulated stop")

    with patch.object(Folder, "publish_text", failing_publish):
        with pytest.raises(Exception, match="simulated stop"):
            yield
