"""File-based word count jobs and an incrementally updated table of counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.text import parse_count_line
from tallydiff.operators.counting import count_tokens, explode_tokens, format_counts
from tallydiff.sources.text_files import read_lines, write_lines
from tallydiff.sources.versioned import VersionedTable


def count_words_in_files(
    spark: SparkSession,
    input_glob: str,
    output_path: str,
    filename_glob: str | None = None,
    mode: str = "refuse",
    allow_no_files: bool = False,
) -> DataFrame:
    """Count tokens in text files, write ``word: count`` shards and return the written lines.

    Fails if ``output_path`` exists, unless ``mode`` is ``overwrite``, which replaces it entirely.
    Also fails if ``input_glob`` matches no files, unless ``allow_no_files`` is set.
    """
    if not output_path:
        raise ValueError("An output path is required")
    try:
        lines = read_lines(spark, input_glob, filename_glob)
    except FileNotFoundError:
        if not allow_no_files:
            raise
        lines = spark.createDataFrame([], "line string")
    return write_lines(format_counts(count_tokens(lines)), output_path, mode)


def add_to_counts(lines: DataFrame, store: str, batch_id: str) -> None:
    """Merge the token counts of ``lines`` into the ``word: count`` files in ``store``.

    Only the new text and the stored counts are read. Already committed batches are skipped.
    """
    table = _open_table(lines.sparkSession, store)
    if batch_id in table:
        return
    counts = explode_tokens(lines).select(
        F.col("token").alias("word"), F.lit(1).alias("n")
    )
    if table.version:
        counts = counts.unionByName(table.read().select(parse_count_line("line")))
    merged = format_counts(counts.groupBy("word").agg(F.sum("n").alias("n")))
    table.commit(merged, batch_id, replacing=table.folders)


def read_counts(spark: SparkSession, store: str, as_of: str | None = None) -> DataFrame:
    """Read ``word`` and ``n`` from the latest version, or the one committed by batch ``as_of``."""
    table = _open_table(spark, store)
    return _read_counts_at_version(
        table,
        table.version if as_of is None else _get_version_after_batch(table, as_of),
    )


def get_batch_count_changes(
    spark: SparkSession, store: str, batch_id: str
) -> DataFrame:
    """Return each stored word's count before and after a batch, along with the delta."""
    table = _open_table(spark, store)
    version = _get_version_after_batch(table, batch_id)
    counts = _read_counts_at_version(table, version).withColumn("n_before", F.lit(0))
    if version > 1:
        previous_counts = _read_counts_at_version(table, version - 1).withColumnRenamed(
            "n", "n_before"
        )
        counts = counts.unionByName(previous_counts, allowMissingColumns=True)
    return counts.groupBy("word").agg(
        F.sum("n_before").alias("n_before"),
        (F.sum("n") - F.sum("n_before")).alias("n_added"),
        F.sum("n").alias("n"),
    )


def _get_version_after_batch(table: VersionedTable, batch_id: str) -> int:
    if (version := table.version_after(batch_id)) is None:
        raise ValueError(f"Batch {batch_id!r} has not been added")
    return version


def _read_counts_at_version(table: VersionedTable, version: int) -> DataFrame:
    return table.read(version).select(parse_count_line("line"))


def _open_table(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, store, file_format="text")
