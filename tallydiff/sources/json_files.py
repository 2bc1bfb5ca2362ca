"""Readers that load JSON snapshots as one ``body`` string per record."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.json_values import with_array_elements
from tallydiff.sources.text_files import read_lines, read_whole_files


def read_json_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_uri`` and ``body`` for every line. Prefer this format for large snapshots."""
    return read_lines(spark, pattern).withColumnRenamed("line", "body")


def read_json_arrays(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_uri`` and ``body`` for every element of files that each hold one JSON array.

    One task parses a whole file, so a large snapshot must be split across many files. The read
    fails if a file is not a JSON array.
    """
    files = with_array_elements(read_whole_files(spark, pattern), "text")
    error = F.raise_error(F.concat(F.lit("Not a JSON array: "), "file_uri"))
    return files.select(
        "file_uri", F.explode(F.coalesce("elements.element", error)).alias("body")
    )


def read_first_record_keys(spark: SparkSession, pattern: str) -> list[str]:
    """Return the keys of the first record in the first JSON array file, in source order."""
    first_record = F.get_json_object("text", "$[0]")
    keys_expr = F.array_distinct(F.json_object_keys(first_record))
    files = read_whole_files(spark, pattern)
    # Spark pushes this filter down to the file listing, so the other files are never opened.
    first_file = files.where(
        F.col("file_uri").endswith(urlsplit(min(files.inputFiles())).path)
    )
    (keys,) = first_file.agg(F.first(keys_expr)).first()
    if not keys:
        raise ValueError(
            f"{pattern} has no first record to take the columns from; name them"
        )
    return keys
