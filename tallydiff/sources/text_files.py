"""Readers and writers for line-oriented text files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.sources.filesystem import Folder

TEXT_FILE_NAMES = "*.{txt,txt.gz,txt.bz2}"
OUTPUT_MODES = ("refuse", "overwrite")

# File extensions of non-splittable compression formats.
_UNSPLITTABLE = ["gz", "deflate", "zst", "lz4", "snappy"]
_LARGE_PACKED_BYTES = 16 << 20
_LINES_PER_CHUNK = 1024


def read_lines(
    spark: SparkSession, pattern: str, names: str | None = None
) -> DataFrame:
    """Read the files at a path or glob as one row per line, with ``file_uri`` and ``line``.

    Folders are searched recursively, and ``names`` is an optional glob that file names must match.
    As usual in Spark, names that start with ``_`` or ``.`` are hidden. Files are decompressed based
    on their extension. Lines end at LF, CRLF or CR, a leading byte-order mark is dropped, and
    invalid UTF-8 bytes become U+FFFD.

    Large plain and bzip2 files are split across tasks. A large gzip file is not splittable, so one
    task decompresses it and its lines are repartitioned for downstream processing.

    Raises ``FileNotFoundError`` if nothing matches.
    """
    files = _read_files(spark, pattern, names, whole_files=False)
    size = F.col("_metadata.file_size")
    suffix = F.substring_index("_metadata.file_name", ".", -1)
    # Spark pushes this filter down to the file listing, so each file is still read only once.
    needs_shuffle = (size > _LARGE_PACKED_BYTES) & suffix.isin(_UNSPLITTABLE)
    # Line order within a file is deterministic, so a retry produces the same chunks.
    chunk_id = F.floor(F.monotonically_increasing_id() / _LINES_PER_CHUNK)
    shuffled = _decode_files(files.where(needs_shuffle)).repartition(
        shuffle_partitions(spark), chunk_id
    )
    return (
        _decode_files(files.where(~needs_shuffle))
        .union(shuffled)
        .toDF("file_uri", "line")
    )


def read_whole_files(
    spark: SparkSession, pattern: str, names: str | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but with one row per file: ``file_uri`` and ``text``."""
    files = _decode_files(_read_files(spark, pattern, names, whole_files=True))
    return files.withColumn("text", F.regexp_replace("text", r"\A\ufeff", ""))


def write_lines(lines: DataFrame, path: str, mode: str = "refuse") -> DataFrame:
    """Write one text column as a folder of part files and read it back as ``line`` rows.

    An existing ``path`` raises ``FileExistsError``, unless ``mode`` is ``overwrite`` and it holds
    only part files. In that case the new output is fully staged before it replaces the old output,
    which is kept in a hidden sibling folder, ``_<name>.replaced-<id>``.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(
            f"The output mode is one of {', '.join(OUTPUT_MODES)}, not {mode!r}"
        )
    spark = lines.sparkSession
    output = Folder(spark, path)
    if not output.exists():
        lines.write.text(path)
    elif mode == "refuse":
        raise FileExistsError(f"{path} already exists")
    elif not all(name.startswith("part-") for name in output.names()):
        raise FileExistsError(f"{path} already exists and is not a folder of shards")
    else:
        staging_path = output.sibling("draft")
        lines.write.text(staging_path)
        output.move_to(output.sibling("replaced"))
        Folder(spark, staging_path).move_to(path)
    return spark.read.text(path).toDF("line")


def _read_files(
    spark: SparkSession, pattern: str, names: str | None, whole_files: bool
) -> DataFrame:
    not_found_error = FileNotFoundError(f"No input file matches {pattern}")
    try:
        files = spark.read.text(
            pattern,
            wholetext=whole_files,
            pathGlobFilter=names,
            recursiveFileLookup=True,
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise not_found_error from error
        raise
    if files.isEmpty() and not files.inputFiles():
        raise not_found_error
    return files


def _decode_files(files: DataFrame) -> DataFrame:
    # Spark has no codec for zip archives and would read their raw bytes as text.
    uri = F.col("_metadata.file_path")
    zip_error = F.raise_error(F.concat(F.lit("Unpack zip archives first: "), uri))
    text = F.when(uri.endswith(".zip"), zip_error).otherwise(F.make_valid_utf8("value"))
    return files.select(uri.alias("file_uri"), text.alias("text"))
