"""Utilities for exporting files stored in a table to a folder that file-based jobs can read."""

import posixpath
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.sources.filesystem import Folder


def export_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` under a new ``folder``, from the executors.

    File 7 with the ``file_path`` ``plays/act 1.txt`` becomes ``plays/7@act 1.txt``. The id prevents
    collisions between rows with the same path. Anything that would hide a file, act as a glob or
    allow path traversal is escaped; :func:`stored_path` recovers the original.
    """
    target = Folder(files.sparkSession, folder)
    if target.names():
        raise FileExistsError(folder)
    # Arrow expects s3:// instead of Hadoop's s3a:// scheme.
    write = partial(_write_files, target.uri.replace("s3a://", "s3://", 1))
    written = files.select("file_id", "file_path", "file_bytes").mapInArrow(
        write, "file_id bigint"
    )
    written.write.format("noop").mode("append").save()


def stored_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Recover the original ``file_path`` of a file exported to ``folder``."""
    folder_depth = len([part for part in Folder(spark, folder).uri.split("/") if part])
    relative_path = F.regexp_replace(file_uri, rf"\A(?:[^/]+/+){{{folder_depth}}}", "")
    return F.url_decode(F.regexp_replace(F.url_decode(relative_path), r"[^/]*@", ""))


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for file_id, file_path, content in zip(*batch.columns):
            target = f"{root}/{_safe_path(file_id.as_py(), file_path.as_py())}"
            parent = posixpath.dirname(target)
            filesystem.create_dir(parent)
            # A retried or speculative task must never expose a partially written file.
            temp_path = f"{parent}/_draft-{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, target)
        yield batch.select(["file_id"])


def _safe_path(file_id: int, file_path: str) -> str:
    *folders, name = (quote(part, safe=" ") for part in file_path.split("/"))
    escaped_folders = [part if part[:1].isalnum() else f"@{part}" for part in folders]
    return "/".join([*escaped_folders, f"{file_id}@{name}"])
