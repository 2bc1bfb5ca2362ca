"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store, used for small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The folder's fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._make_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def sibling(self, suffix: str) -> str:
        """Return a unique hidden sibling path, which readers of the parent folder ignore."""
        return f"{self._path.getParent()}/_{self._path.getName()}.{suffix}-{uuid4().hex[:12]}"

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``, which must not exist."""
        target = self._make_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"Cannot move {self._path} to {path}")

    def read_text(self, name: str) -> str:
        """Read a file in the folder as text."""
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on scratch folders created by this run."""
        self._fs.delete(self._path, True)

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is not overwritten."""
        target = self._make_path(self._path, name)
        temp_path = self._make_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())
