"""File system utilities for any storage that Spark can access."""

import posixpath
import uuid
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _java_class(name: str):
    return getattr(SparkContext._jvm, name)


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = _java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def _entry(self, name: str = ""):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._fs.makeQualified(self._entry()).toString()

    def local_path(self) -> str | None:
        """Return the absolute path if the directory is on a mounted file system, else None."""
        uri = self._fs.makeQualified(self._entry()).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self, name: str = "") -> None:
        """Create this directory or the named subdirectory."""
        self._fs.mkdirs(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._entry(pattern))
        paths = map(
            str, _java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def parquet_layout(self, name: str) -> str:
        """Return the footer schema of a Parquet file, or a directory's first part file, as text.

        Spark's schema inference runs a job per file; this only reads a few kilobytes.
        """
        if self._fs.getFileStatus(self._entry(name)).isDirectory():
            name = min(self.glob(f"{name}/[!._]*"), default=name)
        input_file_class = _java_class("org.apache.parquet.hadoop.util.HadoopInputFile")
        options = _java_class("org.apache.parquet.HadoopReadOptions").builder(
            self._settings
        )
        reader = _java_class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file_class.fromPath(self._entry(name), self._settings),
            options.build(),
        )
        with closing(reader):
            return reader.getFileMetaData().getSchema().toString()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._entry(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._entry(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a path within this directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        self.create(posixpath.dirname(new_name))
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")


def total_bytes_within(spark: SparkSession, uris: list[str], max_bytes: int) -> bool:
    """Return whether the files total at most ``max_bytes``, stopping early once it is exceeded."""
    hadoop_path = _java_class("org.apache.hadoop.fs.Path")
    java_uri = _java_class("java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_bytes = 0
    for uri in uris:
        path = hadoop_path(java_uri(uri))
        total_bytes += path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        if total_bytes > max_bytes:
            return False
    return True
