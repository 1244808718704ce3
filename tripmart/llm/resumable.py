"""Checkpointed output that lets a long-running job resume where the previous run stopped."""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import Folder
from tripmart.sources.scratch import Scratch

_INPUTS = "_inputs"


def _fingerprint_tables(spark: SparkSession, table_paths: Iterable[str]) -> str:
    """Return a digest of the file names and total size of each Parquet table."""
    digest = hashlib.sha256()
    for path in table_paths:
        files = sorted(spark.read.parquet(path).inputFiles())
        digest.update(repr((files, Folder(spark, path).size(""))).encode())
    return digest.hexdigest()


class ResumableOutput(Folder):
    """A single-writer directory of tables derived from the Parquet tables at ``input_paths``.

    Stores an input fingerprint and raises if the inputs change, so stale tables are not reused.
    """

    def __init__(self, spark: SparkSession, path: str, input_paths: Iterable[str]):
        super().__init__(spark, path)
        fingerprint = _fingerprint_tables(spark, input_paths)
        if not self.exists(_INPUTS):
            if self.glob("[!._]*"):
                raise FileExistsError(f"{path} is not empty; name a new folder")
            self.write_text(_INPUTS, fingerprint)
        if self.read_text(_INPUTS) != fingerprint:
            raise ValueError(
                f"{path} was made from other input files; name a new folder"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, computing it if missing. Writes are staged and renamed once complete."""
        if not self.exists(name):
            with Scratch(self.spark, "_draft", self.path) as staging_dir:
                compute().write.parquet(staging_dir / name)
                self.move(f"{staging_dir.name}/{name}", name)
        return self.spark.read.parquet(self / name)
