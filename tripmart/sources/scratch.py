"""Checkpoints and temporary storage that survive executor loss.

Data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import Folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tripmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Scratch(Folder):
    """A uniquely named temporary directory under ``parent`` (default: the checkpoint root).

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(
            spark, posixpath.join(parent or get_checkpoint_root(spark), name)
        )
        self.name = name
        self.create()
        self._fs.deleteOnExit(self._entry())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._fs.delete(self._entry(), True)
        self._fs.cancelDeleteOnExit(self._entry())


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet files that are kept until the application exits."""
    path = Scratch(df.sparkSession, prefix) / "rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
