"""Intermediate tables materialized to shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.scratch import Scratch

# Have Spark delete a query's shuffle files when the query finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Row groups are not splittable, so keep them no larger than the smallest input split.
_ROW_GROUP_BYTES = 8 * 2**20


@contextmanager
def tuned(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config. Use only for settings that do not affect results."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Workspace(Scratch):
    """A scratch directory of Parquet tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, purpose)
        self._numbers = count()

    def store(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize the DataFrame to Parquet and read it back, truncating its lineage.

        Materializing an aggregate also lets Spark split skewed keys when joining it back to its
        source rows, which it cannot do while the join shares a stage with the aggregation.
        """
        path = self / f"table-{next(self._numbers)}"
        with tuned(self.spark, _SHUFFLE_CLEANUP_CONF):
            # Most columns hold hashes or full texts, which do not benefit from dictionary encoding.
            writer = df.write.option("parquet.enable.dictionary", "false")
            writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame backing a returned result, keeping it until the application ends."""
    return Workspace(df.sparkSession, purpose).store(df)
