"""Parquet tables with retry-safe, non-destructive writes."""

import hashlib
import secrets
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import run_concurrently, create_local_df
from tripmart.sources.files import Folder
from tripmart.sources.scratch import Scratch

# Partition column values as strings. An unpartitioned table has the single partition ().
Partition = tuple[str, ...]


def _new_archive_path() -> str:
    return f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"


def _as_struct(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema) if schema else StructType()


class ParquetTable:
    """A plain Parquet table with a declared schema, stored at ``<root>/<name>``.

    Columns are matched by name on write. ``partition_ddl`` declares additional columns to
    partition by. Overwritten data from earlier runs is archived under ``<root>/_replaced``, so
    that a bad load can be rolled back. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType | str,
        partition_ddl: str = "",
        write_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = _as_struct(schema)
        self._root = Folder(spark, root)
        self._partitions = _as_struct(partition_ddl)
        self._stored = StructType([*self.schema, *self._partitions])
        self._write_options = write_options or {}
        self._overwritten: set[Partition] = set()

    def create(self) -> None:
        """Create the table directory."""
        self._root.create(self.name)

    def exists(self) -> bool:
        return self._root.exists(self.name)

    def _path(self, partition: Partition) -> str:
        """Return a partition's directory, relative to the root."""
        segments = map("=".join, zip(self._partitions.names, partition, strict=True))
        return "/".join([self.name, *segments])

    def _partitions_in(self, root: Folder) -> set[Partition]:
        paths = root.glob(self._path(("*",) * len(self._partitions)))
        return {
            tuple(segment.partition("=")[2] for segment in path.split("/")[1:])
            for path in paths
        }

    def partitions(self) -> set[Partition]:
        """Return the existing partitions, based on directory names only."""
        return self._partitions_in(self._root)

    def versions(self) -> dict[str, str]:
        """Return a fingerprint per value of the first partition column (``""`` if unpartitioned).

        Spark never reuses a file name, so hashing the paths detects every write without a scan.
        """
        hashers = defaultdict(hashlib.sha256)
        for path in self._root.glob(
            self._path(("*",) * len(self._partitions)) + "/[!._]*"
        ):
            hashers[path.split("/")[1].partition("=")[2]].update(path.encode())
        return {value: hasher.hexdigest() for value, hasher in hashers.items()}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table with its partition columns; the result is empty if it does not exist.

        If ``partitions`` is given, read only those that exist, without listing any others' files.
        """
        requested_paths = (
            [self.name] if partitions is None else sorted(map(self._path, partitions))
        )
        paths = [
            self._root / path for path in requested_paths if self._root.exists(path)
        ]
        if not paths:
            return create_local_df(self.spark, [], self._stored)
        reader = self.spark.read.schema(self._stored).option(
            "basePath", self._root / self.name
        )
        return reader.parquet(*paths)

    def rows(self) -> DataFrame:
        """Read all rows without the partition columns."""
        return self.read().select(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        conformed_df = df.select(*self._stored.names).to(self._stored)
        return conformed_df.write.options(**self._write_options).partitionBy(
            *self._partitions.names
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        # By default all jobs stage output under the same attempt ID. Use a random one to avoid
        # committing orphaned files from a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).mode("append").options(**attempt_options).parquet(
            self._root / self.name
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        New data is staged and then swapped in one partition at a time. After a failure, each
        partition is therefore either fully old or fully new, and ``df`` may read from this table.
        """
        archive_dir = _new_archive_path()
        with Scratch(self.spark, "_staging", parent=self._root.path) as staging:
            self._writer(df).parquet(staging / self.name)
            for partition in sorted(self._partitions_in(staging)):
                # Don't archive this instance's own overwrites, e.g. from earlier micro-batches.
                backup_dir = (
                    f"{staging.name}/old"
                    if partition in self._overwritten
                    else archive_dir
                )
                self._swap_in(self._path(partition), staging.name, backup_dir)
                self._overwritten.add(partition)

    def _swap_in(self, path: str, staging_dir: str, backup_dir: str) -> None:
        """Replace a directory with its staged version, rolling back on failure."""
        target_exists = self._root.exists(path)
        if target_exists:
            self._root.move(path, f"{backup_dir}/{path}")
        try:
            self._root.move(f"{staging_dir}/{path}", path)
        except BaseException:
            if target_exists:
                self._root.move(f"{backup_dir}/{path}", path)
            raise

    def write_partitions(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Write like ``overwrite`` when the partitions in ``df`` are known in advance.

        If none of them exist yet, skip staging and append directly.
        """
        if self.partitions().isdisjoint(partitions):
            self.append(df)
        else:
            self.overwrite(df)

    def withdraw(self, partitions: Iterable[Partition]) -> None:
        """Remove partitions from the table and archive them under ``_replaced/<time>``."""
        archive_dir = _new_archive_path()
        for path in filter(self._root.exists, map(self._path, partitions)):
            self._root.move(path, f"{archive_dir}/{path}")

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        The keys must determine a row's partition. ``updates_df`` is evaluated more than once.
        """
        affected_partitions = (
            updates_df.select(*self._partitions.names).distinct().collect()
        )
        if affected_partitions:
            existing_df = self.read(
                tuple(map(str, values)) for values in affected_partitions
            )
            self.overwrite(
                existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                    updates_df
                )
            )


class Snapshots:
    """Versioned, immutable snapshots of summary tables that must be updated atomically.

    A version is visible only once its commit marker exists, so readers never see a partial update.
    """

    _MARKER = "_COMPLETE"

    def __init__(
        self, spark: SparkSession, path: str, schemas: dict[str, StructType | str]
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schemas = schemas

    def _table(self, version: int, name: str) -> ParquetTable:
        return ParquetTable(
            self._spark, self._folder / f"v{version}", name, self._schemas[name]
        )

    def _highest_version(self, pattern: str) -> int:
        return max(
            (int(path.split("/")[0][1:]) for path in self._folder.glob(pattern)),
            default=0,
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the tables of the latest committed version, or empty tables if there is none."""
        version = self._highest_version(f"v[0-9]*/{self._MARKER}")
        return {name: self._table(version, name).read() for name in self._schemas}

    def write(self, **tables: DataFrame) -> None:
        """Write all tables and commit them as the next version."""
        version = self._highest_version("v[0-9]*") + 1
        writes = [
            partial(self._table(version, name).append, tables[name])
            for name in self._schemas
        ]
        run_concurrently(self._spark, writes)
        self._folder.touch(f"v{version}/{self._MARKER}")
