"""Read and write monthly trip files, handling schema drift in their columns and types.

Each month is one Parquet file or, if too large, a directory of part files under the same name.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, substring, substring_index, when
from pyspark.sql.types import (
    FractionalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.months import parse_month
from tripmart.schemas import RAW_TRIPS, TRIP_FILE
from tripmart.session import create_local_df
from tripmart.sources.files import Folder
from tripmart.sources.layout import repartition_for_write, small_splits
from tripmart.sources.scratch import Scratch

# Files are published as green_tripdata_YYYY-MM.parquet.
FILE_PREFIX = "green_tripdata_"
FILE_FORMAT = FILE_PREFIX + "%04d-%02d.parquet"
_FILE_PATTERN = re.compile(FILE_PREFIX + r"(\d{4}-(?:0[1-9]|1[0-2]))\.parquet")

_COLUMNS = ["source_month", *TRIP_FILE.names]


class MissingColumnsError(ValueError):
    """Raised when files lack required columns; ``missing`` maps file names to those columns."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        errors = (
            f"{name} lacks {', '.join(columns)}"
            for name, columns in sorted(missing.items())
        )
        super().__init__("; ".join(errors))


def file_name(month: date) -> str:
    """Return the source file name for a month."""
    return FILE_FORMAT % (month.year, month.month)


def list_delivered_months(spark: SparkSession, source_dir: str) -> list[date]:
    """List the months that have a file in the source directory, in chronological order."""
    matches = map(
        _FILE_PATTERN.fullmatch, Folder(spark, source_dir).glob(f"{FILE_PREFIX}*")
    )
    return [parse_month(match[1]) for match in matches if match]


def batch_months_by_size(
    spark: SparkSession, source_dir: str, months: Iterable[date], max_bytes: int
) -> list[list[date]]:
    """Group sorted months into batches of up to ``max_bytes``; an oversized month gets its own."""
    folder = Folder(spark, source_dir)
    batches = []
    batch_bytes = 0
    for month in sorted(months):
        file_bytes = folder.size(file_name(month))
        if not batches or batch_bytes + file_bytes > max_bytes:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(month)
        batch_bytes += file_bytes
    return batches


def scan_trip_months(
    spark: SparkSession, source_dir: str, months: Iterable[date] | None = None
) -> DataFrame:
    """Read the given months (default: all available) into one DataFrame with ``source_month``.

    Spark cannot read a column as an integer from one file and as a double from another in a
    single scan. Files are therefore grouped by footer schema, and each group is scanned and cast
    to the declared schema. Column names match case-insensitively; extra columns are ignored.
    Raises ``MissingColumnsError`` before reading any rows if required columns are missing.
    """
    folder = Folder(spark, source_dir)
    selected_months = (
        list_delivered_months(spark, source_dir)
        if months is None
        else sorted(set(months))
    )
    files_by_schema = defaultdict(list)
    for name in map(file_name, selected_months):
        files_by_schema[folder.parquet_layout(name)].append(name)

    dfs, missing_by_file = [], {}
    for file_names in files_by_schema.values():
        read_schema = _get_required_schema(
            spark.read.parquet(folder / file_names[0]).schema
        )
        file_columns = [name.lower() for name in read_schema.names]
        if missing_columns := [
            column for column in TRIP_FILE.names if column not in file_columns
        ]:
            missing_by_file |= dict.fromkeys(file_names, missing_columns)
        else:
            dfs.append(
                _scan_group(spark, read_schema, [folder / name for name in file_names])
            )
    if missing_by_file:
        raise MissingColumnsError(missing_by_file)
    return union_months(
        dfs or [create_local_df(spark, [], RAW_TRIPS).select(*_COLUMNS)]
    )


def union_months(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _get_required_schema(file_schema: StructType) -> StructType:
    """Return the file's schema restricted to the required columns, in the declared order.

    Timestamps are always read as ``timestamp_ntz``, even if the file marks them as UTC.
    """
    fields_by_name = {field.name.lower(): field for field in file_schema}
    read_schema = StructType()
    for field in (
        fields_by_name[name] for name in TRIP_FILE.names if name in fields_by_name
    ):
        is_tz_aware = isinstance(field.dataType, TimestampType)
        read_schema.add(
            field.name, TimestampNTZType() if is_tz_aware else field.dataType
        )
    return read_schema


def _scan_group(
    spark: SparkSession, read_schema: StructType, paths: list[str]
) -> DataFrame:
    columns = [
        _cast_to_declared_type(*fields)
        for fields in zip(read_schema, TRIP_FILE, strict=True)
    ]
    month = _extract_month_from_path(col("_metadata.file_path")).alias("source_month")
    return spark.read.schema(read_schema).parquet(*paths).select(month, *columns)


def _cast_to_declared_type(source: StructField, target: StructField) -> Column:
    """Cast a column to its declared type; values that don't fit, such as zone 57.5, become null."""
    value = col(source.name)
    if isinstance(source.dataType, FractionalType) and target.dataType == LongType():
        value = when(value == floor(value), value)
    return value.try_cast(target.dataType).alias(target.name)


def _extract_month_from_path(path: Column) -> Column:
    return substring(substring_index(path, FILE_PREFIX, -1), 1, len("YYYY-MM")).cast(
        "date"
    )


def write_trip_months(trips_df: DataFrame, target_dir: str) -> None:
    """Write trips as one file per ``source_month``, omitting that column.

    A large month is written by multiple tasks and becomes a directory of part files. Each month
    is moved to its final name only when complete, and existing files are never overwritten.
    """
    folder = Folder(trips_df.sparkSession, target_dir)
    with Scratch(trips_df.sparkSession, "_staging", parent=target_dir) as staging:
        with small_splits(trips_df.sparkSession):
            writer = repartition_for_write(trips_df, "source_month").write.partitionBy(
                "source_month"
            )
            writer.parquet(staging / "months")
        files_by_partition = defaultdict(list)
        for path in folder.glob(f"{staging.name}/months/source_month=*/*.parquet"):
            files_by_partition[path.rpartition("/")[0]].append(path)
        for partition, paths in files_by_partition.items():
            month = date.fromisoformat(partition.rpartition("=")[2])
            folder.move(paths[0] if len(paths) == 1 else partition, file_name(month))
