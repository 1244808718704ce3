"""Primary and foreign key checks. Parquet enforces no constraints, so loads run these first."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tripmart.functions.codes import CODE_KEYS
from tripmart.schemas import DATETIME_DIM, DIMENSIONS, LOCATION_DIM

_MAX_ERROR_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when a key constraint is violated."""


def unpivot_keys(
    frame: DataFrame, keys: Iterable[str], *extra_columns: str
) -> DataFrame:
    """Unpivot the key columns into rows of ``key_name`` and ``key_value`` (cast to string)."""
    stack_args = [f"'{key}', cast(`{key}` AS string)" for key in keys]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_name, key_value)"
    )
    return frame.selectExpr(stack_expr, *extra_columns)


def find_primary_key_violations(frame: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate key values with their number of ``occurrences``."""
    counts = (
        unpivot_keys(frame, [key])
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(isnull("key_value") | (col("occurrences") > 1))


def find_star_key_violations(
    fact_keys: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find all primary and foreign key violations in a star schema with a single aggregation.

    ``fact_keys`` holds the foreign keys as returned by ``unpivot_keys``. Each violation has a
    ``problem``: ``null_key`` or ``repeated_key`` for a dimension key, or ``missing_member`` for
    an orphaned foreign key. As in SQL, null foreign keys are allowed.
    """
    key_dfs = [
        unpivot_keys(dimensions[dim.name], [dim.key])
        for dim in DIMENSIONS
        if dim.name in dimensions
    ]
    primary_keys = reduce(DataFrame.union, key_dfs).withColumn("is_member", lit(True))
    foreign_keys = fact_keys.filter(isnotnull("key_value")).withColumn(
        "is_member", lit(False)
    )
    counts = (
        primary_keys.unionByName(foreign_keys)
        .groupBy("key_name", "key_value")
        .agg(count_if("is_member").alias("members"))
    )
    violation = (
        when(isnull("key_value"), "null_key")
        .when(col("members") > 1, "repeated_key")
        .when(col("members") == 0, "missing_member")
    )
    return (
        counts.withColumn("problem", violation)
        .filter(isnotnull("problem"))
        .drop("members")
    )


def find_stored_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``find_star_key_violations`` on all seven tables, keyed by table name."""
    grouping_sets = [[DATETIME_DIM.key], [LOCATION_DIM.key], list(CODE_KEYS)]
    keys = [dimension.key for dimension in DIMENSIONS]
    distinct_keys = tables["trip_fact"].groupingSets(grouping_sets, *keys).count()
    return find_star_key_violations(unpivot_keys(distinct_keys, keys), tables)


def require_no_violations(violations: DataFrame, subject: str) -> None:
    """Raise ``IntegrityError``, with a few examples, if there are any violations."""
    if examples := violations.take(_MAX_ERROR_EXAMPLES):
        examples_text = ", ".join(str(tuple(row)) for row in examples)
        raise IntegrityError(
            f"{subject} breaks key constraints, for example {examples_text}"
        )


def require_primary_key(frame: DataFrame, key: str, subject: str) -> None:
    """Raise ``IntegrityError`` unless the key is unique and non-null."""
    require_no_violations(find_primary_key_violations(frame, key), subject)
