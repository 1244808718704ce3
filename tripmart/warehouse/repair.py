"""Audit and repair a star schema exported from a system that does not enforce key constraints.

``tables`` maps the seven table names to DataFrames whose rows are numbered by ``row_id``.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from tripmart.functions.codes import CODE_KEYS, CODES, UNKNOWN_CODE
from tripmart.functions.keys import MISSING_DATE
from tripmart.operators import integrity
from tripmart.operators.cleaning import with_date_attributes
from tripmart.operators.dimensions import build_code_dimensions
from tripmart.operators.joins import Lookup
from tripmart.schemas import DATETIME_DIM, DIMENSIONS, LOCATION_DIM, Dimension
from tripmart.session import run_concurrently
from tripmart.sources.dataset import read_export
from tripmart.sources.files import Folder
from tripmart.sources.scratch import checkpoint

Tables = Mapping[str, DataFrame]

ADDED = "added"
QUARANTINED = "quarantined"
RECODED = "recoded"

_FACT_TABLE = "trip_fact"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def audit_keys(tables: Tables) -> DataFrame:
    """Return each value that violates a primary or foreign key, with its count and first row ID.

    ``violation`` is ``null_key`` or ``repeated_key`` for dimensions, and ``orphan`` for facts.
    The facts are scanned once and reduced to their distinct keys before joining the dimensions.
    """

    def count_keys(name: str, keys: list[str]) -> DataFrame:
        return (
            integrity.unpivot_keys(tables[name], keys, "row_id")
            .groupBy(lit(name).alias("table_name"), "key_name", "key_value")
            .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        )

    dim_keys = checkpoint(
        reduce(DataFrame.union, (count_keys(dim.name, [dim.key]) for dim in DIMENSIONS))
    )
    fact_keys = count_keys(_FACT_TABLE, [dim.key for dim in DIMENSIONS]).filter(
        isnotnull("key_value")
    )
    known_keys = dim_keys.select("key_name", "key_value", lit(True).alias("listed"))
    orphans = fact_keys.join(known_keys, ["key_name", "key_value"], "left").filter(
        isnull("listed")
    )
    violation = when(isnull("key_value"), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    return (
        dim_keys.withColumn("violation", violation)
        .filter(isnotnull("violation"))
        .unionByName(orphans.drop("listed").withColumn("violation", lit("orphan")))
        .select(
            "table_name",
            "key_name",
            "key_value",
            "violation",
            "row_count",
            "first_row_id",
        )
    )


def repair_keys(tables: Tables, output_dir: str) -> DataFrame:
    """Write repaired tables to a new directory and return the action taken on each affected row.

    Dimension rows with a null key, and duplicates after the first row per key, are quarantined.
    Missing standard codes are added, as are date rows that can be derived from the fact keys.
    Facts whose date or route is still unknown are quarantined; other unknown codes are mapped to
    the unknown member. Quarantined rows are written in full, with their ``reason``, to the
    ``quarantine`` subdirectory.
    """
    facts = tables[_FACT_TABLE]
    spark = tables[_FACT_TABLE].sparkSession
    derived_dims = build_code_dimensions(spark) | {
        DATETIME_DIM.name: _derive_date_rows(facts)
    }

    def classify_dimension(dimension: Dimension) -> Lookup:
        name = dimension.name
        classified_df = _classify_dimension_rows(
            tables[name], dimension.key, derived_dims.get(name)
        )
        return Lookup.measured(classified_df)

    lookups = run_concurrently(
        spark, [partial(classify_dimension, dimension) for dimension in DIMENSIONS]
    )
    classified_tables = {
        dim.name: lookup.table for dim, lookup in zip(DIMENSIONS, lookups, strict=True)
    }
    classified_tables[_FACT_TABLE] = _classify_fact_rows(facts, lookups)
    folder = Folder(spark, output_dir)
    is_quarantined = col("action").eqNullSafe(QUARANTINED)

    def write_table(name: str) -> DataFrame:
        columns = tables[name].columns
        affected_df = checkpoint(classified_tables[name].dropna(subset="action"))
        valid_df = classified_tables[name].filter(~is_quarantined).select(*columns)
        valid_df.write.parquet(folder / f"{name}.parquet")
        quarantined_df = affected_df.filter(is_quarantined).select(*columns, "reason")
        quarantined_df.write.parquet(folder / f"quarantine/{name}.parquet")
        key = lit(None) if name == _FACT_TABLE else col(columns[1])
        audit_cols = (
            lit(name).alias("table_name"),
            "row_id",
            key.cast("string").alias("key_value"),
        )
        return affected_df.select(*audit_cols, "action")

    actions = run_concurrently(
        spark, [partial(write_table, name) for name in classified_tables]
    )
    repaired_tables = read_export(spark, output_dir, prefix="")
    integrity.require_no_violations(
        integrity.find_stored_key_violations(repaired_tables), "the repaired star"
    )
    return reduce(DataFrame.union, actions)


def _derive_date_rows(facts: DataFrame) -> DataFrame:
    """Build date dimension rows from the fact keys that parse as valid dates."""
    key = col(DATETIME_DIM.key)
    pickup, dropoff = (substring(key, start, 10).try_cast("date") for start in (1, 12))
    has_valid_dates = pickup.isNotNull() & (
        dropoff.isNotNull() | key.endswith(MISSING_DATE)
    )
    keys = checkpoint(facts.select(key).distinct())
    valid_keys = keys.filter(
        key.rlike(rf"\A{_DATE_PATTERN}-({_DATE_PATTERN}|{MISSING_DATE})\z")
        & has_valid_dates
    )
    return with_date_attributes(
        valid_keys.select(pickup, dropoff).toDF("pickup_date", "dropoff_date")
    )


def _classify_dimension_rows(
    df: DataFrame, key: str, derived_df: DataFrame | None
) -> DataFrame:
    """Return the dimension rows plus any missing derived rows, with ``action`` and ``reason``."""
    first_row_ids = df.groupBy(key).agg(F.min("row_id").alias("first_row_id"))
    is_duplicate = col("row_id") > col("first_row_id")
    classified_df = df.join(checkpoint(first_row_ids), key, "left").select(
        *df.columns,
        when(isnull(key), "null_key")
        .when(is_duplicate, "repeated_key")
        .alias("reason"),
    )
    classified_df = classified_df.withColumn(
        "action", when(isnotnull("reason"), QUARANTINED)
    )
    if derived_df is None:
        return classified_df
    missing_df = derived_df.join(df, key, "left_anti").withColumn("action", lit(ADDED))
    return classified_df.unionByName(missing_df, allowMissingColumns=True)


def _classify_fact_rows(facts: DataFrame, dim_lookups: list[Lookup]) -> DataFrame:
    """Add ``action`` and ``reason`` to the facts and recode orphan codes in retained rows."""
    joined_df = facts
    for dimension, lookup in zip(DIMENSIONS, dim_lookups, strict=True):
        key = dimension.key
        valid_df = lookup.table.filter(isnull("reason"))
        dim_keys = valid_df.select(key, lit(True).alias(f"has_{key}"))
        joined_df = Lookup(dim_keys, lookup.is_small).join(
            joined_df, [key], same_keys=facts
        )

    def is_orphan(key: str) -> Column:
        return isnotnull(key) & isnull(f"has_{key}")

    reason = coalesce(
        *(
            when(is_orphan(dim.key), f"unknown_{dim.key}")
            for dim in (DATETIME_DIM, LOCATION_DIM)
        )
    )
    is_recoded = reason.isNull() & reduce(Column.__or__, map(is_orphan, CODE_KEYS))
    recoded_cols = {
        code.key: when(is_recoded & is_orphan(code.key), UNKNOWN_CODE).otherwise(
            col(code.key)
        )
        for code in CODES
    }
    action = when(reason.isNotNull(), QUARANTINED).when(is_recoded, RECODED)
    return joined_df.withColumns({"reason": reason, "action": action, **recoded_cols})
