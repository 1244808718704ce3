"""Skew-resistant joins between a large DataFrame and a lookup table.

Tables are broadcast only after a size check. ``spark.tripmart.broadcastBytes`` sets the threshold.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tripmart.operators.frequent import build_frequent_key_predicate
from tripmart.session import get_shuffle_parallelism
from tripmart.sources.files import total_bytes_within
from tripmart.sources.scratch import checkpoint

BROADCAST_CONF_KEY = "spark.tripmart.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 256 * 2**20
# Assumed ratio of in-memory size to compressed file size.
_FILE_EXPANSION_FACTOR = 24
_HOT_KEY_SHARE = 0.001
_WORD_BYTES = 8


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def _has_small_source(df: DataFrame) -> bool:
    files = df.inputFiles()
    max_bytes = _get_broadcast_threshold(df) // _FILE_EXPANSION_FACTOR
    return bool(files) and total_bytes_within(df.sparkSession, files, max_bytes)


def _size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(dtype, StructType):
        payload_size = " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        payload_size = _size_sql(f"map_entries({expr})", ArrayType(entry_type))
    elif isinstance(dtype, ArrayType):
        item_size = _size_sql("item", dtype.elementType)
        payload_size = f"aggregate({expr}, 0L, (total, item) -> total + {item_size})"
    elif isinstance(dtype, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    else:
        return str(_WORD_BYTES)
    return f"ifnull({payload_size}, 0) + {2 * _WORD_BYTES}"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: "DataFrame | Lookup") -> "Lookup":
        """Create a lookup, skipping the row size measurement if its source files are small.

        Intended for tables of short values that grow only with the number of zones.
        """
        if isinstance(table, Lookup):
            return table
        return cls(table, True) if _has_small_source(table) else cls.measured(table)

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from any table by checkpointing it and summing its row sizes."""
        checkpointed = checkpoint(table)
        row_size = " + ".join(
            _size_sql(f"`{field.name}`", field.dataType)
            for field in checkpointed.schema
        )
        total_bytes = checkpointed.selectExpr(
            f"sum({_WORD_BYTES} + {row_size})"
        ).first()[0]
        return cls(checkpointed, (total_bytes or 0) <= _get_broadcast_threshold(table))

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a lookup with fewer or renamed columns, reusing the size check."""
        return replace(self, table=self.table.select(*columns))

    def join(
        self,
        df: DataFrame,
        join_keys: list[str],
        how: str = "left",
        same_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df``, as the left side, to the lookup table. Key names and types must match.

        A table too large to broadcast requires an extra pass to detect hot keys. If ``df`` is
        expensive to compute, ``same_keys`` can supply a cheaper DataFrame with the same key values
        for that pass. A stream cannot be scanned in advance, so all its keys are treated as hot.
        """
        if self.is_small:
            return df.join(broadcast(self.table), join_keys, how)
        if df.isStreaming:
            return _salted_join(df, self.table, join_keys, how, is_hot=lit(True))
        is_hot = build_frequent_key_predicate(
            df if same_keys is None else same_keys, join_keys, _HOT_KEY_SHARE
        )
        return _salted_join(df, self.table, join_keys, how, is_hot)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    The salt is derived from the row's partition id. Unlike a row hash, it spreads duplicate rows
    across tasks, and unlike a random number, it is stable across task retries.
    """
    num_salts = get_shuffle_parallelism(df.sparkSession)
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
