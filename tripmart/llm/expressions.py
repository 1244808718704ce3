"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimizer may inline it into a lambda, which would
    then re-evaluate it for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions, in linear time."""
    return let(
        items,
        lambda arr: transform(
            array_except(index_range(size(arr)), positions), lambda i: arr[i]
        ),
    )
