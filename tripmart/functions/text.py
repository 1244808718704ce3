"""Cleaning and validation rules for names and other short strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

from tripmart.schemas import MAX_TEXT_LENGTH

# Strings that represent null in the zone list. Matched exactly, including case and whitespace.
MISSING_VALUE_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def token_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return when(~text.isin(*MISSING_VALUE_TOKENS), text)


def is_too_long(text: Column) -> Column:
    """Return whether the text exceeds the warehouse's character limit. False for null input."""
    return coalesce(length(text) > MAX_TEXT_LENGTH, lit(False))
