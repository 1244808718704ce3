"""Read and write the zone lookup: a CSV file with a header and one record per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.operators.dimensions import conform_zone_names
from tripmart.schemas import ZONES

# RFC 4180: quotes are doubled, nothing else is escaped, and quoted text is preserved verbatim.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write zones as CSV with a header; ``path`` must not exist yet."""
    zones.write.options(header=True, quoteAll=True, lineSep="\n", **_CSV_OPTIONS).csv(
        path
    )


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read ``locationid``, ``borough`` and ``zone`` by name, ignoring column order and case.

    Names that are missing-value tokens become null. A malformed record fails the read, since
    skipping a zone would silently quarantine all of its trips.
    """
    reader = spark.read.options(
        header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line and "\r" not in first_line.value:
        # With line ending auto-detection, the parser rewrites carriage returns inside names.
        reader = reader.option("lineSep", "\n")

    header = [name.lower() for name in reader.csv(path).columns]
    if missing_columns := [name for name in ZONES.names if name not in header]:
        raise ValueError(f"the zone list {path} lacks {', '.join(missing_columns)}")
    read_schema = StructType(
        [
            ZONES[name] if name in ZONES.names else StructField(name, StringType())
            for name in header
        ]
    )
    return conform_zone_names(reader.schema(read_schema).csv(path).select(*ZONES.names))
