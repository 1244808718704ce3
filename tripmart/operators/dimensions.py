"""Build the six dimensions and join trips to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from tripmart.functions.codes import CODES
from tripmart.functions.text import is_too_long, token_to_null
from tripmart.operators.cleaning import with_date_attributes, with_route_key
from tripmart.operators.joins import Lookup
from tripmart.schemas import DATETIME_DIM, LOCATION_DIM, TRIP_ENDS, Dimension
from tripmart.session import create_local_df

_NAME_COLUMNS = ("borough", "zone")


def conform_zone_names(zones: DataFrame) -> DataFrame:
    """Replace missing-value tokens in borough and zone names with null."""
    return zones.withColumns({name: token_to_null(col(name)) for name in _NAME_COLUMNS})


def find_overlong_zone_names(zones: DataFrame) -> DataFrame:
    """Return zones whose borough or zone name exceeds the standard database column width."""
    return zones.filter(is_too_long(col("borough")) | is_too_long(col("zone")))


def alias_zone_columns(zones: DataFrame, end: str) -> DataFrame:
    """Alias the zone lookup's columns for the ``pickup`` or ``dropoff`` end of a route."""
    return zones.select("locationid", "zone", "borough").toDF(
        f"{end}_location_id", f"{end}_zone", f"{end}_borough"
    )


def build_zone_pairs(zones: DataFrame) -> DataFrame:
    """Build the Cartesian product of pickup and dropoff zones, including their names.

    The output size depends only on the number of zones, not on the trips. Dropoff zones are
    hashed into blocks, and each task joins all pickup zones to one block.
    """
    num_blocks = zones.sparkSession.sparkContext.defaultParallelism
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    dropoff_block_id = pmod(F.hash("dropoff_location_id"), lit(num_blocks))
    pickups = alias_zone_columns(zones, "pickup").withColumn("block", all_block_ids)
    dropoffs = alias_zone_columns(zones, "dropoff").withColumn(
        "block", dropoff_block_id
    )
    pairs = pickups.repartition(num_blocks, "block").join(
        dropoffs.hint("shuffle_hash"), "block"
    )
    return pairs.drop("block")


def build_location_dimension(zones: DataFrame) -> DataFrame:
    """Build the route dimension from the zone lookup: ``n`` zones produce ``n * n`` rows."""
    return with_route_key(build_zone_pairs(zones)).select(*LOCATION_DIM.schema.names)


def build_datetime_dimension(trips: DataFrame) -> DataFrame:
    """Build the date dimension from the trips' distinct pickup and dropoff date pairs."""
    pairs = trips.select("pickup_date", "dropoff_date").distinct()
    return with_date_attributes(pairs).select(*DATETIME_DIM.schema.names)


def build_code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the vendor, rate, payment and trip type dimensions, keyed by table name."""
    return {
        code.dimension.name: create_local_df(spark, code.members, code.dimension.schema)
        for code in CODES
    }


def join_dimension(
    facts: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Add a dimension's attributes to stored facts with an inner join on its key."""
    lookup = Lookup.of(dimension_df.select(*dimension.schema.names))
    return lookup.join(facts, [dimension.key], "inner")


def with_zone_names(
    trips: DataFrame, zones: DataFrame, ends: tuple[str, ...] = TRIP_ENDS
) -> DataFrame:
    """Add zone and borough names for the given trip ends by joining on zone id."""
    zone_lookup, enriched = Lookup.of(zones), trips
    for end in ends:
        aliased_lookup = Lookup(
            alias_zone_columns(zone_lookup.table, end), zone_lookup.is_small
        )
        enriched = aliased_lookup.join(
            enriched, [f"{end}_location_id"], same_keys=trips
        )
    return enriched


def with_code_labels(facts: DataFrame) -> DataFrame:
    """Add labels for the four codes by broadcasting their dimensions (at most seven rows each)."""
    code_dimensions = build_code_dimensions(facts.sparkSession)
    for code in CODES:
        facts = facts.join(
            broadcast(code_dimensions[code.dimension.name]), code.key, "left"
        )
    return facts


def with_update_rejection_reason(updates: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each zone update, or null if the update is valid."""
    has_overlong_name = is_too_long(col("borough")) | is_too_long(col("zone"))
    reason = when(isnull("locationid"), "no_zone_id").when(
        has_overlong_name, "name_too_long"
    )
    return updates.withColumn("reason", reason)


def apply_zone_updates(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update for each zone into the zone lookup."""
    valid_updates = conform_zone_names(
        with_update_rejection_reason(updates).filter(isnull("reason"))
    )
    latest_updates = valid_updates.groupBy("locationid").agg(
        *[max_by(name, "update_id").alias(name) for name in _NAME_COLUMNS]
    )
    return zones.join(latest_updates, "locationid", "left_anti").unionByName(
        latest_updates
    )


def detect_route_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``change`` to each route in ``after``: ``inserted``, ``updated`` or ``unchanged``."""
    attributes = struct(
        *[f"{end}_{name}" for end in TRIP_ENDS for name in _NAME_COLUMNS]
    )
    previous = before.select("location_id", attributes.alias("earlier"))
    change = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier").eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "location_id", "left").select(
        *after.columns, change.alias("change")
    )
