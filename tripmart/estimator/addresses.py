"""Resolve free-text addresses against the gazetteer, a table of cached geocoder responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.functions.geocoder import first_candidate, parse_response
from tripmart.functions.keys import address_key
from tripmart.operators.frequent import find_frequent_values
from tripmart.operators.fuzzy import find_one_edit_candidates
from tripmart.operators.integrity import require_primary_key
from tripmart.operators.joins import Lookup
from tripmart.operators.spatial import (
    assign_zone,
    find_nearest_zone_for_unmatched,
    build_zone_id_lookup,
)
from tripmart.schemas import TRIP_ENDS
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import ParquetTable

ADDRESS_ZONES_SCHEMA = (
    "address_key string, answer_id bigint, longitude double, latitude double, "
    "zone string, zone_id bigint"
)


def trip_end_address_key(trip_end: str) -> Column:
    """Return the address key of a request's ``pickup`` or ``dropoff`` address."""
    return address_key(col(f"{trip_end}_address"))


def explode_trip_ends(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each request into two rows, each with a ``trip_end`` and an ``address_key``."""
    end_structs = [
        struct(
            lit(end).alias("trip_end"), trip_end_address_key(end).alias("address_key")
        )
        for end in TRIP_ENDS
    ]
    return requests.select(
        "request_id", *passthrough_columns, inline(array(*end_structs))
    )


def get_latest_geocodes(gazetteer: DataFrame) -> DataFrame:
    """Return the latest ``answer_id`` per address key with its coordinates, even if they are null.

    Responses are parsed before the aggregation, so the coordinates are shuffled, not the JSON.
    """
    keyed = gazetteer.filter(isnotnull("address")).withColumn(
        "address_key", address_key(col("address"))
    )
    geocodes = keyed.withColumn("parsed", parse_response(col("response"))).withColumn(
        "place", first_candidate(col("response"), col("parsed"))
    )
    has_coordinates = isnotnull("place.longitude") & isnotnull("place.latitude")
    return geocodes.groupBy("address_key").agg(
        F.max("answer_id").alias("answer_id"),
        *[
            max_by(when(has_coordinates, col("place")[axis]), "answer_id").alias(axis)
            for axis in ("longitude", "latitude")
        ],
    )


def geocode_requests(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join each request's pickup and dropoff to the latest geocode for that address."""
    geocode_lookup = Lookup.measured(get_latest_geocodes(gazetteer))
    return geocode_lookup.join(explode_trip_ends(requests), ["address_key"]).select(
        "request_id", "trip_end", "address_key", "answer_id", "longitude", "latitude"
    )


def address_zones(gazetteer: DataFrame, shapes: DataFrame) -> DataFrame:
    """Resolve the coordinates and zone of each distinct address key in the gazetteer."""
    return assign_zone(get_latest_geocodes(gazetteer), shapes).drop("feed_pos")


def store_address_zones(
    gazetteer: DataFrame, shapes: DataFrame, root: str
) -> ParquetTable:
    """Validate the primary key and overwrite the ``address_zones`` table under ``root``."""
    resolved = checkpoint(address_zones(gazetteer, shapes))
    table = ParquetTable(
        gazetteer.sparkSession, root, "address_zones", ADDRESS_ZONES_SCHEMA
    )
    require_primary_key(resolved, "address_key", table.name)
    table.overwrite(resolved)
    return table


def unresolved_addresses(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the requested addresses that have no coordinates, with a reason and usage counts."""
    # An address occurs at most twice per request, so subtracting duplicates gives a distinct count.
    flagged = requests.withColumn(
        "same_ends", trip_end_address_key("pickup") == trip_end_address_key("dropoff")
    )
    is_duplicate = col("same_ends") & (col("trip_end") == "dropoff")
    usage_counts = (
        explode_trip_ends(flagged, "same_ends")
        .filter(isnotnull("address_key"))
        .groupBy("address_key")
        .agg(
            count("*").alias("uses"),
            (count("*") - count_if(is_duplicate)).alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    reason = when(isnull("answer_id"), "not_stored").otherwise("no_coordinates")
    return (
        usage_counts.join(get_latest_geocodes(gazetteer), "address_key", "left")
        .filter(isnull("longitude"))
        .select(
            "address_key",
            reason.alias("reason"),
            "uses",
            "requests",
            "first_request_id",
        )
    )


def frequent_addresses(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the address keys with at least ``min_share`` of all uses, and their ``uses`` count."""
    return find_frequent_values(explode_trip_ends(requests), "address_key", min_share)


def find_unknown_address_keys(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the distinct requested address keys that are missing from the gazetteer."""
    requested = explode_trip_ends(requests).select("address_key").dropna().distinct()
    stored = gazetteer.groupBy(address_key(col("address")).alias("address_key")).count()
    # The optimizer would push an anti join below the distinct, shuffling every request.
    return (
        requested.join(stored, "address_key", "left")
        .filter(isnull("count"))
        .drop("count")
    )


def match_misspelt_addresses(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fuzzy match unknown address keys to stored keys within edit distance 1, ignoring case.

    ``candidates`` is the number of matches. The best match has the lowest edit distance, with ties
    broken by the latest ``answer_id``.
    """
    unknown = checkpoint(
        find_unknown_address_keys(requests, gazetteer).withColumn(
            "text", lower("address_key")
        )
    )
    # Group keys that differ only in case, so each group is matched once.
    stored = checkpoint(
        get_latest_geocodes(gazetteer)
        .groupBy(lower("address_key").alias("stored_text"))
        .agg(
            count("*").alias("spellings"),
            F.max("answer_id").alias("answer_id"),
            max_by("address_key", "answer_id").alias("matched_key"),
        )
    )
    texts = unknown.select(xxhash64("text").alias("id"), "text").distinct()
    pairs = find_one_edit_candidates(
        texts, stored.select("answer_id", "stored_text").toDF("id", "text")
    )
    ranking_key = struct(-col("edits"), "answer_id")
    matches = (
        pairs.toDF("id", "answer_id")
        .join(stored, "answer_id")
        .join(texts, "id")
        .withColumn("edits", levenshtein("text", "stored_text", 1))
        .filter(col("edits") >= 0)
        .groupBy("text")
        .agg(
            F.sum("spellings").alias("candidates"),
            max_by(struct("matched_key", "answer_id", "edits"), ranking_key).alias(
                "best"
            ),
        )
    )
    return unknown.join(matches, "text", "left").select(
        "address_key", zeroifnull("candidates").alias("candidates"), "best.*"
    )


def tolerant_address_zones(
    requests: DataFrame, gazetteer: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Resolve addresses like ``address_zones``, with fuzzy matching and nearest-zone snapping.

    An address just outside all zones is snapped to the nearest one, and each misspelt request
    address is added with the geocode of its best match. ``matched_key`` and ``snap_degrees`` are
    null unless the corresponding fallback was used.
    """
    zoned = checkpoint(address_zones(gazetteer, shapes))
    snapped = find_nearest_zone_for_unmatched(
        zoned.filter(isnull("zone")), shapes, key="answer_id"
    )
    nearest = Lookup.of(build_zone_id_lookup(shapes)).join(snapped, ["zone"], "inner")
    nearest = nearest.select("answer_id", struct("*").alias("nearest"))
    resolved = (
        zoned.join(nearest, "answer_id", "left")
        .withColumns(
            {name: coalesce(name, f"nearest.{name}") for name in ("zone", "zone_id")}
        )
        .select(*zoned.columns, col("nearest.distance_degrees").alias("snap_degrees"))
    )
    matches = match_misspelt_addresses(requests, gazetteer).drop("candidates", "edits")
    fuzzy_matched = matches.join(resolved.drop("address_key"), "answer_id")
    return resolved.unionByName(fuzzy_matched, allowMissingColumns=True)
