"""Estimate the duration and price of requested trips from the history of their routes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tripmart.estimator.addresses import (
    address_zones,
    trip_end_address_key,
    tolerant_address_zones,
)
from tripmart.estimator.geocoding import (
    CHUNK_SIZE,
    Geocoder,
    GeocodingRun,
    geocode_new_addresses,
)
from tripmart.functions.clock import parse_hour
from tripmart.functions.keys import address_key
from tripmart.operators import routes
from tripmart.operators.joins import Lookup
from tripmart.schemas import TRIP_ENDS
from tripmart.session import run_concurrently
from tripmart.sources.tables import ParquetTable
from tripmart.warehouse.store import Warehouse

ESTIMATES_SCHEMA = (
    "request_id bigint, pickup_zone string, dropoff_zone string, pickup_time string, "
    "avg_duration double, avg_price double, status string"
)
_FUZZY_MATCH_COLUMNS = ("matched_key", "snap_degrees")


def build_address_lookup(resolved: DataFrame) -> Lookup:
    """Build a lookup of the ``addresses.address_zones`` rows that have coordinates."""
    geocoded = resolved.filter(isnotnull("longitude"))
    fuzzy_columns = [name for name in _FUZZY_MATCH_COLUMNS if name in geocoded.columns]
    return Lookup.measured(
        geocoded.select("address_key", "zone", "zone_id", *fuzzy_columns)
    )


def locate_requests(requests: DataFrame, addresses: Lookup) -> DataFrame:
    """Add ``_zone``, ``_zone_id`` and ``_located`` (true or null) columns for each trip end."""
    enriched = requests
    for end in TRIP_ENDS:
        end_columns = (
            col(name).alias(f"{end}_{name}") for name in addresses.table.columns[1:]
        )
        lookup = addresses.select(
            "address_key", lit(True).alias(f"{end}_located"), *end_columns
        )
        key = {"address_key": trip_end_address_key(end)}
        enriched = lookup.join(
            enriched.withColumns(key), [*key], same_keys=requests.withColumns(key)
        )
    return enriched.drop("address_key")


def _build_lookups(
    resolve: Callable[[], DataFrame], history: DataFrame
) -> list[Lookup]:
    """Build the address and route lookups concurrently."""
    return run_concurrently(
        history.sparkSession,
        [lambda: build_address_lookup(resolve()), partial(Lookup.measured, history)],
    )


def _join_route_history(
    requests: DataFrame, addresses: Lookup, history: Lookup
) -> DataFrame:
    """Join each request to its zones and route ``history``, and add a ``status`` column."""
    with_routes = routes.with_route(
        locate_requests(requests, addresses), "pickup_zone_id", "dropoff_zone_id"
    )
    status = (
        when(isnull("pickup_located") | isnull("dropoff_located"), "no_geocode")
        .when(isnull("zone_a"), "no_zone")
        .when(isnull("trips"), "no_history")
        .otherwise("ok")
    )
    return history.join(with_routes, routes.ROUTE_KEY).withColumn("status", status)


def estimate_requests(
    requests: DataFrame, addresses: Lookup, averages: Lookup, *passthrough_columns: str
) -> DataFrame:
    """Return one estimate per request, using prebuilt address and route average lookups."""
    return _join_route_history(requests, addresses, averages).select(
        "request_id",
        *passthrough_columns,
        "pickup_zone",
        "dropoff_zone",
        "pickup_time",
        "avg_duration",
        "avg_price",
        "status",
    )


def estimate_trips(
    requests: DataFrame, gazetteer: DataFrame, shapes: DataFrame, averages: DataFrame
) -> DataFrame:
    """Resolve addresses to zones and estimate each trip from ``routes.compute_route_averages``.

    No requests are dropped. ``status`` identifies the first lookup that failed: ``no_geocode``,
    ``no_zone`` or ``no_history``; otherwise it is ``ok``. The pickup time is passed through and
    does not affect the estimate.
    """
    resolve = partial(address_zones, gazetteer, shapes)
    return estimate_requests(requests, *_build_lookups(resolve, averages))


def estimate_trips_tolerantly(
    requests: DataFrame, gazetteer: DataFrame, shapes: DataFrame, averages: DataFrame
) -> DataFrame:
    """Estimate like ``estimate_trips``, allowing one typo and locations just outside a zone.

    An estimate that relies on either fallback has the status ``guessed``. Each affected trip end
    reports the stored key it was matched to or the distance it was snapped, in degrees.
    """
    resolve = partial(tolerant_address_zones, requests, gazetteer, shapes)
    fuzzy_columns = [
        f"{end}_{name}" for end in TRIP_ENDS for name in _FUZZY_MATCH_COLUMNS
    ]
    estimates = estimate_requests(
        requests, *_build_lookups(resolve, averages), *fuzzy_columns
    )
    is_fuzzy = (col("status") == "ok") & greatest(*map(isnotnull, fuzzy_columns))
    return estimates.withColumn(
        "status", when(is_fuzzy, "guessed").otherwise(col("status"))
    )


def geocode_and_estimate(
    requests: DataFrame,
    gazetteer: ParquetTable,
    geocoder: Geocoder,
    shapes: DataFrame,
    averages: DataFrame,
    chunk_size: int | None = CHUNK_SIZE,
) -> tuple[DataFrame, GeocodingRun]:
    """Geocode the addresses missing from the gazetteer, then estimate like ``estimate_trips``.

    Each trip end's ``_source`` is ``stored``, ``fetched`` or ``none``. Responses fetched by an
    interrupted run still count as fetched, so a resumed run produces the same rows.
    """
    run = geocode_new_addresses(requests, gazetteer, geocoder, chunk_size)
    responses, enriched = gazetteer.read(), requests
    source = when(bool_and(col("fetched").eqNullSafe(True)), "fetched").otherwise(
        "stored"
    )
    by_key = responses.groupBy(address_key(col("address")).alias("address_key"))
    source_lookup = Lookup.measured(by_key.agg(source.alias("source")))
    columns = [f"{end}_source" for end in TRIP_ENDS]
    for end, column in zip(TRIP_ENDS, columns, strict=True):
        lookup = source_lookup.select("address_key", col("source").alias(column))
        enriched = lookup.join(
            enriched.withColumn("address_key", trip_end_address_key(end)),
            ["address_key"],
        )
    lookups = _build_lookups(partial(address_zones, responses, shapes), averages)
    return estimate_requests(enriched.fillna("none", columns), *lookups, *columns), run


def estimate_trips_by_hour(
    requests: DataFrame,
    gazetteer: DataFrame,
    shapes: DataFrame,
    facts: DataFrame,
    min_trips: int = 5,
) -> DataFrame:
    """Estimate from the route's trips in the requested hour, if there are at least ``min_trips``.

    Otherwise fall back to all of the route's trips. ``basis`` records which was used.
    """
    estimate = struct("trips", *routes.average_columns())
    # Collect up to 24 hourly estimates in one map per route, so trips are read and joined once.
    hourly_entry = when(col("trips") >= min_trips, struct("hour", estimate))
    history = (
        routes.compute_route_totals(facts, hour("pickup_datetime").alias("hour"))
        .groupBy(*routes.ROUTE_KEY)
        .agg(
            *routes.merged_total_aggs(),
            map_from_entries(collect_list(hourly_entry)).alias("hours"),
        )
    )
    lookups = _build_lookups(partial(address_zones, gazetteer, shapes), history)
    with_history = _join_route_history(requests, *lookups).withColumn(
        "pickup_hour", parse_hour(col("pickup_time"))
    )
    hourly = try_element_at("hours", "pickup_hour")
    final_estimate = coalesce(hourly, estimate)
    return with_history.select(
        "request_id",
        "status",
        "pickup_hour",
        when(hourly.isNotNull(), "hour")
        .when(isnotnull("trips"), "route")
        .alias("basis"),
        zeroifnull(final_estimate["trips"]).alias("trips"),
        final_estimate["avg_duration"].alias("avg_duration"),
        final_estimate["avg_price"].alias("avg_price"),
    )


def single_route_estimate(warehouse: Warehouse, zone_a: int, zone_b: int) -> DataFrame:
    """Return one row with a route's trip count, mean duration and mean price (both directions)."""
    locations = routes.filter_route(warehouse.location_dim.rows(), zone_a, zone_b)
    trips = routes.filter_route(warehouse.trip_fact.rows(), zone_a, zone_b)
    # Safe to broadcast: the filtered dimension has at most two rows.
    route_trips = trips.join(broadcast(locations), "location_id", "left_semi")
    return route_trips.agg(*routes.trip_total_aggs()).select(
        lit(zone_a).cast("long").alias("zone_a"),
        lit(zone_b).cast("long").alias("zone_b"),
        "trips",
        *routes.average_columns(),
    )
