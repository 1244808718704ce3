"""Geocoding, zone assignment and trip estimates for a dataset's requests and points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.estimator import addresses, estimates, geocoding
from tripmart.functions.clock import hours_since_midnight
from tripmart.operators import spatial
from tripmart.operators.routes import compute_route_averages
from tripmart.plans.inputs import create_loaded_warehouse, read_facts
from tripmart.sources import shape_feed
from tripmart.sources.dataset import read_table, read_tables
from tripmart.sources.scratch import Scratch
from tripmart.sources.tables import ParquetTable


def scan_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the shapes as a JSON feed and read back each zone's outer ring in feed order."""
    feed_path = Scratch(spark, "shape-feed") / "zones.json"
    shape_feed.write_shape_feed(read_table(spark, data_dir, "zone_shapes"), feed_path)
    outlines = shape_feed.extract_zone_outlines(
        shape_feed.scan_zone_shapes(spark, feed_path)
    )
    return outlines.withColumnRenamed("feed_pos", "feed_index")


def assign_point_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zone to each point using the same logic as the estimator."""
    assigned_points = spatial.assign_zone(
        *read_tables(spark, data_dir, "map_points", "zone_shapes")
    )
    return assigned_points.select("point_id", "feed_pos", "zone", "zone_id")


def assign_zones_full_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones using all polygons and holes, flagging differences from the outer-ring match."""
    points, shapes = read_tables(spark, data_dir, "map_points", "zone_shapes")
    differs = ~col("feed_pos").eqNullSafe(col("outer_ring_feed_pos"))
    return spatial.assign_zone_by_full_geometry(points, shapes).select(
        "point_id", "feed_pos", "zone", "outer_ring_feed_pos", differs.alias("differs")
    )


def nearest_zone_for_unplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for points on a boundary, in water or just outside the city."""
    points, shapes = read_tables(spark, data_dir, "map_points", "zone_shapes")
    return spatial.find_nearest_zone_for_unmatched(points, shapes, key="point_id")


def geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's pickup and dropoff coordinates in cached geocoder results."""
    return addresses.geocode_requests(
        *read_tables(spark, data_dir, "trip_requests", "gazetteer")
    )


def build_address_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table that maps addresses to coordinates and zones."""
    gazetteer, shapes = read_tables(spark, data_dir, "gazetteer", "zone_shapes")
    return addresses.store_address_zones(
        gazetteer, shapes, Scratch(spark, "addresses").path
    ).read()


def unresolved_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested addresses that have no usable coordinates and need geocoding."""
    requests, gazetteer = read_tables(spark, data_dir, "trip_requests", "gazetteer")
    return addresses.unresolved_addresses(requests, gazetteer)


def match_misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown addresses to stored ones that differ only by case or one typo."""
    requests, gazetteer = read_tables(spark, data_dir, "trip_requests", "gazetteer")
    return addresses.match_misspelt_addresses(requests, gazetteer)


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with at least 0.1% of all uses, whose geocodes should be kept up to date."""
    frequent = addresses.frequent_addresses(
        read_table(spark, data_dir, "trip_requests")
    )
    return frequent.withColumnRenamed("uses", "approx_uses")


def request_hours_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's user-entered pickup time into hours since midnight."""
    hours = hours_since_midnight(col("pickup_time")).alias("hours_since_midnight")
    return read_table(spark, data_dir, "trip_requests").select("request_id", hours)


def estimate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's duration and price from all trips on its route."""
    tables = read_tables(spark, data_dir, "trip_requests", "gazetteer", "zone_shapes")
    return estimates.estimate_trips(
        *tables, compute_route_averages(read_facts(spark, data_dir))
    )


def _copy_gazetteer(spark: SparkSession, data_dir: str) -> ParquetTable:
    gazetteer = geocoding.gazetteer_table(
        spark, Scratch(spark, "gazetteer") / "gazetteer"
    )
    gazetteer.append(
        read_table(spark, data_dir, "gazetteer").withColumn("fetched", lit(False))
    )
    return gazetteer


def geocode_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the gazetteer with missing addresses added from recorded responses."""
    requests, responses = read_tables(
        spark, data_dir, "trip_requests", "geocoder_replies"
    )
    gazetteer = _copy_gazetteer(spark, data_dir)
    geocoder = geocoding.make_replay_geocoder(responses)
    geocoding.geocode_new_addresses(requests, gazetteer, geocoder, chunk_size=None)
    return gazetteer.read()


def geocode_and_estimate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode unknown addresses from recorded responses, then estimate each requested trip."""
    requests, responses, shapes = read_tables(
        spark, data_dir, "trip_requests", "geocoder_replies", "zone_shapes"
    )
    gazetteer = _copy_gazetteer(spark, data_dir)
    geocoder = geocoding.make_replay_geocoder(responses)
    averages = compute_route_averages(read_facts(spark, data_dir))
    trip_estimates, _ = estimates.geocode_and_estimate(
        requests, gazetteer, geocoder, shapes, averages, chunk_size=None
    )
    return trip_estimates


def estimate_trips_tolerantly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips, including requests with a typo or an address just outside a zone."""
    tables = read_tables(spark, data_dir, "trip_requests", "gazetteer", "zone_shapes")
    return estimates.estimate_trips_tolerantly(
        *tables, compute_route_averages(read_facts(spark, data_dir))
    )


def estimate_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's duration and price by route and, where possible, pickup hour."""
    tables = read_tables(spark, data_dir, "trip_requests", "gazetteer", "zone_shapes")
    return estimates.estimate_trips_by_hour(*tables, read_facts(spark, data_dir))


def single_route_estimate(
    spark: SparkSession, data_dir: str, zone_a: int = 57, zone_b: int = 112
) -> DataFrame:
    """Query a stored warehouse for one route's mean duration and price."""
    return estimates.single_route_estimate(
        create_loaded_warehouse(spark, data_dir), zone_a, zone_b
    )
