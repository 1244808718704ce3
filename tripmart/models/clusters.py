"""Grouping zones by the daily rhythm of their pickups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tripmart.sources.scratch import checkpoint

_HOURS = range(24)
# k-means draws its starting points per partition, so the layout must not depend on the cluster.
_PROFILE_PARTITIONS = 2
_MAX_ITERATIONS = 500
_MAX_RESTARTS = 20


def compute_hourly_profiles(facts: DataFrame) -> DataFrame:
    """Each pickup zone's ``trips`` and their ``hour_shares`` over the 24 hours."""
    counts = facts.groupBy(
        col("pickup_location_id").alias("zone_id"),
        F.hour("pickup_datetime").alias("hour"),
    ).count()
    by_zone = counts.groupBy("zone_id").agg(
        F.sum("count").alias("trips"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    shares = transform(
        lit(list(_HOURS)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)) / col("trips"),
    )
    return by_zone.select("zone_id", "trips", shares.alias("hour_shares"))


def cluster_zones(facts: DataFrame, clusters: int = 4, seed: int = 42) -> DataFrame:
    """Group the zones' profiles by k-means, run until no zone changes sides.

    There are ``clusters`` non-empty groups, or as many as there are distinct profiles. They are
    numbered by their lowest zone id, and ``centre_distance`` is the distance to the group's mean.
    """
    profiles = checkpoint(
        compute_hourly_profiles(facts)
        .repartition(_PROFILE_PARTITIONS, "zone_id")
        .sortWithinPartitions("zone_id")
    )
    wanted = min(clusters, profiles.select("hour_shares").distinct().count())
    grouped = _assign_clusters(profiles, wanted, seed)

    centres = grouped.groupBy("group").agg(
        F.min("zone_id").alias("lowest_zone"),
        array(*[avg(get("hour_shares", hour)) for hour in _HOURS]).alias("centre"),
    )
    number = row_number().over(Window.orderBy("lowest_zone")) - 1
    numbered = centres.withColumn("cluster_id", number)
    squares = zip_with("hour_shares", "centre", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squares, lit(0.0), lambda total, square: total + square))
    # One row per cluster is broadcast.
    return grouped.join(broadcast(numbered), "group").select(
        *profiles.columns, "cluster_id", distance.alias("centre_distance")
    )


def _assign_clusters(profiles: DataFrame, groups: int, seed: int) -> DataFrame:
    """Add ``group``. k-means can leave a group empty, and is then started from other points."""
    if groups < 2:
        return profiles.withColumn("group", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("hour_shares"))
    for restart in range(_MAX_RESTARTS):
        model = KMeans(
            predictionCol="group",
            k=groups,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            seed=seed + restart,
        ).fit(vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not settle in {_MAX_ITERATIONS} iterations"
            )
        if all(model.summary.clusterSizes):
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"found no {groups} non-empty clusters in {_MAX_RESTARTS} starts"
    )
