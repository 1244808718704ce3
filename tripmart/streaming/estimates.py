"""Streaming estimates for incoming trip requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tripmart.estimator.estimates import (
    ESTIMATES_SCHEMA,
    build_address_lookup,
    estimate_requests,
)
from tripmart.operators.joins import Lookup
from tripmart.sources.tables import ParquetTable
from tripmart.streaming import runner


def request_estimates_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the output table of ``start_request_estimates`` under ``root``."""
    return ParquetTable(spark, root, "trip_estimates", ESTIMATES_SCHEMA, "batch string")


def start_request_estimates(
    requests: DataFrame,
    progress_dir: str,
    address_zones: DataFrame,
    route_averages: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream one estimate per request to ``request_estimates_table``, exactly once.

    Each micro-batch writes its own partition, which is overwritten if the batch is replayed.
    """
    address_lookup = build_address_lookup(address_zones)
    route_lookup = Lookup.measured(route_averages)
    table = request_estimates_table(requests.sparkSession, root)

    def write_estimates(batch_df: DataFrame, batch_name: str) -> None:
        estimates_df = estimate_requests(batch_df, address_lookup, route_lookup)
        table.overwrite(estimates_df.withColumn("batch", lit(batch_name)))

    return runner.start(requests, write_estimates, progress_dir, every=every)
