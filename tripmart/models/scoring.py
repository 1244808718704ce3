"""Score trip requests with saved models, including routes with no trip history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from tripmart.estimator.estimates import locate_requests
from tripmart.functions.clock import parse_hour
from tripmart.models.trip_model import TripModel
from tripmart.operators.joins import Lookup
from tripmart.schemas import TRIP_ENDS


def score_requests(
    requests: DataFrame,
    addresses: Lookup,
    duration_model: TripModel,
    price_model: TripModel,
) -> DataFrame:
    """Return one row per request with its zone ids and predicted duration and price.

    A request is ``scored`` only if both zones are known to the models and it has a pickup date and
    a valid pickup time. Otherwise its predictions are null.
    """
    datetime_str = concat(col("pickup_date").cast("string"), lit(" "), "pickup_time")
    is_valid_time = parse_hour(col("pickup_time")).isNotNull()
    trips = locate_requests(requests, addresses).withColumn(
        "pickup_datetime", when(is_valid_time, datetime_str.try_cast("timestamp_ntz"))
    )
    known_zones = Lookup.of(duration_model.zones)
    for end in TRIP_ENDS:
        id_cols = f"{end}_zone_id", f"{end}_location_id"
        trips = known_zones.select(*map(col("locationid").alias, id_cols)).join(
            trips, [id_cols[0]]
        )

    is_scorable = (
        isnotnull("pickup_datetime")
        & isnotnull("pickup_location_id")
        & isnotnull("dropoff_location_id")
    )
    predictions = price_model.predict(duration_model.predict(trips, "minutes"), "price")
    return predictions.select(
        "request_id",
        "pickup_zone_id",
        "dropoff_zone_id",
        is_scorable.alias("scored"),
        when(is_scorable, col("minutes")).alias("predicted_minutes"),
        when(is_scorable, col("price")).alias("predicted_price"),
    )
