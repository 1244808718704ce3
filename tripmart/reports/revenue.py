"""Revenue reports.

``facts`` is the output of ``cleaning.build_trip_facts`` or ``Warehouse.trips``. Reports aggregate
trips to one row per zone, route or month before joining dimension labels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    year,
    zeroifnull,
)

from tripmart.functions.clock import month_sequence, month_start
from tripmart.functions.codes import CODE_KEYS, CODES
from tripmart.functions.numbers import money_mean, money_sum, ratio, to_money
from tripmart.operators.cubes import cube, sort_cube
from tripmart.operators.dimensions import with_code_labels, with_zone_names
from tripmart.operators.sampling import sample_size
from tripmart.schemas import (
    AMOUNT_COLUMNS,
    DATETIME_DIM,
    LOCATION_DIM,
    MONEY_SUM,
    Dimension,
)
from tripmart.sources.scratch import checkpoint

_DIRECTED_ROUTE_KEY = ["pickup_location_id", "dropoff_location_id"]

EXTRACT_COLUMNS = (
    "pickup_date",
    "dropoff_date",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    *(code.dimension.schema.names[1] for code in CODES),
    "total_amount",
    "tip_amount",
    "trip_duration_minutes",
)

# Query for ``Warehouse.sql`` that joins the fact table to two dimensions, as a BI tool would.
REVENUE_BY_YEAR_AND_BOROUGH_SQL = """
SELECT
    pickup_year AS trip_year,
    pickup_borough,
    count(*) AS trips,
    coalesce(sum(total_amount), 0) AS revenue
FROM trip_fact
JOIN datetime_dim USING (datetime_id)
JOIN location_dim USING (location_id)
GROUP BY pickup_year, pickup_borough
"""


def trip_revenue_aggs() -> list[Column]:
    """Return aggregate expressions for the number of ``trips`` and their ``revenue``."""
    return [count("*").alias("trips"), money_sum("total_amount").alias("revenue")]


def _build_transaction_cube(amounts: DataFrame, keys: list[str]) -> DataFrame:
    totals = cube(
        amounts, keys, total_transaction_amount=F.sum("amount").cast(MONEY_SUM)
    )
    return sort_cube(totals, keys)


def revenue_cube_time(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by pickup year and month, by year, by month of the year, and overall."""
    monthly_totals = facts.groupBy("pickup_year", "pickup_month").agg(
        F.sum("total_amount")
    )
    keys = ["trip_year", "trip_month"]
    return _build_transaction_cube(monthly_totals.toDF(*keys, "amount"), keys)


def revenue_cube_place(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a revenue cube by pickup borough and zone name, combining zones with the same name."""
    zone_totals = facts.groupBy("pickup_location_id").agg(
        F.sum("total_amount").alias("amount")
    )
    labelled = with_zone_names(zone_totals, zones, ends=("pickup",))
    return _build_transaction_cube(labelled, ["pickup_borough", "pickup_zone"])


def payment_summary(facts: DataFrame) -> DataFrame:
    """Compute the trip count and average tip per payment type, sorted by descending count."""
    summary = facts.groupBy("payment_type").agg(
        count("*").alias("num_trips"), money_mean("tip_amount").alias("avg_tip_amount")
    )
    return summary.orderBy(desc("num_trips"), "payment_type")


def _get_stored_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the star schema's fact table, casting any amounts exported as doubles to decimals."""
    facts = tables["trip_fact"]
    double_cols = [
        name
        for name, dtype in facts.dtypes
        if name in AMOUNT_COLUMNS and dtype == "double"
    ]
    return facts.withColumns({name: to_money(col(name)) for name in double_cols})


def _sum_amounts_by_dimension(
    tables: Mapping[str, DataFrame], dimension: Dimension
) -> DataFrame:
    """Pre-aggregate revenue per dimension key as ``amount``, then inner join the dimension."""
    totals = (
        _get_stored_facts(tables)
        .groupBy(dimension.key)
        .agg(F.sum("total_amount").alias("amount"))
    )
    return totals.join(tables[dimension.name], dimension.key)


def stored_cube_time(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``revenue_cube_time`` from star schema tables keyed by name."""
    column_mapping = {"pickup_year": "trip_year", "pickup_month": "trip_month"}
    totals = _sum_amounts_by_dimension(tables, DATETIME_DIM).withColumnsRenamed(
        column_mapping
    )
    return _build_transaction_cube(totals, list(column_mapping.values()))


def stored_cube_place(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``revenue_cube_place`` from star schema tables keyed by name."""
    return _build_transaction_cube(
        _sum_amounts_by_dimension(tables, LOCATION_DIM),
        ["pickup_borough", "pickup_zone"],
    )


def stored_payment_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``payment_summary`` from star schema tables keyed by name."""
    return payment_summary(_get_stored_facts(tables))


STORED_REPORTS = {
    "time": stored_cube_time,
    "place": stored_cube_place,
    "payment": stored_payment_summary,
}


def revenue_by_code(facts: DataFrame) -> DataFrame:
    """Sum the amount columns by year for each code dimension, with each code's revenue share."""
    amount_aggs = [money_sum(name).alias(name) for name in AMOUNT_COLUMNS]
    totals = facts.groupBy(col("pickup_year").alias("trip_year"), *CODE_KEYS).agg(
        count("*").alias("trips"), *amount_aggs
    )
    by_code = (
        totals.unpivot(
            ["trip_year", "trips", *AMOUNT_COLUMNS],
            list(CODE_KEYS),
            "code_name",
            "code",
        )
        .groupBy("trip_year", "code_name", "code")
        .agg(F.sum("trips").alias("trips"), *amount_aggs)
    )
    yearly_revenue = F.sum("total_amount").over(
        Window.partitionBy("trip_year", "code_name")
    )
    return by_code.withColumn(
        "revenue_share", ratio(col("total_amount"), yearly_revenue)
    )


def borough_flow_cube(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, distinct routes and revenue between boroughs, with all subtotals."""
    totals = with_zone_names(
        facts.groupBy(*_DIRECTED_ROUTE_KEY).agg(*trip_revenue_aggs()), zones
    )
    return cube(
        totals,
        ["pickup_borough", "dropoff_borough"],
        trips=zeroifnull(F.sum("trips")),
        routes=count("trips"),
        revenue=money_sum("revenue"),
    )


def top_routes_per_year(
    facts: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top routes by revenue per year and pickup borough; ties go to lower zone IDs."""
    totals = facts.groupBy(
        col("pickup_year").alias("trip_year"), *_DIRECTED_ROUTE_KEY
    ).agg(*trip_revenue_aggs())
    rank_window = Window.partitionBy("trip_year", "pickup_borough").orderBy(
        desc("revenue"), *_DIRECTED_ROUTE_KEY
    )
    ranked = with_zone_names(totals, zones).withColumn(
        "route_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("route_rank") <= top_n).select(
        "trip_year",
        "pickup_borough",
        "route_rank",
        *_DIRECTED_ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    )


def monthly_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue per pickup zone, with MoM and YoY growth and year-to-date totals.

    Each zone's series covers the full month range of ``facts``, so months without trips are
    filled with 0 rather than skipped.
    """
    totals = checkpoint(
        facts.groupBy(
            col("pickup_location_id").alias("zone_id"),
            month_start(col("pickup_date")).alias("trip_month"),
        ).agg(*trip_revenue_aggs())
    )
    first_month, last_month = totals.agg(
        F.min("trip_month"), F.max("trip_month")
    ).first()
    months = month_sequence(lit(first_month).cast("date"), lit(last_month).cast("date"))
    calendar = (
        totals.select("zone_id").distinct().withColumn("trip_month", explode(months))
    )
    series = calendar.join(totals, ["zone_id", "trip_month"], "left").fillna(
        0, ["trips", "revenue"]
    )

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(
            Window.partitionBy("zone_id").orderBy("trip_month")
        )
        return ratio(col("revenue") - prior_revenue, prior_revenue)

    ytd_window = Window.partitionBy("zone_id", year("trip_month")).orderBy("trip_month")
    trend = series.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )
    return trend.withColumn(
        "year_to_date", F.sum("revenue").over(ytd_window).cast(MONEY_SUM)
    )


def estimate_revenue_from_sample(
    raw: DataFrame, sampled_facts: DataFrame, drop_fraction: float
) -> DataFrame:
    """Estimate yearly trips and revenue from a sample that discarded ``drop_fraction`` of rows.

    Each sampled fact is weighted by its file's row count divided by that file's sample size.
    """
    file_counts = raw.groupBy("source_month").agg(count("*").alias("rows_read"))
    sample_totals = sampled_facts.groupBy("source_month").agg(*trip_revenue_aggs())
    weight = ratio(col("rows_read"), col("rows_sampled"))
    return (
        file_counts.withColumn(
            "rows_sampled", sample_size(col("rows_read"), drop_fraction)
        )
        .join(sample_totals, "source_month", "left")
        .groupBy(year("source_month").alias("trip_year"))
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("rows_sampled").alias("rows_sampled"),
            zeroifnull(F.sum(weight * col("trips"))).alias("estimated_trips"),
            zeroifnull(F.sum(weight * col("revenue"))).alias("estimated_revenue"),
        )
    )


def labelled_trips(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one denormalized row per trip with labels from all six dimensions, for dashboards."""
    unlabelled = facts.drop(
        "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"
    )
    return with_code_labels(with_zone_names(unlabelled, zones)).select(*EXTRACT_COLUMNS)
