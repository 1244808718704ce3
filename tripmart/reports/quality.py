"""Data quality reports on source files: missing, duplicate, out-of-month and invalid data.

Inputs are raw rows, before cleaning. Counts include duplicates unless a report states otherwise.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    rint,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.functions import clock
from tripmart.functions.codes import CODES, UNKNOWN_CODE
from tripmart.functions.keys import address_key, numeric_id, route_key, row_hash
from tripmart.functions.numbers import (
    fits_int,
    fits_money,
    is_finite,
    money_sum,
    to_money,
)
from tripmart.functions.text import is_too_long
from tripmart.operators import cleaning
from tripmart.operators.integrity import find_primary_key_violations
from tripmart.operators.joins import Lookup
from tripmart.operators.spatial import build_zone_id_lookup
from tripmart.schemas import AMOUNT_COLUMNS, MONEY_SUM
from tripmart.sources.trip_files import FILE_FORMAT

# A value is not reported as rounded if casting to its column type changes it by at most this much.
_ROUNDING_TOLERANCE = 1e-6

_UNKNOWN_CODE_COUNT_COLUMNS = {
    "vendor_id": "unknown_vendor",
    "ratecode_id": "unknown_ratecode",
    "payment_type": "unknown_payment",
    "trip_type": "unknown_trip_type",
}


def month_manifest(raw: DataFrame) -> DataFrame:
    """List each month in the source range with its file name, row count and delivery status."""
    counts = raw.groupBy("source_month").agg(count("*").alias("row_count"))
    calendar = counts.agg(
        clock.month_sequence(F.min("source_month"), F.max("source_month")).alias(
            "months"
        )
    ).select(explode("months").alias("source_month"))
    return calendar.join(counts, "source_month", "left").select(
        "source_month",
        format_string(FILE_FORMAT, *clock.year_month(col("source_month"))).alias(
            "file_name"
        ),
        zeroifnull("row_count").alias("row_count"),
        isnotnull("row_count").alias("delivered"),
    )


def rejected_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rejected raw rows, unchanged, with their rejection ``reason``."""
    return cleaning.with_rejection_reason(raw, zones).filter(isnotnull("reason"))


def monthly_load_audit(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows read, rejected and accepted per file, plus accepted rows with quality issues."""
    validated = cleaning.derive_trip_fields(cleaning.with_rejection_reason(raw, zones))
    reason = col("reason")
    is_accepted = isnull("reason")
    has_valid_duration = coalesce(
        col("dropoff_datetime") > col("pickup_datetime"), lit(False)
    )
    conditions = {
        "negative_rows": reason == cleaning.NEGATIVE_AMOUNT,
        "outside_month_rows": reason.isin(
            cleaning.NO_PICKUP_TIME, cleaning.OUTSIDE_MONTH
        ),
        "unknown_zone_rows": reason == cleaning.UNKNOWN_ZONE,
        "facts": is_accepted,
        **{
            name: is_accepted & (col(key) == UNKNOWN_CODE)
            for key, name in _UNKNOWN_CODE_COUNT_COLUMNS.items()
        },
        "bad_duration": is_accepted & ~has_valid_duration,
        "missing_total": is_accepted & (isnull("total_amount") | isnan("total_amount")),
    }
    return validated.groupBy("source_month").agg(
        count("*").alias("rows_read"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def stray_trip_report(raw: DataFrame) -> DataFrame:
    """Report the count, month offset and revenue of trips picked up outside their source month."""
    out_of_month_trips = raw.filter(~cleaning.is_in_source_month())
    pickup_month = clock.month_start(col("lpep_pickup_datetime"))
    return out_of_month_trips.groupBy(
        "source_month",
        pickup_month.alias("pickup_month"),
        clock.calendar_month_diff(pickup_month, col("source_month")).alias(
            "months_late"
        ),
    ).agg(
        count("*").alias("trips"),
        money_sum(to_money(col("total_amount"))).alias("revenue"),
    )


def find_column_type_problems(raw: DataFrame) -> DataFrame:
    """Count values per file and column that the fact table schema would null, round or reject.

    Rows are first aggregated by their combination of integer problem codes, so only that small
    result needs to be unpivoted.
    """
    problems = ["null", "nan", "overflow", "too_long", "rounded"]
    null, nan, overflow, too_long, rounded = range(len(problems))

    def check_numeric(name: str, fits_type, scale_factor: int | None = None) -> Column:
        value = col(name)
        missing = when(value.isNull(), null).when(isnan(value), nan)
        problem = missing.when(~fits_type(value), overflow)
        if scale_factor is None:
            return problem
        scaled_fraction = (value - rint(value)) * scale_factor
        rounding_error = F.abs(scaled_fraction - rint(scaled_fraction)) / scale_factor
        return problem.when(rounding_error > _ROUNDING_TOLERANCE, rounded)

    flag = col("store_and_fwd_flag")
    checks = {
        **{name: check_numeric(name, fits_money, 100) for name in AMOUNT_COLUMNS},
        "passenger_count": check_numeric("passenger_count", fits_int, 1),
        "trip_distance": check_numeric("trip_distance", is_finite),
        "store_and_fwd_flag": when(flag.isNull(), null).when(
            is_too_long(flag), too_long
        ),
    }
    return (
        raw.withColumns(checks)
        .groupBy("source_month", *checks)
        .count()
        .unpivot(["source_month", "count"], list(checks), "column_name", "problem")
        .filter(isnotnull("problem"))
        .groupBy(
            "source_month",
            "column_name",
            get(lit(problems), "problem").alias("problem"),
        )
        .agg(F.sum("count").alias("value_count"))
    )


def find_unknown_foreign_keys(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Find routes and raw codes of valid trips that have no matching dimension row, per file.

    Codes are checked before they are conformed; null and NaN codes are allowed.
    """
    validated = cleaning.with_rejection_reason(cleaning.filter_valid_trips(raw), zones)
    route = route_key(*map(col, cleaning.RAW_ZONE_COLUMNS))
    violations = {"location_id": when(isnotnull("reason"), route)}
    for code in CODES:
        value = col(code.raw_column)
        is_allowed = isnan(value) | value.isin(*code.labels, UNKNOWN_CODE)
        violations[code.key] = when(~is_allowed, value)

    def build_violation(key: str) -> Column:
        is_route = key == "location_id"
        return struct(
            lit(key).alias("key_name"),
            (col(key) if is_route else lit(None).cast("string")).alias("location_id"),
            (lit(None).cast("double") if is_route else col(key)).alias("code"),
        )

    return (
        validated.withColumns(violations)
        .groupBy("source_month", *violations)
        .count()
        .select(
            "source_month", "count", inline(array(*map(build_violation, violations)))
        )
        .dropna(how="all", subset=["location_id", "code"])
        .groupBy("source_month", "key_name", "location_id", "code")
        .agg(F.sum("count").alias("trips"))
    )


def find_delivery_key_violations(
    trip_deliveries: list[DataFrame],
    zone_deliveries: list[DataFrame],
    gazetteer: DataFrame,
) -> DataFrame:
    """Find primary keys that would be null or duplicated if deliveries were appended as is.

    Each trip file contributes its distinct date keys, each zone record its ID, and each
    gazetteer record its address key.
    """

    def extract_date_keys(raw: DataFrame) -> DataFrame:
        date_pairs = cleaning.clean_trips(raw).select(
            "source_month", "pickup_date", "dropoff_date"
        )
        return cleaning.with_date_attributes(date_pairs.distinct())

    sources_by_key = {
        "datetime_id": map(extract_date_keys, trip_deliveries),
        "locationid": zone_deliveries,
        "address_key": [
            gazetteer.withColumn("address_key", address_key(col("address")))
        ],
    }
    violations = [
        find_primary_key_violations(
            reduce(DataFrame.union, (df.select(key) for df in sources)), key
        )
        for key, sources in sources_by_key.items()
    ]
    return reduce(DataFrame.union, violations)


def find_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Find duplicate trips within or across files, with their copy and file counts.

    Rows are duplicates if all columns except ``source_month`` are equal. A first pass counts row
    hashes. If few are duplicated, a semi join on them reduces the shuffle in the second pass.
    """
    trip_columns = [name for name in raw.columns if name != "source_month"]
    hashed = raw.withColumn("hash", row_hash(trip_columns))
    dup_hashes = Lookup.measured(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = (
        dup_hashes.join(hashed, ["hash"], "left_semi") if dup_hashes.is_small else raw
    )
    trip_counts = candidates.groupBy(*trip_columns).agg(
        count("*").alias("copies"),
        size(collect_set("source_month")).cast("long").alias("files"),
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
    )
    return trip_counts.filter(col("copies") > 1)


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match refunds to charges by counting both per combination of timestamps, zones and amount.

    Each refund reverses at most one charge. When there are few refunds, a semi join on their
    hashes filters out unrelated charges before the shuffle.
    """
    match_keys = [
        "pickup_datetime",
        "dropoff_datetime",
        *cleaning.RAW_ZONE_COLUMNS,
        "amount",
    ]
    total = col("total_amount")
    transactions = raw.select(
        col("lpep_pickup_datetime").alias("pickup_datetime"),
        col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        *cleaning.RAW_ZONE_COLUMNS,
        total,
    ).withColumn("hash", xxhash64(*match_keys[:-1]))
    refund_hashes = Lookup.measured(
        transactions.filter(total < 0).select("hash").distinct()
    )
    if refund_hashes.is_small:
        transactions = refund_hashes.join(transactions, ["hash"], "left_semi")
    counts = (
        transactions.withColumn("amount", to_money(F.abs(total)))
        .groupBy(*match_keys)
        .agg(count_if(total < 0).alias("refunds"), count_if(total > 0).alias("charges"))
        .filter((col("refunds") > 0) & (col("amount") > 0))
    )
    matched = least("refunds", "charges")
    return counts.withColumns(
        {
            "matched": matched,
            "reversed_amount": (matched.cast("decimal(18,0)") * col("amount")).cast(
                MONEY_SUM
            ),
        }
    )


def diff_reissued_trips(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return distinct rows whose count changed in a reissued month, with old and new counts."""
    months = [
        row.source_month for row in reissued.select("source_month").distinct().collect()
    ]
    original = raw.filter(col("source_month").isin(months)).withColumn(
        "is_new", lit(False)
    )
    is_new = col("is_new")
    return (
        original.unionByName(reissued.withColumn("is_new", lit(True)))
        .groupBy(*raw.columns)
        .agg(
            count_if(~is_new).alias("copies_before"),
            count_if(is_new).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def reconcile_zone_sources(
    raw: DataFrame, zone_list: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Reconcile zone IDs across the zone list, the shape feed and the trips.

    The estimator can look up a zone's history only if the zone is ``first_of_name``. Names are
    compared without normalization, so pass the zone list with its missing-value tokens intact.
    """
    listed_zones = zone_list.select("locationid", "zone").toDF("zone_id", "listed_as")
    first_feed_positions = build_zone_id_lookup(shapes).drop("zone_id")
    shape_zones = (
        shapes.select(
            "feed_pos", "zone", numeric_id(col("location_id")).alias("zone_id")
        )
        .join(first_feed_positions, "zone", "left")
        .join(listed_zones, "zone_id", "left")
        .select(
            "zone_id",
            "feed_pos",
            (col("zone") == col("listed_as")).alias("name_agrees"),
            (col("feed_pos") == col("first_feed_pos")).alias("first_of_name"),
        )
    )
    trip_zones = (
        raw.select(
            posexplode(array(*cleaning.RAW_ZONE_COLUMNS)).alias("end", "zone_id")
        )
        .groupBy("zone_id")
        .agg(
            count_if(col("end") == 0).alias("pickups"),
            count_if(col("end") == 1).alias("dropoffs"),
        )
    )
    zone_records = (
        listed_zones.select("zone_id", lit(True).alias("in_lookup"))
        .unionByName(shape_zones, allowMissingColumns=True)
        .unionByName(trip_zones, allowMissingColumns=True)
    )

    def any_true(flag: str) -> Column:
        return (count_if(flag) > 0).alias(flag)

    return (
        zone_records.filter(isnotnull("zone_id"))
        .groupBy("zone_id")
        .agg(
            any_true("in_lookup"),
            count("feed_pos").alias("shapes"),
            any_true("name_agrees"),
            any_true("first_of_name"),
            zeroifnull(F.sum("pickups")).alias("pickups"),
            zeroifnull(F.sum("dropoffs")).alias("dropoffs"),
        )
    )
