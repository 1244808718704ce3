"""Schema definitions for the raw inputs and the star schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
MAX_TEXT_LENGTH = 255

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Codes stay doubles until conformed, so that 1.5 is treated as unknown instead of truncated to 1.
TRIP_FILE = _struct(
    vendorid=_DOUBLE,
    lpep_pickup_datetime=_TIMESTAMP_NTZ,
    lpep_dropoff_datetime=_TIMESTAMP_NTZ,
    store_and_fwd_flag=_TEXT,
    ratecodeid=_DOUBLE,
    pulocationid=_LONG,
    dolocationid=_LONG,
    passenger_count=_DOUBLE,
    trip_distance=_DOUBLE,
    **dict.fromkeys(AMOUNT_COLUMNS, _DOUBLE),
    payment_type=_DOUBLE,
    trip_type=_DOUBLE,
)

# Union of the monthly files; source_month is the month covered by a row's source file.
RAW_TRIPS = StructType(
    [
        StructField("source_month", _DATE),
        *TRIP_FILE,
        StructField("congestion_surcharge", _DOUBLE),
    ]
)

ZONES = _struct(locationid=_LONG, borough=_TEXT, zone=_TEXT)
ZONE_UPDATES = StructType([StructField("update_id", _LONG), *ZONES])

# Coordinates are indexed [polygon][ring][vertex][longitude, latitude].
SHAPE_RECORD = _struct(
    location_id=_TEXT,
    zone=_TEXT,
    borough=_TEXT,
    the_geom=_struct(
        type=_TEXT, coordinates=ArrayType(ArrayType(ArrayType(ArrayType(_DOUBLE))))
    ),
)
ZONE_SHAPES = StructType([StructField("feed_pos", _LONG), *SHAPE_RECORD])

GAZETTEER = _struct(answer_id=_LONG, address=_TEXT, response=_TEXT)
GEOCODER_REPLIES = _struct(
    reply_id=_LONG, address_key=_TEXT, http_status=_LONG, response=_TEXT
)
MAP_POINTS = _struct(point_id=_LONG, longitude=_DOUBLE, latitude=_DOUBLE)
TRIP_REQUESTS = _struct(
    request_id=_LONG,
    pickup_address=_TEXT,
    dropoff_address=_TEXT,
    pickup_date=_DATE,
    pickup_time=_TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose first column is its primary key, referenced by the fact table."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]


DATETIME_DIM = Dimension(
    "datetime_dim",
    _struct(
        datetime_id=_TEXT,
        pickup_date=_DATE,
        pickup_year=_INT,
        pickup_month=_INT,
        dropoff_date=_DATE,
        dropoff_year=_INT,
        dropoff_month=_INT,
    ),
)
LOCATION_DIM = Dimension(
    "location_dim",
    _struct(
        location_id=_TEXT,
        pickup_location_id=_LONG,
        dropoff_location_id=_LONG,
        pickup_zone=_TEXT,
        pickup_borough=_TEXT,
        dropoff_zone=_TEXT,
        dropoff_borough=_TEXT,
    ),
)
VENDOR_DIM = Dimension("vendor_dim", _struct(vendor_id=_INT, vendor_name=_TEXT))
RATECODE_DIM = Dimension("ratecode_dim", _struct(ratecode_id=_INT, ratecode=_TEXT))
PAYMENT_DIM = Dimension(
    "payment_dim", _struct(payment_type=_INT, payment_type_name=_TEXT)
)
TRIP_DIM = Dimension("trip_dim", _struct(trip_type=_INT, trip_type_name=_TEXT))
DIMENSIONS = (
    DATETIME_DIM,
    LOCATION_DIM,
    VENDOR_DIM,
    RATECODE_DIM,
    PAYMENT_DIM,
    TRIP_DIM,
)

# One row per trip. There is no primary key, and redelivered trips are not deduplicated.
TRIP_FACT = _struct(
    datetime_id=_TEXT,
    location_id=_TEXT,
    vendor_id=_INT,
    payment_type=_INT,
    ratecode_id=_INT,
    trip_type=_INT,
    store_and_fwd_flag=_TEXT,
    total_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    improvement_surcharge=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    fare_amount=MONEY,
    trip_duration_minutes=_DOUBLE,
    trip_distance=_DOUBLE,
    passenger_count=_INT,
    pickup_time=_TEXT,
    dropoff_time=_TEXT,
)

TRIP_ENDS = ("pickup", "dropoff")
TIME_OF_DAY_COLUMNS = tuple(f"{end}_time" for end in TRIP_ENDS)

# Schemas of the seven star schema tables, keyed by name, dimensions first.
STAR_SCHEMAS = {dimension.name: dimension.schema for dimension in DIMENSIONS} | {
    "trip_fact": TRIP_FACT
}


def to_export_schema(schema: StructType) -> StructType:
    """Return the schema used by external exports: ``row_id``, long integers and double amounts."""
    export_types = {_INT: _LONG, MONEY: _DOUBLE}
    return _struct(
        row_id=_LONG,
        **{x.name: export_types.get(x.dataType, x.dataType) for x in schema},
    )
