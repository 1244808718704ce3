"""Test data builders. All trips, locations and addresses are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import schemas
from tripmart.session import create_local_df
from tripmart.sources.dataset import TABLES
from tripmart.sources.trip_files import file_name

ZONES = [
    (1, "North", "Alder"),
    (2, "North", "Birch"),
    (3, "South", "Cedar"),
    (4, "South", "Cedar"),
    (5, "Unknown", None),
]


def trip(
    pickup="2023-12-05 08:00:00", minutes=10.0, route=(1, 2), file=None, **overrides
) -> dict:
    """Build a raw trip with valid defaults. ``source_month`` is ``file`` or the pickup month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or minutes is None else start + timedelta(minutes=minutes)
    )
    return {
        "source_month": (
            date.fromisoformat(f"{file}-01") if file else start.date().replace(day=1)
        ),
        "vendorid": 1.0,
        "lpep_pickup_datetime": start,
        "lpep_dropoff_datetime": end,
        "store_and_fwd_flag": "N",
        "ratecodeid": 1.0,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 9.2,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 10.0,
        "payment_type": 1.0,
        "trip_type": 1.0,
        "congestion_surcharge": None,
    } | overrides


def make_raw_trips_df(spark, trips):
    return create_local_df(
        spark, [tuple(row.values()) for row in trips], schemas.RAW_TRIPS
    )


def make_zones_df(spark, rows=tuple(ZONES)):
    return create_local_df(spark, rows, schemas.ZONES)


def shape(feed_pos, location_id, zone, *polygons) -> tuple:
    geometry = {"type": "MultiPolygon", "coordinates": list(polygons)}
    return feed_pos, location_id, zone, None, geometry


def box(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_geocoder_response(*points) -> str:
    """Build a JSON geocoder response with the given (longitude, latitude) candidates."""
    return json.dumps(
        {"addresses": [{"latitude": y, "longitude": x} for x, y in points]}
    )


def arrow_table(rows, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_dataset(output_dir: Path, tables: dict) -> str:
    """Write a Parquet dataset and return its path. Tables not in ``tables`` are written empty."""
    for name, schema in TABLES.items():
        table = arrow_table(tables.get(name, []), schema)
        # Parquet statistics exclude NaN, so DuckDB's filter pushdown would give wrong results.
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def write_monthly_files(output_dir: Path, trips) -> str:
    output_dir.mkdir(exist_ok=True)
    for month in {row["source_month"] for row in trips}:
        rows = [row for row in trips if row["source_month"] == month]
        pq.write_table(
            arrow_table(rows, schemas.TRIP_FILE), output_dir / file_name(month)
        )
    return str(output_dir)


def list_data_files(directory) -> set[Path]:
    """List Parquet files recursively. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))
