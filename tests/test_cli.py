"""End-to-end tests for the CLI commands, in typical workflow order."""

import json
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_geocoder_response,
    arrow_table,
    box,
    make_raw_trips_df,
    trip,
    write_monthly_files,
    make_zones_df,
)
from tripmart import schemas
from tripmart.cli import main
from tripmart.warehouse.loading import load_trips
from tripmart.warehouse.store import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_backfill_to_quote(run, spark, tmp_path):
    trips = [
        trip(),
        trip(route=(1, 3)),
        trip("2024-01-05 08:00:00", 20, (2, 1), total_amount=15.0),
    ]
    source = write_monthly_files(tmp_path / "source", trips)
    zones, shapes, gazetteer, updates = (
        tmp_path / name for name in ("z.csv", "s.json", "g", "u")
    )
    zones.write_text("LocationID,Borough,Zone\n1,North,Alder\n2,North,Birch\n")
    shape_records = [
        {
            "location_id": str(n),
            "zone": name,
            "the_geom": {"coordinates": [[box(n, 0, n + 1, 1)]]},
        }
        for n, name in [(1, "Alder"), (2, "Birch")]
    ]
    shapes.write_text(json.dumps(shape_records))
    geocodes = [
        (1, "1 Elm St", make_geocoder_response((1.5, 0.5))),
        (2, "2 Oak St", make_geocoder_response((2.5, 0.5))),
    ]
    gazetteer.mkdir()
    pq.write_table(
        arrow_table(geocodes, schemas.GAZETTEER), gazetteer / "answers.parquet"
    )
    pq.write_table(
        arrow_table([(1, 3, "South", "Cedar")], schemas.ZONE_UPDATES), updates
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    backfill_args = (
        "--source",
        source,
        "--zones",
        zones,
        "--first",
        "2023-12",
        "--drop",
        0,
    )
    backfill_output = run("backfill", *warehouse_args, *backfill_args)
    assert "facts=1, quarantined=1" in backfill_output
    assert "loaded" in run("next-month", *warehouse_args, "--source", source)
    assert "facts=1" in run("update-zones", *warehouse_args, "--updates", updates)
    assert "sound" in run("verify", *warehouse_args)
    assert "35.00" in run("report", "time", *warehouse_args)
    assert "Birch" in run("report", "place", *warehouse_args)
    assert "12.5" in run("route", 1, 2, *warehouse_args)

    geo_args = ("--gazetteer", gazetteer, "--shapes", shapes)
    run(
        "quote",
        "1 Elm St",
        "2 Oak St",
        *warehouse_args,
        *geo_args,
        "--output",
        tmp_path / "quote",
    )
    quote = spark.read.parquet(str(tmp_path / "quote")).first()
    assert (quote.dropoff_zone, quote.avg_duration, quote.avg_price) == (
        "Birch",
        15.0,
        12.5,
    )

    history = tmp_path / "history"
    assert run("merge-history", history, *warehouse_args).split() == [
        "2023-12-01",
        "2024-01-01",
    ]
    assert "12.5" in run(
        "quote",
        "2 Oak St",
        "1 Elm St",
        *warehouse_args,
        *geo_args,
        "--history",
        history,
    )

    requests = tmp_path / "requests.parquet"
    request = (7, "1 Elm St", "Nowhere", None, None)
    pq.write_table(arrow_table([request], schemas.TRIP_REQUESTS), requests)
    assert "no_geocode" in run(
        "estimate", *warehouse_args, *geo_args, "--requests", requests
    )
    (tmp_path / "Nowhere").write_text(make_geocoder_response((2.5, 0.5)))
    geocoder_url_args = ("--geocoder-url", tmp_path.as_uri() + "/{address}")
    assert "12.5" in run(
        "estimate",
        *warehouse_args,
        *geo_args,
        "--requests",
        requests,
        *geocoder_url_args,
    )
    assert "guessed" in run(
        "quote", "1 elm st", "2 Oak St", *warehouse_args, *geo_args, "--tolerant"
    )

    run("load", "2024-01", *warehouse_args, "--source", source)
    with pytest.raises(SystemExit, match="merge-history"):
        run(
            "quote",
            "2 Oak St",
            "1 Elm St",
            *warehouse_args,
            *geo_args,
            "--history",
            history,
        )


def test_loads_late_arriving_and_streamed_trips(run, tmp_path):
    late_trip = trip("2023-11-20 08:00:00", file="2023-12")
    early_trip = trip("2024-01-02 08:00:00", file="2023-12")
    trips = [
        trip("2023-11-05 08:00:00"),
        trip(),
        late_trip,
        early_trip,
        trip("2024-01-05 08:00:00"),
    ]
    source = write_monthly_files(tmp_path / "source", trips)
    zones = tmp_path / "zones.csv"
    inbox = tmp_path / "inbox"
    zones.write_text("LocationID,Borough,Zone\n1,North,Alder\n2,North,Birch\n")
    inbox.mkdir()
    pq.write_table(
        arrow_table([trip()] * 2, schemas.RAW_TRIPS), inbox / "arrival.parquet"
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    run(
        "backfill",
        *warehouse_args,
        "--source",
        source,
        "--zones",
        zones,
        "--first",
        "2023-11",
        "--drop",
        0,
    )
    run("merge-late", *warehouse_args, "--source", source)
    run(
        "stream", *warehouse_args, "--inbox", inbox, "--progress", tmp_path / "progress"
    )

    # January is not loaded yet, so its early-arriving trip must not make it appear loaded.
    query = (
        "SELECT concat(pickup_month, '=', count(*)) AS trips "
        "FROM trip_fact JOIN datetime_dim USING (datetime_id) GROUP BY pickup_month ORDER BY 1"
    )
    assert re.findall(r"\d+=\d+", run("sql", query, *warehouse_args)) == [
        "11=2",
        "12=3",
    ]


def test_geocode_populates_gazetteer(run, spark, tmp_path):
    requests = tmp_path / "requests.parquet"
    gazetteer = tmp_path / "gazetteer"
    request = (1, "1 Elm St", None, None, None)
    pq.write_table(arrow_table([request], schemas.TRIP_REQUESTS), requests)
    (tmp_path / "1+Elm+St").write_text(make_geocoder_response((1.5, 0.5)))
    url = tmp_path.as_uri() + "/{address}"
    run(
        "geocode",
        "--requests",
        requests,
        "--gazetteer",
        gazetteer,
        "--geocoder-url",
        url,
    )
    assert spark.read.parquet(
        str(gazetteer)
    ).first().response == make_geocoder_response((1.5, 0.5))


def test_long_report_prints_all_rows_including_grand_total(run, spark, tmp_path):
    zones_df = make_zones_df(
        spark, [(zone_id, "North", f"Zone {zone_id}") for zone_id in range(150)]
    )
    warehouse = Warehouse(spark, tmp_path).create(zones_df)
    load_trips(
        warehouse,
        make_raw_trips_df(spark, [trip(route=(zone_id, 1)) for zone_id in range(150)]),
    )
    lines = run("report", "place", "--warehouse", tmp_path).replace(" ", "").split()
    assert len(lines) == 302 + 4 and lines[-2] == "|NULL|NULL|3|1500.00|"


def test_report_raises_for_missing_warehouse(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        run("report", "payment", "--warehouse", tmp_path / "typo")
