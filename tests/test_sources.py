import json
from datetime import date, datetime
from itertools import count, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    arrow_table,
    box,
    list_data_files,
    make_raw_trips_df,
    trip,
    make_zones_df,
)
from tests.compare import assert_rows
from tripmart.schemas import TRIP_FILE
from tripmart.session import create_local_df
from tripmart.sources import trip_files
from tripmart.sources.dataset import read_table
from tripmart.sources.files import Folder
from tripmart.sources.layout import repartition_for_write
from tripmart.sources.scratch import Scratch, get_checkpoint_root
from tripmart.sources.shape_feed import scan_zone_shapes, extract_zone_outlines
from tripmart.sources.tables import ParquetTable, Snapshots
from tripmart.sources.zone_list import scan_zone_lookup, write_zone_csv


def cast_columns(table: pa.Table, **types) -> pa.Table:
    return table.cast(
        pa.schema((f.name, types.get(f.name, f.type)) for f in table.schema)
    )


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    table = arrow_table([trip("2023-03-12 02:30:00")], TRIP_FILE)
    variants = [
        table,
        cast_columns(
            table,
            vendorid=pa.int64(),
            pulocationid=pa.int32(),
            dolocationid=pa.float64(),
        ),
        cast_columns(
            table,
            lpep_pickup_datetime=pa.timestamp("ms", "UTC"),
            trip_distance=pa.float32(),
        ),
        table.rename_columns([name.upper() for name in table.column_names]),
        table.select(table.column_names[::-1]).append_column("ehail_fee", pa.nulls(1)),
    ]
    source = tmp_path / "with space"
    source.mkdir()
    months = [date(2023, number, 1) for number in range(1, len(variants) + 1)]
    for month, variant in zip(months, variants, strict=True):
        pq.write_table(variant, source / trip_files.file_name(month))
    (source / "green_tripdata_2023-13.parquet").write_text("not a month")

    scanned = trip_files.scan_trip_months(spark, source)
    assert scanned.schema.fields[1:] == TRIP_FILE.fields
    assert_rows(scanned, [(month, *table.to_pylist()[0].values()) for month in months])
    assert len(trip_files.scan_trip_months(spark, source, months[:1]).inputFiles()) == 1


def test_missing_required_column_raises(spark, tmp_path):
    name = trip_files.file_name(date(2023, 12, 1))
    pq.write_table(
        arrow_table([trip()], TRIP_FILE).drop_columns("tip_amount"), tmp_path / name
    )
    with pytest.raises(trip_files.MissingColumnsError) as exc_info:
        trip_files.scan_trip_months(spark, tmp_path)
    assert exc_info.value.missing == {name: ["tip_amount"]}


def test_months_split_into_part_files_round_trip(spark, awkward_dir, tmp_path):
    raw = read_table(spark, awkward_dir, "raw_trips")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        trip_files.write_trip_months(raw.union(raw), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert any(path.is_dir() for path in tmp_path.glob("*.parquet"))
    expected = raw.union(raw).drop("congestion_surcharge")
    assert_rows(trip_files.scan_trip_months(spark, tmp_path), expected)


def test_write_does_not_overwrite_existing_trip_file(spark, tmp_path):
    trip_files.write_trip_months(make_raw_trips_df(spark, [trip()]), str(tmp_path))
    with pytest.raises(FileExistsError):
        trip_files.write_trip_months(
            make_raw_trips_df(spark, [trip("2023-12-09 09:00:00")]), str(tmp_path)
        )
    assert trip_files.scan_trip_months(spark, tmp_path).first()[2] == datetime(
        2023, 12, 5, 8
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_zone_lookup_is_read_by_column_name(spark, tmp_path, line_end):
    lines = [
        '"Zone",service_zone,LocationID,Borough',
        '"A, ""B""",x,1,North',
        "N/A,x,2, NA",
        "",
    ]
    path = tmp_path / "zones.csv"
    path.write_bytes(line_end.join(lines).encode())
    assert_rows(
        scan_zone_lookup(spark, str(path)), [(1, "North", 'A, "B"'), (2, " NA", None)]
    )


def test_zone_lookup_without_id_column_raises(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("Borough,Zone\nNorth,Alder\n")
    with pytest.raises(ValueError, match="lacks locationid"):
        scan_zone_lookup(spark, str(tmp_path / "zones.csv"))


def test_shape_feed_preserves_record_order(spark, tmp_path):
    ring = box(0.0, 0.0, 1.0, 1.0)
    records = [
        {
            "location_id": "9",
            "zone": "Last",
            "area": 3,
            "the_geom": {"coordinates": [[ring] * 2]},
        },
        {"location_id": "x", "zone": "First"},
    ]
    (tmp_path / "feed.json").write_text(json.dumps(records, indent=2))
    outlines = extract_zone_outlines(
        scan_zone_shapes(spark, str(tmp_path / "feed.json"))
    )
    assert_rows(outlines, [(0, 9, "Last", ring), (1, None, "First", None)])


def test_failed_overwrite_leaves_partitioned_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, "numbers", "id long", "part int")
    table.overwrite(spark.range(4).selectExpr("1 AS part", "id"))
    with pytest.raises(Exception, match="task lost"):
        failing_expr = "if(id = 3, raise_error('task lost'), 9) AS id"
        table.overwrite(spark.range(4).selectExpr("1 AS part", failing_expr))
    assert_rows(table.rows(), zip(range(4)))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "id long, name string, part int"
    table = ParquetTable(spark, tmp_path, "names", "id long, name string", "part int")
    table.upsert(
        create_local_df(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 2)], schema), ["id"]
    )
    files_before = list_data_files(tmp_path / "names/part=1")
    table.upsert(create_local_df(spark, [(3, "C", 2), (4, "d", 3)], schema), ["id"])
    assert_rows(table.rows(), [(1, "a"), (2, "b"), (3, "C"), (4, "d")])
    assert list_data_files(tmp_path / "names/part=1") == files_before


def test_overwrite_backs_up_data_from_previous_run(spark, tmp_path):
    previous_run, current_run = (
        ParquetTable(spark, tmp_path, "numbers", "id long") for _ in range(2)
    )
    previous_run.overwrite(spark.range(1))
    current_run.overwrite(spark.range(2))
    current_run.overwrite(spark.range(3))
    (backup_path,) = (tmp_path / "_replaced").glob("*/numbers")
    assert (
        spark.read.parquet(str(backup_path)).count(),
        current_run.read().count(),
    ) == (1, 3)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "numbers"]


def test_failed_directory_swap_rolls_back(spark, tmp_path, monkeypatch):
    table = ParquetTable(spark, tmp_path, "numbers", "id long")
    table.overwrite(spark.range(1))
    original_move = Folder.move
    call_counter = count(1)

    def fail_on_second_move(folder, name, new_name):
        if next(call_counter) == 2:
            raise OSError("storage is unreachable")
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", fail_on_second_move)
    with pytest.raises(OSError, match="unreachable"):
        table.overwrite(spark.range(5))
    assert_rows(table.rows(), [(0,)])


def test_partially_written_snapshot_is_ignored(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path), {"left": "id long", "right": "id long"})
    snapshots.write(left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('task lost'), id) AS id"
    )
    with pytest.raises(Exception, match="task lost"):
        snapshots.write(left=spark.range(2), right=failing_df)
    assert snapshots.read()["left"].count() == 1
    snapshots.write(left=spark.range(3), right=spark.range(3))
    assert snapshots.read()["left"].count() == 3


def test_scratch_dirs_are_unique_and_under_checkpoint_root(spark):
    with Scratch(spark, "test") as first:
        second = Scratch(spark, "test")
        assert first.path != second.path
        assert first.path.startswith(get_checkpoint_root(spark))
    assert (first.exists(), second.exists()) == (False, True)


def test_repartition_for_write_shuffles_only_unclustered_rows(spark):
    num_partitions = max(spark.sparkContext.defaultParallelism, 4)
    clustered_df = spark.range(0, 10_000, 1, num_partitions).selectExpr(
        "id div 100 AS part"
    )
    unclustered_df = spark.range(0, 10_000, 1, num_partitions).selectExpr(
        "id % 100 AS part"
    )
    assert repartition_for_write(clustered_df, "part") is clustered_df
    assert repartition_for_write(unclustered_df, "part") is not unclustered_df


def test_append_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    stale_task_dir = tmp_path / "numbers/_temporary/0/task_202401010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [99]}), stale_task_dir / "part-00000.parquet")
    table = ParquetTable(spark, tmp_path, "numbers", "id long")
    table.append(spark.range(2))
    assert_rows(table.rows(), [(0,), (1,)])


def test_zone_csv_round_trips_special_characters(spark, tmp_path):
    # Build synthetic names from characters that commonly break CSV parsers.
    special_chars = ['"', "\\", ",", "\r", "\n", " ", "\t", "#", "\ufeff", "\x00", "é"]
    names = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    zones = make_zones_df(
        spark, [(zone_id, name, name) for zone_id, name in enumerate(names)]
    )
    write_zone_csv(zones, str(tmp_path / "zones.csv"))
    assert_rows(scan_zone_lookup(spark, str(tmp_path / "zones.csv")), zones)


def test_skewed_partition_value_is_split_across_write_tasks(spark):
    skewed_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS part"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = repartition_for_write(skewed_df.repartition(8, "id"), "part")
        sizes = [
            row["count"]
            for row in result.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 300_000
    assert max(sizes) < 100_000
