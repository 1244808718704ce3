"""Tests for auditing and repairing an exported star schema with synthetic key violations."""

from datetime import date

import pytest

from tests.builders import write_dataset
from tests.compare import assert_rows
from tripmart.cli import main
from tripmart.functions.codes import CODES
from tripmart.sources.dataset import read_export
from tripmart.warehouse.repair import audit_keys, repair_keys

DAY = "2020-01-05-2020-01-05"
LEAP_DAY = "2020-02-29-NaT"
NO_DAY = "2021-02-29-NaT"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    facts = [
        (DAY, "1-2", 1),
        (LEAP_DAY, "1-2", 7),
        (NO_DAY, "1-2", 7),
        (None, "1-2 ", None),
    ]
    tables = {
        code.dimension.name: [{code.key: x} for x, _ in code.members] for code in CODES
    } | {
        "trip_fact": [
            {"datetime_id": d, "location_id": r, "vendor_id": v} for d, r, v in facts
        ],
        "datetime_dim": [{"datetime_id": DAY}],
        "location_dim": [{"location_id": x} for x in (None, "1-2", "1-2")],
        "vendor_dim": [{"vendor_id": 1}, {"vendor_id": 2}],
    }
    tables_with_row_ids = {
        f"stored_{name}": [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return write_dataset(tmp_path_factory.mktemp("export"), tables_with_row_ids)


def test_audit_reports_all_key_violations(spark, folder):
    assert_rows(
        audit_keys(read_export(spark, folder)),
        [
            ("location_dim", "location_id", None, "null_key", 1, 0),
            ("location_dim", "location_id", "1-2", "repeated_key", 2, 1),
            ("trip_fact", "datetime_id", LEAP_DAY, "orphan", 1, 1),
            ("trip_fact", "datetime_id", NO_DAY, "orphan", 1, 2),
            ("trip_fact", "location_id", "1-2 ", "orphan", 1, 3),
            ("trip_fact", "vendor_id", "7", "orphan", 2, 1),
        ],
    )


def test_repair_restores_referential_integrity_without_losing_rows(
    spark, folder, tmp_path
):
    target = str(tmp_path / "sound")
    changes_dir = str(tmp_path / "changes")
    main(
        [
            "repair-export",
            folder,
            target,
            "--prefix",
            "stored_",
            "--output",
            changes_dir,
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(changes_dir),
        [
            ("location_dim", 0, None, "quarantined"),
            ("location_dim", 2, "1-2", "quarantined"),
            ("vendor_dim", None, "99", "added"),
            ("datetime_dim", None, LEAP_DAY, "added"),
            ("trip_fact", 1, None, "recoded"),
            ("trip_fact", 2, None, "quarantined"),
            ("trip_fact", 3, None, "quarantined"),
        ],
    )
    repaired_tables = read_export(spark, target, prefix="")
    assert_rows(
        repaired_tables["trip_fact"].select("row_id", "vendor_id"), [(0, 1), (1, 99)]
    )
    added_row = (None, LEAP_DAY, date(2020, 2, 29), 2020, 2, None, None, None)
    assert_rows(repaired_tables["datetime_dim"].filter("row_id IS NULL"), [added_row])
    quarantined_df = spark.read.parquet(f"{target}/quarantine/trip_fact.parquet")
    expected_reasons = [(2, 7, "unknown_datetime_id"), (3, None, "unknown_location_id")]
    assert_rows(
        quarantined_df.select("row_id", "vendor_id", "reason"), expected_reasons
    )
    assert repair_keys(repaired_tables, str(tmp_path / "again")).isEmpty()
