"""Tests for populating the gazetteer, using synthetic responses and no network calls."""

from http.client import IncompleteRead
from urllib.error import HTTPError

import pytest

from tests.builders import make_geocoder_response, box, shape
from tests.compare import assert_rows
from tripmart import schemas
from tripmart.estimator import estimates, geocoding
from tripmart.estimator.addresses import get_latest_geocodes
from tripmart.estimator.geocoding import (
    GeocodingRun,
    make_retrying_geocoder,
    geocode_new_addresses,
)
from tripmart.session import create_local_df


@pytest.fixture
def gazetteer(spark, tmp_path):
    table = geocoding.gazetteer_table(spark, tmp_path / "gazetteer")
    table.append(
        create_local_df(
            spark, [(5, "Known St", make_geocoder_response((1, 1)), None)], table.schema
        )
    )
    return table


def make_requests_df(spark, *address_pairs):
    rows = [
        (request_id, *pair, None, None) for request_id, pair in enumerate(address_pairs)
    ]
    return create_local_df(spark, rows, schemas.TRIP_REQUESTS)


def make_mock_geocoder(calls_dir, outcomes):
    """Build a geocoder that replays `outcomes` and records each call as a file in `calls_dir`."""
    calls_dir.mkdir()
    response = make_geocoder_response((2, 2))

    def fetch(key):
        call_index = len(list(calls_dir.iterdir()))
        (calls_dir / f"{call_index}-{key}").touch()
        if outcomes[call_index] == "cut off":
            raise IncompleteRead(b"{")
        if outcomes[call_index] != 200:
            raise HTTPError("", outcomes[call_index], "", None, None)
        return response

    return make_retrying_geocoder(fetch, connections=1, backoff_seconds=0)


def test_geocodes_only_uncached_addresses_and_retries_failures_on_rerun(
    spark, gazetteer, tmp_path
):
    address_pairs = [
        ("Known St", "New St"),
        ("New St,", "Rue Émile #2"),
        ("Busy St", None),
    ]
    requests = make_requests_df(spark, *address_pairs)

    def run() -> GeocodingRun:
        fetch = geocoding.make_http_fetcher(f"{tmp_path.as_uri()}/{{address}}.json")
        geocoder = make_retrying_geocoder(fetch, connections=2, backoff_seconds=0)
        return geocode_new_addresses(requests, gazetteer, geocoder, chunk_size=2)

    for key, coords in {
        "Known+St": (9, 9),
        "New+St": (2, 2),
        "Rue+Émile+#2": (3, 3),
    }.items():
        (tmp_path / f"{key}.json").write_text(make_geocoder_response(coords))
    assert (first_run := run()) == GeocodingRun(answered=2, failed=1)
    assert_rows(first_run.unanswered(), [("Busy+St", "unavailable")])
    (tmp_path / "Busy+St.json").write_text(make_geocoder_response((4, 4)))
    assert run() == GeocodingRun(answered=1, failed=0)
    assert run() == GeocodingRun(answered=0, failed=0)

    stored = gazetteer.read().orderBy("answer_id").collect()
    assert len({row.answer_id for row in stored}) == len(stored) == 4
    assert (stored[0].address, stored[-1].address) == ("Known St", "Busy+St")
    assert_rows(
        get_latest_geocodes(gazetteer.read()).select("address_key", "longitude"),
        [("Known+St", 1.0), ("New+St", 2.0), ("Rue+Émile+#2", 3.0), ("Busy+St", 4.0)],
    )


@pytest.mark.parametrize(
    ("script", "answered"), [(["cut off", 429, 503, 200], 1), ([404], 0)]
)
def test_retries_only_transient_failures(spark, gazetteer, tmp_path, script, answered):
    geocoder = make_mock_geocoder(tmp_path / "calls", script)
    run = geocode_new_addresses(
        make_requests_df(spark, ("New St", "New St")), gazetteer, geocoder
    )
    assert run.answered == answered
    assert len(list((tmp_path / "calls").iterdir())) == len(script)


def test_auth_failure_aborts_run_and_keeps_fetched_responses(
    spark, gazetteer, tmp_path
):
    requests = make_requests_df(spark, ("A", "B"), ("C", "D"))
    with pytest.raises(PermissionError):
        geocode_new_addresses(
            requests, gazetteer, make_mock_geocoder(tmp_path / "calls", [200, 401])
        )
    assert len(list((tmp_path / "calls").iterdir())) == gazetteer.read().count() == 2


def test_estimates_report_same_geocode_sources_on_rerun(spark, gazetteer):
    log = [
        ("Slow+St", 429, "x"),
        ("Slow+St", None, None),
        ("Slow+St", 200, make_geocoder_response((2, 2))),
    ]
    log += [
        ("Slow+St", 200, make_geocoder_response((9, 9))),
        ("Gone", 404, "x"),
        ("Gone", 200, make_geocoder_response((2, 2))),
    ]
    log += [("Blank", 200, None), ("Known+St", 200, make_geocoder_response((9, 9)))]
    responses = create_local_df(
        spark, [(n, *x) for n, x in enumerate(log)], schemas.GEOCODER_REPLIES
    )
    shapes = create_local_df(
        spark, [shape(0, "1", "Alder", [box(0, 0, 3, 3)])], schemas.ZONE_SHAPES
    )
    averages_schema = (
        "zone_a long, zone_b long, trips long, avg_duration double, avg_price double"
    )
    averages = create_local_df(spark, [(1, 1, 3, 5.0, 9.0)], averages_schema)
    expected = {
        "Known St": ("stored", 9.0, "ok"),
        "Slow, St": ("fetched", 9.0, "ok"),
        "Blank": ("fetched", None, "no_geocode"),
        **dict.fromkeys(["Gone", "Unheard Of", None], ("none", None, "no_geocode")),
    }
    requests = make_requests_df(spark, *(("Known St", dropoff) for dropoff in expected))
    for expected_answered in (2, 0):
        geocoder = geocoding.make_replay_geocoder(responses)
        inputs = requests, gazetteer, geocoder, shapes, averages
        result, run = estimates.geocode_and_estimate(*inputs)
        assert run.answered == expected_answered
        assert_rows(
            result.select(
                "request_id", "pickup_source", "dropoff_source", "avg_price", "status"
            ),
            [
                (request_id, "stored", *row)
                for request_id, row in enumerate(expected.values())
            ],
        )
