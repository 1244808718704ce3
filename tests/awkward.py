"""A small synthetic dataset of edge cases and invalid records. Corrupt text is intentional."""

import random
from datetime import datetime, timedelta
from math import inf, nan

from tests.builders import make_geocoder_response, box, shape, trip
from tripmart.functions.codes import CODE_KEYS, CODES
from tripmart.schemas import AMOUNT_COLUMNS

HUGE_ID = 2**40

EDGE_CASE_ZONES = [
    (57, "North", "Alder"),
    (112, "North", 'Birch, "Old" \\ Town'),
    (3, "South", "Cedar"),
    (4, "South", "Cedar"),
    (5, "N/A", "cedar "),
    (6, None, ""),
    (-7, "Île", " two\r\nlines\nand\rmore "),
    (HUGE_ID, "South", "z" * 300),
    (9, "\U0001f695", "n/A"),
    (10, "North", "Never Visited"),
]

ZONE_UPDATES = [
    (1, 57, "North", "Alder Park"),
    (2, 57, "West", None),
    (3, 3, "South", "Cedar"),
    (4, 20, "East", "New"),
    (5, 20, "East", "y" * 256),
    (6, None, "East", "Nameless"),
    (7, 21, "b" * 256, "Refused"),
    (8, 6, "NULL", "NA"),
]

ISLAND = [box(3, 10, 4, 11)]
SHAPES = [
    shape(10, "57", "Alder", [box(0, 0, 4, 4), box(1, 1, 2, 2)]),
    shape(11, "0112", "Birch", [box(3, 0, 7, 4)[::-1]], [box(10, 10, 12, 12)]),
    shape(13, "3", "Cedar", [[[0, 5], [4, 5], [0, 9]]]),
    shape(14, "4", "Cedar", [box(5, 5, 7, 7), [[6, 6], [6.5, 6]]]),
    shape(15, "+5", "Bowtie", [[[8, 0], [12, 4], [12, 0], [8, 4], [8, 0]]]),
    shape(16, "6", None, [box(8, 5, 9, 6)]),
    shape(17, "9", "Enclave", [box(1.25, 1.25, 1.75, 1.75)]),
    shape(
        18,
        "9" * 30,
        "Gappy",
        [[[0, 10], [2, None], [2, 12]], box(0, 10, 2, 12)],
        ISLAND,
    ),
    shape(
        19,
        "10",
        "Thin",
        [[[5, 10], [6], [6, 11]]],
        [[[5, 10], [6, nan], [6, 11]]],
        [],
        None,
    ),
    (-1, "77", "Drawn Later", None, None),
    shape(20, "78", "Drawn Later", [box(5, 8, 7, 9)]),
    shape(21, "12\n", "N/A"),
]

RESPONSES = {
    "1 Elm St, North": make_geocoder_response((0.5, 0.5), (6, 6)),
    "2 Oak St, North": make_geocoder_response((4, 2)),
    "3 Ash St": make_geocoder_response((6, 6)),
    "4 Ash St": make_geocoder_response((11.5, 2)),
    "5 Ash St": make_geocoder_response((8.5, 5.5)),
    "6 Ash St": make_geocoder_response((6, 8.5)),
    "On The Edge": make_geocoder_response((0, 2)),
    "Émile \U0001f695 Way": make_geocoder_response((1, 6)),
    "": make_geocoder_response((1, 1)),
    "Long " + "ab" * 400: make_geocoder_response((3, 3)),
    "Nowhere": make_geocoder_response(),
    "No Response": None,
    "Blank": "",
    "Markup": "<html>busy</html>",
    "Cut Off": make_geocoder_response((1, 1), (2, 2))[:-9],
    "Unclosed": make_geocoder_response((1, 1))[:-1],
    "Trailing": make_geocoder_response((1, 1)) + " and more",
    "Extra Brace": make_geocoder_response((1, 1)) + "}",
    "Twice": make_geocoder_response((1, 1)) + "," + make_geocoder_response((1, 1)),
    "Listed": "[" + make_geocoder_response((1, 1)) + "]",
    "Single Quotes": make_geocoder_response((1, 1)).replace('"', "'"),
    "As Text": make_geocoder_response(("1.5", "1.5")),
    "Text NaN": make_geocoder_response(("NaN", 1)),
    "Half": make_geocoder_response((1, None), (1, 1)),
    "Later Fault": make_geocoder_response((0.5, 3), ("east", {"degrees": 1})),
    "Later Junk": '{"addresses":[{"latitude":1e0,"longitude":3},7,"x",[1],null],"meta":{}}',
    "Not A List": '{"addresses":{"latitude":1,"longitude":1}}',
    "Closes Early": make_geocoder_response((1, 1)) + '],"x":[1',
    "Opens Again": '{}],"items":[{},' + make_geocoder_response((1, 1)),
    "Forged End": make_geocoder_response((1, 1)) + '],"complete":true,"seal":"0"} junk',
    "Quoted Candidate": r'{"addresses":["{\"latitude\":1,\"longitude\":2}"]}',
    "Null First": '{"addresses":[null,{"latitude":1,"longitude":1}]}',
}

UNKNOWN_ADDRESSES = [
    None,
    " ",
    "7 Ash St",
    "3 ash st",
    "3 Ahs St",
    "1 Elm  St, North",
    "2 Oak St, Nort",
    "ÉMILE \U0001f696 Way",
    "Long " + "ab" * 300 + "b" + "ab" * 99,
    "line\nbreak",
]

INVALID_TIMES = [
    None,
    "",
    "8:00:00",
    "24:00:00",
    "08:60:00",
    "08:00:00\n",
    "08:00:00.",
    "٠٨:00:00",
]
INVALID_TIMES += [
    "02:30:00",
    "08:15:59.999999",
    "08:45:00.5",
    "23:59:59",
    "08:00:00.1234567",
]

MONTHS = [
    "2014-12",
    "2019-06",
    "2019-07",
    "2020-07",
    "2023-03",
    "2023-12",
    "2024-01",
    "2024-02",
]

EDGE_CASE_VALUES = {
    **dict.fromkeys(
        AMOUNT_COLUMNS, [None, nan, inf, -inf, -0.004, -2.5, 0.0, 3.14159, 1e16, 1e300]
    ),
    **dict.fromkeys(
        ["vendorid", "ratecodeid", "payment_type", "trip_type"],
        [None, nan, inf, 0.0, 1.5, 2.0, 5.0, 6.0, 7.0, 99.0, 1e20],
    ),
    "passenger_count": [None, nan, inf, 0.5, -2.5, 2.4999, 2147483647.4, 2147483647.5],
    "trip_distance": [None, nan, inf, -1.0],
    "store_and_fwd_flag": [None, "", "Y", "\U0001f695" * 255, "x" * 256],
    "pulocationid": [None, 20, 21, 999],
    "dolocationid": [None, 20, 21, 999],
    "lpep_pickup_datetime": [None, datetime(2045, 1, 1)],
    "lpep_dropoff_datetime": [None, datetime(2005, 1, 1), datetime(2045, 1, 1)],
}


def _random_trips(rng: random.Random, month: str, count: int) -> list[dict]:
    zone_ids = [57, 57, 57, 112, 112, 112, 3, 4, 5, 6, -7, HUGE_ID, 9]
    trips = []
    for _ in range(count):
        pickup = datetime.fromisoformat(f"{month}-01") + timedelta(
            days=rng.randrange(28),
            hours=rng.choice([0, 2, 8, 8, 8, 23]),
            minutes=rng.randrange(0, 60, 10),
            microseconds=rng.choice([0, 0, 1, 500_000]),
        )
        row = trip(
            pickup,
            rng.choice([-2, 0, 10, 10, 10, 20, 20.5, 30, 61, 3000]),
            (rng.choice(zone_ids), rng.choice(zone_ids)),
            total_amount=rng.choice([5.5, 10.0, 10.0, 12.8, 30.0, 30.01, 99.99]),
            tip_amount=rng.choice([0.0, 1.0, 2.35]),
        )
        for column in rng.sample(sorted(EDGE_CASE_VALUES), rng.choice([0, 0, 1, 2])):
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
        trips.append(row)
    return trips


def _raw_trips(rng: random.Random) -> list[dict]:
    trips = [row for month in MONTHS for row in _random_trips(rng, month, 70)]
    months = sorted({row["source_month"] for row in trips})
    out_of_month_trips = [
        row | {"source_month": rng.choice(months)}
        for row in _random_trips(rng, "2019-06", 8) + _random_trips(rng, "2018-01", 2)
    ]
    return [
        *trips,
        *out_of_month_trips,
        *out_of_month_trips[:3],
        *rng.sample(trips, 25),
        *[row | {"source_month": rng.choice(months)} for row in rng.sample(trips, 25)],
        *[
            row | {"total_amount": -(row["total_amount"] or 0)}
            for row in rng.sample(trips, 25)
        ],
        *[trip("2023-03-12 01:50:00", 80, (57, 112))] * 40,
        trip("2023-03-12 02:30:00", 10, (112, 57)),
        trip("2023-12-31 23:50:00", 10, (57, 57)),
        trip("2024-01-01 00:00:00", 10, (57, 57)),
        trip("2021-05-05 10:00:00", 10, (57, 3), total_amount=None),
        trip("2021-06-05 10:00:00", 10, (57, 20)),
        trip("2024-03-03 10:00:00", 10, (57, 3), fare_amount=-1.0),
        trip("2024-04-03 10:00:00", 10, (57, 3)),
    ]


def _geocoder_replies() -> list[tuple]:
    success = (200, make_geocoder_response((1, 1)))
    alt_success = (200, make_geocoder_response((6, 6)))
    scenarios = [
        [(429, "slow"), (None, None), success, alt_success],
        [(404, "no"), success],
        [(200, None)],
    ]
    scenarios += [[(503, "down")], []]
    keys = [
        x.replace(" ", "+").replace(",", "")
        for x in [*UNKNOWN_ADDRESSES, "Nowhere"]
        if x
    ]
    replies = [
        (key, *x)
        for i, key in enumerate(keys[::-1])
        for x in scenarios[i % len(scenarios)]
    ]
    return [(i, *reply) for i, reply in enumerate(replies)]


def _corrupted_export(rng: random.Random) -> dict:
    date_ids = ["2020-01-05-2020-01-05", "2021-02-01-NaT", "", None]
    orphan_ids = [
        "2020-02-29-2020-03-01",
        "2022-01-01-NaT",
        "2021-02-29-NaT",
        "2020-1-5-2020-1-5",
    ]
    orphan_ids += [
        "2020-01-05-2020-13-01",
        "2022-01-01-nat",
        "2022-01-01-NaT\n",
        " " + date_ids[0],
    ]
    choices = {
        "datetime_id": date_ids * 3 + orphan_ids,
        "location_id": ["1-2", "1-2", "2-1", "3-3", "1-2 ", None],
        "total_amount": [10.0, 0.125, None, nan, 1e30],
        "tip_amount": [1.0, 2.5, None, nan],
        **{key: [1, 1, 2, 7, 8, 99, None] for key in CODE_KEYS},
    }

    def make_records(columns: str, *rows: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    dates = [
        (date_ids[0], 2020, 1),
        (date_ids[0], 2020, 2),
        (date_ids[1], None, 2),
        ("", 9, 1),
        (None, 1, 1),
    ]
    routes = [("1-2", "A", "North")] * 2 + [("2-1", "A", None), ("3-3", None, "South")]
    rows_by_table = {
        "trip_fact": [
            {name: rng.choice(x) for name, x in choices.items()} for _ in range(300)
        ],
        "datetime_dim": make_records("datetime_id pickup_year pickup_month", *dates),
        "location_dim": make_records("location_id pickup_zone pickup_borough", *routes),
        **{
            x.dimension.name: make_records(x.key, *zip([7, 1, None, 1, None]))
            for x in CODES
        },
    }
    return {
        f"stored_{name}": [row | {"row_id": -i} for i, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }


def tables() -> dict[str, list]:
    rng = random.Random(7)
    raw_trips = _raw_trips(rng)
    june_trips = [row for row in raw_trips if str(row["source_month"]) == "2019-06-01"]
    reissued_trips = [
        *june_trips[10:],
        *june_trips[-5:],
        *_random_trips(rng, "2019-06", 5),
        *_random_trips(rng, "2022-02", 20),
        trip("2019-06-02 10:00:00", 10, (57, 3), file="2020-07"),
    ]
    superseded = [
        ("1+Elm St North", make_geocoder_response((6, 6))),
        ("Nowhere", make_geocoder_response((1, 1))),
        (None, make_geocoder_response()),
    ]
    responses = [*superseded, (None, None), *RESPONSES.items()]
    addresses = [*RESPONSES, *UNKNOWN_ADDRESSES]
    address_pairs = [(address, "1 Elm St, North") for address in addresses]
    address_pairs += [
        (rng.choice(addresses[:9]), rng.choice(addresses[:9])) for _ in range(80)
    ]
    address_pairs += [("7 Ash St", "7 Ash St,"), (None, None)]
    dates = [None, datetime(2024, 3, 10).date(), datetime(2024, 8, 1).date()]
    points = [(x / 4, y / 4) for x in range(-1, 50) for y in range(-1, 50, 2)]
    points += [(x / 2, y / 2) for x in range(25) for y in range(25)]
    points += [(-0.005, 2), (-0.005, -0.005), (-0.008, -0.008), (7.009, 6), (2, 7.001)]
    points += [(3.5, -1 / 256)]
    points += [
        (None, 1),
        (1, None),
        (nan, 1),
        (1, nan),
        (inf, 1),
        (1, -inf),
        (1e300, -1e300),
    ]
    return {
        "raw_trips": raw_trips,
        "reissued_trips": reissued_trips,
        "zone_lookup": EDGE_CASE_ZONES,
        "zone_updates": ZONE_UPDATES,
        "zone_shapes": SHAPES[::-1],
        "gazetteer": [(i, *row) for i, row in enumerate(responses)],
        "trip_requests": [
            (i, *pair, rng.choice(dates), rng.choice(INVALID_TIMES))
            for i, pair in enumerate(address_pairs)
        ],
        "map_points": [(i, *point) for i, point in enumerate(points)],
        "geocoder_replies": _geocoder_replies(),
        **_corrupted_export(rng),
    }
