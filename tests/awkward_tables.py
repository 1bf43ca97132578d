"""Generate input tables by sampling edge-case values. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import math
from random import Random

from blotter.schema import SOURCE_FIELDS
from tests.builders import BASE_TIMESTAMP, day, make_page

_BLANK_VALUES = [None, "", " ", "(null)", " u ", "UNKNOWN", "n/a", "nan", "NULL"]
_NUMERIC_STRINGS = [
    "75",
    "075",
    "75.0",
    "7.5e1",
    "75.5",
    "-2.5",
    ".5",
    "5.",
    "\u00a0114\t",
    "-0",
    "2147483647.5",
    "1e16",
]
_INVALID_NUMBERS = [
    "1e999",
    "1,006,000",
    "12D",
    "0x1p3",
    "NaN",
    "inf",
    "٧٥",
    "1 2",
    "+",
]
_FREE_TEXT_VALUES = [
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend",
    "#1 o'neil-smith",
    "a_ b__c",
    "ÉCOLE дом 東京x",
]
_SOURCE_VALUES = {
    "occur_date": [
        *[
            "2024-03-10T00:00:00.000",
            "2024-03-10t23:59:59.999",
            "3/10/2024",
            "2016-11-06",
            "02/29/2020",
        ]
        * 3,
        *[
            "0001-01-01",
            "12/31/9999",
            "0000-01-01",
            "02/30/2024",
            "2024-3-10",
            "2024-03-10\n",
            "20240310",
        ],
    ],
    "occur_time": [
        *["2:30:00", "04:30:59", "6:31:0", "23:59:59"] * 3,
        "24:00:00",
        "12:30",
        " 1:00:00",
        "1:00:60",
    ],
    "boro": [
        "BRONX",
        " the bronx\n",
        "BROOKLYN",
        "Brooklyn",
        "STATEN  ISLAND",
        "All",
        "harbor",
    ],
    "loc_of_occur_desc": ["INSIDE", "outside ", "OUTSIDE", "Indoors", "ROOF"],
    "precinct": [*["75"] * 20, *_NUMERIC_STRINGS, *_INVALID_NUMBERS],
    "loc_classfctn_desc": [f"CLASS/{letter}" for letter in "ABCDEFGHIJK"],
    "location_desc": [*_FREE_TEXT_VALUES, "long note, " * 2000],
}
_DATES = [
    *[day("2019-12-25") + datetime.timedelta(days) for days in range(0, 40, 2)],
    *map(day, ["2015-01-01", "2020-12-31", "2021-01-01", "1969-12-31", "1970-01-03"]),
    None,
]
_COORDS_FEET = [
    None,
    0,
    0,
    -1,
    -500,
    300,
    400,
    499,
    500,
    501,
    1000,
    2**31 - 1,
    -(2**31),
]
_COORDS_DEGREES = [None, math.nan, math.inf, 0.0, -0.0, 85.0, 180.0, -180.0, 407.0]
_LOCATION_VALUES = {
    "boro": [
        None,
        "",
        "Brooklyn",
        "Brooklyn",
        "Brooklyn ",
        "brooklyn",
        "All",
        "Null",
        "Ａ",
        "\U0001d400",
    ],
    "precinct": [None, -1, 9, 75, 114, 2**31 - 1, *range(20, 34)],
    "jurisdiction_code": [None, 0, 2],
    "loc_of_occur_desc": [
        None,
        "",
        "Inside",
        "Inside",
        "Outside",
        "Outside",
        "OUTSIDE",
        " inside",
        "Indoors",
    ],
    "loc_classfctn_desc": [None, "", "Nan", *"ABCDEFGHij"],
    "location_desc": [None, "", " ", *_FREE_TEXT_VALUES, "long note, " * 4000],
    "x_coord": _COORDS_FEET,
    "y_coord": _COORDS_FEET,
    "latitude": [*[40.6, 40.7, 40.8] * 4, *_COORDS_DEGREES],
    "longitude": [*[-73.8, -73.9, -74.0] * 4, *_COORDS_DEGREES],
}
_INCIDENT_VALUES = {
    "occur_date": _DATES,
    "occur_time": [None, "", "02:30", "23:59", "24:00", "2:30", "02:30\n"],
    "year": [None, 2019, 2020],
    "month": [None, 1, 12],
    "month_name": [None, "Jan", "jan", "Dec "],
    "day_of_week": [None, "Monday", "Sunday"],
    "hour": [None, -1, 0, 2, 9, 10, 23, 24, 100],
}
_INVALID_BODIES = [
    None,
    "",
    "null",
    "{}",
    '{"a":[]}',
    "[1]",
    "[null]",
    "[[]]",
    '[{"a":"b"},',
    '[{"a":"b"}]]',
    "[] []",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, skewed so one key, location and fetch each cover about a third of a table."""
    rng = Random(seed)
    feed_records = [
        _generate_record(rng)
        | {
            "feed_seq": seq,
            "published_at": BASE_TIMESTAMP + datetime.timedelta(hours=hours),
        }
        for seq, hours in enumerate(rng.choices(range(0, 9000, 230), k=300), -5)
    ]
    locations = [_sample_row(rng, _LOCATION_VALUES) for _ in range(150)]
    return {
        "raw_incidents": [
            _generate_record(rng) | {"seq": seq}
            for seq in rng.sample(range(-50, 5000), 500)
        ],
        "api_pages": _generate_responses(rng),
        "csv_snapshots": [
            {"file_id": -n, "file_name": "a.csv", "content": _generate_csv_text(rng)}
            for n in range(40)
        ],
        "incidents": _generate_incidents(rng),
        "locations": [
            rng.choice(locations) | {"location_id": location_id}
            for location_id in range(-5, 250)
        ],
        "incident_feed": feed_records + rng.choices(feed_records, k=40),
        "selections": _generate_selections(rng),
    }


def _sample_row(rng: Random, value_pools: dict[str, list]) -> dict:
    return {name: rng.choice(pool) for name, pool in value_pools.items()}


def _generate_record(rng: Random) -> dict:
    base_key = rng.randrange(150)
    keys = [
        "tmp-7",
        " TMP-7\u00a0",
        str(base_key),
        f"0{base_key}",
        f"\t{base_key} ",
        f"tmp-{base_key}",
    ]
    value_pools = {
        name: _SOURCE_VALUES.get(name, _NUMERIC_STRINGS + _INVALID_NUMBERS)
        for name in SOURCE_FIELDS
    } | {"incident_key": keys}
    return {
        name: rng.choice(_BLANK_VALUES if rng.random() < 0.1 else pool)
        for name, pool in value_pools.items()
    }


def _generate_incidents(rng: Random) -> list[dict]:
    keys = [
        *map(str, range(50, 400)),
        "Tmp-7",
        "tmp-8",
        "60 ",
        " 60",
        "",
        "Unknown",
        "Ａ",
        "\U0001d400",
    ]
    location_ids = [None, 999] * 10 + [3] * 130 + list(range(-5, 240))
    return [
        _sample_row(rng, _INCIDENT_VALUES | {"location_id": location_ids})
        | {"incident_key": key}
        for key in keys
    ]


def _generate_responses(rng: Random) -> list[dict]:
    extra_fields = [
        {},
        {},
        {"BORO": "x"},
        {"geo": {"boro": [1, None]}},
        {"a.`": None, "": 1},
        {"year": 1, "precinct": 75},
    ]

    def make_records(count: int) -> list[dict]:
        return [
            dict(rng.sample(list(_generate_record(rng).items()), 12))
            | rng.choice(extra_fields)
            for _ in range(count)
        ]

    pages = [
        make_page(page_no, make_records(2 if page_no < 80 else 0), fetch_id=0)
        for page_no in range(81)
    ]
    for fetch_id in range(1, 30):
        for page_no in rng.choices([-1, 0, 0, 0, 1, 1, 2, 3], k=5):
            body = (
                rng.choice(_INVALID_BODIES)
                if rng.random() < 0.2
                else make_records(rng.choice([0, 1, 2, 2, 3]))
            )
            pages.append(
                make_page(
                    page_no,
                    body,
                    fetch_id=fetch_id,
                    http_status=rng.choice([*[200] * 8, 500, None]),
                )
            )
    rng.shuffle(pages)
    return [
        response
        | {
            "response_id": i,
            "fetched_at": BASE_TIMESTAMP + datetime.timedelta(minutes=i),
        }
        for i, response in enumerate(pages)
    ]


def _generate_csv_text(rng: Random) -> str:
    columns = rng.sample(
        [*SOURCE_FIELDS, "note, extra"], rng.choice([0, 12, 14, 14, 14])
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(rng.choice([name.upper(), name.title()]) for name in columns)
    for _ in range(rng.choice([0, 1, 2, 12])):
        record = _generate_record(rng)
        writer.writerow(
            record.get(name) for name in columns[: rng.choice([5, 14, 14, 14])]
        )
        buffer.write(rng.choice(["", "", line_end, "  " + line_end]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_selections(rng: Random) -> list[dict]:
    value_pools = {
        "year_from": [None, None, 2015, 2020, 2021],
        "year_to": [None, None, 2019, 2020],
        "boro": ["All", "All", "Brooklyn", "", "Nowhere"],
        "location_label": ["All", "All", "Indoors", "Outdoors", "Inside", "OUTSIDE"],
    }
    return [
        _sample_row(rng, value_pools) | {"selection_id": selection_id}
        for selection_id in range(60)
    ]
