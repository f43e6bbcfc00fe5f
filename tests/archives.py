"""Builders for small test archives. All data, including the malformed records, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.sources import archive
from blotter.street import STREET_FIELDS

HEADER = (
    "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,"
    "Crime type,Last outcome category,Context"
)

_SCHEMAS = {
    archive.FEED: archive.FEED_SCHEMA,
    archive.LINES: archive.LINES_SCHEMA,
    archive.DELIVERIES: archive.DELIVERIES_SCHEMA,
    archive.INITIAL: archive.DELIVERY_SCHEMA,
    archive.UPDATE: archive.DELIVERY_SCHEMA,
    archive.REISSUE: archive.DELIVERY_SCHEMA,
}

_FORCES = ["North Force", "South Force", "south force", "", None]
_TEXT_VALUES = {
    "reported_by": _FORCES,
    "falls_within": _FORCES,
    "location": [
        *(
            "On or near Mill Lane",
            "On or near Hall, East",
            "On or near 🚓 Yard",
            "On or near ｚ",
        ),
        *('On or near "The" Inn\\', "On or near", "No Location", "Park", " ", "", None),
    ],
    "lsoa_code": ["E1", "E2", "E3", "", None],
    "lsoa_name": [
        *(
            "Luton 001A",
            "Luton 002B",
            "Bedford 003C",
            "Central Bedfordshire 004D",
            "LUTON 001A",
        ),
        *("Luton 001A ", "Dôl 🌳 001A", "12:3, Ely 001a", "Ely", " 001A", "", None),
    ],
    "crime_type": ["Theft", "Theft", "theft", "Fraud, other", "#1", "", None],
    "last_outcome_category": [
        *("Enquiries ongoing", "Enquiries ongoing", "Closed", "Closed", "Convicted"),
        *("null", "NULL", "null ", " ", "", None),
    ],
    "context": [None, None, None, "", "a, b", "x" * 30_000],
}
_COORDINATE_STRINGS = [
    "-0.41",
    "51.88",
    "0",
    "+3.",
    ".5",
    "431250",
    "n/a",
    "NaN",
    "1d",
    " 1",
    "",
    None,
]
_UNTYPED_VALUES = _TEXT_VALUES | {
    "month": [
        *(
            "2022-11",
            "2022-12",
            "2023-01",
            "2023-02-28",
            "2023-02-30",
            "2023-13",
            "2023",
        ),
        *("2023-5", "2023-05-01 x", " 2023-05", "04/2023", "", None),
    ],
    "longitude": _COORDINATE_STRINGS,
    "latitude": _COORDINATE_STRINGS,
}
_EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, 51.5),
    (0.0, 51.5),
    (math.nan, 51.0),
    (None, 51.0),
    (180, -90),
]


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables as an archive. Omitted tables are empty and omitted fields null."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_archive(folder: Path, conflicting_update: bool = False) -> str:
    """Write an archive with many nulls, ties, duplicates and near-duplicates, plus one hot key."""
    rng = random.Random(7)
    initial = [
        _make_text_row(rng, _random_crime_id(rng), f"first {n % 4}+%é.csv")
        for n in range(400)
    ]
    initial[0] |= {
        "location": "On or near two\nlines",
        "last_outcome_category": "Closed",
    }
    revisions = [
        _make_text_row(rng, id_, "june.csv")
        for id_ in ("hot", *map(str, range(0, 60, 2)))
    ]
    duplicates = {
        row["crime_id"]: row
        for row in initial
        if row["crime_id"] in ("1", "3", "5", "7")
    }
    new_ids = ["new", "new ", "", None]
    new_rows = [_make_text_row(rng, rng.choice(new_ids), "new.csv") for _ in range(40)]
    update = [
        *revisions,
        *(row | {"file_name": "june.csv"} for row in duplicates.values()),
        *new_rows,
    ]
    reissued = [row for row in initial if row["file_name"].startswith("first 1")]
    id_only_row = {"crime_id": "2", "file_name": "first 2+%é.csv"}
    return write_archive(
        folder,
        street_feed=_make_feed_rows(rng),
        street_initial=initial + initial[:30],
        street_update=update * 2 if conflicting_update else update,
        street_reissue=[*reissued[10:], *reissued[-20:], *new_rows, id_only_row],
        landing_lines=_make_landing_lines(rng),
        street_deliveries=_make_later_deliveries(rng),
    )


def _random_crime_id(rng: random.Random) -> str | None:
    numeric_ids = [str(rng.randrange(150)) for _ in range(3)]
    return rng.choice(["hot", "hot", *numeric_ids, None, "", "HOT"])


def _make_text_row(rng: random.Random, crime_id: str | None, file_name: str) -> dict:
    values = {name: rng.choice(choices) for name, choices in _UNTYPED_VALUES.items()}
    return values | {"crime_id": crime_id, "file_name": file_name}


def _make_feed_rows(rng: random.Random) -> list[dict]:
    # The first arrival time falls in the daylight saving gap in America/Los_Angeles.
    arrival_times = [
        datetime(2022, 3, 13, 2, 30) + timedelta(days=23 * n, hours=n)
        for n in range(30)
    ]
    rows = []
    for _ in range(900):
        point = (rng.gauss(0, 0.02), rng.gauss(52, 0.02))
        longitude, latitude = rng.choice(
            [point, point, point, rng.choice(_EDGE_CASE_POINTS)]
        )
        month = date(
            rng.choice([2022, 2023]), rng.randint(1, 12), rng.choice([1, 1, 28])
        )
        values = {name: rng.choice(choices) for name, choices in _TEXT_VALUES.items()}
        coordinates = {"longitude": longitude, "latitude": latitude}
        rows.append(
            values | coordinates | {"crime_id": _random_crime_id(rng), "month": month}
        )
    for row in rows[::17]:
        row["month"] = None
    spike_row = {
        "lsoa_name": "Luton 001A",
        "crime_type": "Theft",
        "last_outcome_category": "Closed",
    }
    rows += [
        spike_row | {"month": date(2023, 3, 1), "reported_by": "Rare Force"}
    ] * 12 + rows[:150]
    rng.shuffle(rows)
    return [
        row
        | {
            "record_id": n,
            "file_name": f"{n % 7}.csv",
            "landed_at": rng.choice(arrival_times),
        }
        for n, row in enumerate(rows)
    ]


def _make_later_deliveries(rng: random.Random) -> list[dict]:
    paths = ["north/may.csv", "south/may.csv", "may.csv", "a=b/c [1]/d+%20é.csv"]
    initial = [
        _make_text_row(rng, _random_crime_id(rng), "") | {"file_path": path}
        for path in paths * 30
    ]
    initial[2] |= {
        "location": "On or near two\nlines ",
        "last_outcome_category": "Closed",
    }
    rows_by_date = {
        date(2023, 7, 1): initial,
        date(2023, 7, 2): [*initial[::4], {"file_path": "south/may.csv"}],
        date(2023, 8, 1): [
            row | {"file_path": "late/may.csv"} for row in initial[:9] * 2
        ],
    }
    dated_rows = (
        row | {"delivered_on": day}
        for day, rows in rows_by_date.items()
        for row in rows
    )
    return [row | {"record_id": -index} for index, row in enumerate(dated_rows)]


def _make_landing_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        row = _make_text_row(rng, _random_crime_id(rng), "")
        fields = [row[name] or "" for name in STREET_FIELDS]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
            for text in fields
        )

    malformed = [
        "",
        "   ",
        "," * 11,
        HEADER,
        "a,2023-05",
        "END",
        make_line() + ",",
        '"",' * 11 + '""',
    ]
    body = [make_line() for _ in range(60)] + malformed
    columns = HEADER.split(",")
    files = {
        "plain.csv": [HEADER, *body],
        "copy a+b%20é.csv": ["", " ", "anything", *reversed(body)],
        "copy [2].csv": [HEADER, *body],
        "one line more.csv": [HEADER, *body, body[0]],
        "another line more.csv": [HEADER, *body, body[1]],
        "marked.csv": ["﻿" + HEADER, make_line()],
        "no header.csv": [make_line(), make_line(), HEADER],
        "header only.csv": [HEADER],
        "header only too.csv": [HEADER.upper().replace(" ", "_")],
        "blank.csv": ["", "  "],
        "reversed.csv": [
            ",".join(f'"{name}"' for name in reversed(columns)),
            make_line(),
            make_line(),
        ],
        "wider.csv": [
            f',"Ward, name",{HEADER},Month',
            f",w,{make_line()},2020-01",
            make_line(),
        ],
        "narrower.csv": [",".join(columns[:-1]), make_line()],
        "tabs.csv": [HEADER, make_line(), "\t", " \t\x01", make_line() + "," * 21_000],
        "tab first.csv": [" ", "\t", HEADER, make_line()],
        "spaced quote.csv": [HEADER.replace("Location", ' "Loca,tion"')],
    }
    rows = []
    for index, (name, lines) in enumerate(files.items()):
        landed_at = datetime(2023, 4 + index % 3, 30, 23)
        modified_at = datetime(2022, 3, 13, 2, 30, 0, 999_999) + timedelta(
            days=40 * (index % 5)
        )
        rows += [
            {
                "file_name": name,
                "line_no": line_no,
                "line": text,
                "landed_at": landed_at + timedelta(hours=line_no - 1),
                "modified_at": modified_at + timedelta(seconds=line_no),
            }
            for line_no, text in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows
