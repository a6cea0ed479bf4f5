"""Small synthetic tables that cover malformed data and edge cases in a few rows."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa

from tests.support import random_ratings, write_parquet

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
NAN, INFINITY = float("nan"), float("inf")
HIGHEST, LOWEST = 2**63 - 1, -(2**63)
CUTOFF_TIMESTAMP = 1_727_740_800


def at(hours):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


RATINGS = [
    *(
        (*row, CUTOFF_TIMESTAMP - 70 + index)
        for index, row in enumerate(random_ratings(1, 10, 16, 90))
    ),
    *((user, item, 4.0, 5) for user in range(50, 56) for item in (7, 0, 200, 201)),
    (HIGHEST, LOWEST, 3.25, None),
    (HIGHEST, LOWEST, 3.25, None),
    (LOWEST, HIGHEST, 0.0, -1),
    (LOWEST, 7, -1.0, CUTOFF_TIMESTAMP * 1000),
    (60, 900, 2.0, CUTOFF_TIMESTAMP),
    (None, 7, 3.0, 1),
    (1, None, 3.0, 1),
    (1, 7, None, 1),
    (1, 7, NAN, 1),
    (1, 901, -INFINITY, 1),
]

RATING_FILES = {
    "b.tsv": [
        "1\t10\t5",
        "01\t+20\t3.0\t101",
        "1\t10\t5",
        "2\t010\t-4\tsoon",
        '2\t30\t0\t-7\t"x\t\t',
    ],
    "B.tsv": [
        "3\t20\t1.50",
        "user\titem\trating",
        "",
        "3\t30",
        " 3\t30\t5",
        "3\t30\t3,5",
        "3\t30\tNaN",
        "3\t\t",
    ],
    "é.tsv": [
        f"{HIGHEST}\t{LOWEST}\t2.5\t{HIGHEST + 1}",
        f"{HIGHEST + 1}\t10\t1",
        "３\t10\t1",
        "100\t10\t4 ",
        "101\t10\t" + "9" * 400,
        "102\t10\t1e1",
        "103\t10\t.5",
        "104 10 1",
        "-0\t" + "0" * 30 + "10\t4",
    ],
}

UPLOADS = {
    "upload-9.txt": [
        "1 10 5 100",
        "1 10 5 100",
        "user item rating time",
        "2 10 4 ",
        "2  10 4",
        " 2 30 2",
        "",
    ],
    "upload-10.txt": [
        "3 20 1 2024-01-01 12:00",
        "3\t30\t5\t1",
        "3 30 5 1",
        "3 30 n/a 1  ",
        "+3 010 2.5  x",
        "    ",
    ],
    "\U0001f39e.txt": ["4 50 2.5 \t"],
    "Ａ.txt": ["1 20 3 7"],
}

TITLE_FILES = {
    "titles-1.tsv": [
        "item\ttitle",
        "7\tFirst\t1999",
        "007\tSecond",
        "200\tKept",
        "12.5\tHalf",
        "201",
        "",
        "0\tZero",
    ],
    "titles-2.tsv": [
        '7.0\t  "Thïrd" ',
        "-0\t",
        "202 No tab",
        f"{2**53 + 1}\tOdd",
        "200.5\tOther",
        "9" * 400 + "\tx",
    ],
}

STAGE_FILES = {
    "a/output1/r-0": [
        "1\t20:3,10:5.0,10:1",
        "1\t30:2",
        "1\t30:2",
        "2\t10:4,30:",
        "2",
        "",
        "3\t10:1\tx",
        "04\t+10:-2",
    ],
    "b/output1/r-0": ["5\t10:1:2", "6\t10:0,", "7\t", "8\t20:0"],
    "a/output2/r-0": ["10:10\t2", "10:20\t1\tretry", "10:20\t-3", "20:10\t0"],
    "a/output2/r-1": ["10:\t1", "1:2:3\t1", "10:30\t1.5", "30:1", "10\t5"],
    "a/output3/r-0": ["10\t1:5", "10\t1:5", "20\t2:1.5\tx", "99\t3:1"],
    "a/output3/r-1": ["10\t4", "10\t\t", "\t1:1", "10\t\tx", "10\t1:1:1"],
    "a/output3/backup/r-0": ["10\t9:5"],
    "a/Output3/r-0": ["10\t9:5"],
    "a/output2_old/r-0": ["10:10\t99"],
    "output1": ["9\t10:5 é"],
}

CELLS = [
    (key, family, qualifier, value)
    for key, family, values in [
        ("row1", "cf1", {"usrId": "1", "mvId": "10", "rate": "5", "time": "100"}),
        ("row2", "cf1", {"usrId": "01", "mvId": "20", "rate": "3", "time": "noon"}),
        ("row2", "cf2", {"rate": "3.5"}),
        ("row10", "cf1", {"usrId": "2", "mvId": "10", "rate": "4"}),
        ("row10", "cf2", {"usrId": ""}),
        ("row11", "cf1", {"usrid": "2", "mvId": "30", "rate": " 2"}),
        ("row12", "cf2", {"note": "\U0001f39e seen"}),
        ("row13", "cf1", {"usrId": "1", "mvId": "10", "rate": "5.0"}),
        ("row14", "cf1", {"usrId": "0", "mvId": "20", "rate": "0"}),
    ]
    for qualifier, value in values.items()
]

PUTS = [
    (1, "row1", "cf1", "rate", "2", at(5)),
    (1, "row1", "cf1", "rate", "2", at(5)),
    (2, "row1", "cf1", "rate", "1", at(4)),
    (3, "row2", "cf2", "rate", None, at(9)),
    (4, "row2", "cf2", "rate", "9", at(1)),
    (5, "row10", "cf1", "mvId", "z", at(3)),
    (6, "row10", "cf1", "mvId", "", at(3)),
    (7, "row12", "cf2", "note", None, at(3)),
    (8, "row20", "cf1", "usrId", "8", at(30)),
    (9, "row21", "cf1", "usrId", None, at(2)),
]

FEED = [
    *(
        (index, *row, at(index), at(index + 1))
        for index, row in enumerate(random_ratings(2, 12, 18, 40))
    ),
    (50, 100, 7, 4.0, at(23.99), at(47.99)),
    (50, 100, 7, 4.0, at(23.99), at(47.99)),
    (51, 100, 7, 1.0, at(23.99) + timedelta(microseconds=5), at(48)),
    (52, 70, 902, 3.25, None, at(3)),
    (53, HIGHEST, LOWEST, 1.0, None, at(200)),
    (
        54,
        LOWEST,
        HIGHEST,
        2.0,
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
        at(3),
    ),
    (55, None, 7, 3.0, at(1), at(1)),
    (56, 1, 7, NAN, at(1), at(300)),
    (57, 1, None, None, None, at(1)),
]

REQUESTS = [
    (index, user, item, at(index))
    for index, (user, item) in enumerate(
        [
            (0, 7),
            (0, 7),
            (0, None),
            (None, 7),
            (None, None),
            (100, 200),
            (999, 7),
            (101, 999),
            (60, 900),
            (HIGHEST, 0),
        ]
    )
]

REMOVALS = [
    (index, user, reason, at(index))
    for index, (user, reason) in enumerate(
        [(0, "abuse"), (0, None), (None, ""), (1, " x"), (2, ""), (HIGHEST, "")]
    )
]

INVALID_VECTORS = [
    [],
    [1.0] * 4,
    [1.0] * 6,
    [1, 1, NAN, 1, 1],
    [1, 1, 1, 1, INFINITY],
    [1, None, 1, 1, 1],
]


def _make_vector(seed):
    return [(seed * prime % 17 - 8) / 4 for prime in (3, 5, 7, 11, 13)]


USER_FACTORS = [
    *((user, _make_vector(user)) for user in (0, -3, 100, 101, 102, 50, HIGHEST)),
    (103, _make_vector(100)),
    (2**62, [0.0] * 5),
    *enumerate(INVALID_VECTORS, start=104),
]

ITEM_FACTORS = [
    *(
        (item, _make_vector(item + 1))
        for item in (7, 0, LOWEST, 2**53, 2**53 + 1, *range(200, 208))
    ),
    (208, _make_vector(201)),
    (209, [3 * value for value in _make_vector(201)]),
    (210, [0.0] * 5),
    *enumerate(INVALID_VECTORS, start=211),
]


def _to_line_rows(files):
    rows = [
        (name, 100 * line_index, line)
        for name, lines in files.items()
        for line_index, line in enumerate(lines)
    ]
    return rows[::-1]


def write_edge_case_tables(data_dir, include_rows=True):
    id_columns = {"user_id": LONG, "item_id": LONG}
    line_columns = {"byte_offset": LONG, "line_text": TEXT}
    cell_columns = dict.fromkeys(
        ("row_key", "col_family", "qualifier", "cell_value"), TEXT
    )
    tables = {
        "ratings": (RATINGS, {**id_columns, "rating": DOUBLE, "ts": LONG}),
        "rating_lines": (
            _to_line_rows(RATING_FILES),
            {"file_name": TEXT, **line_columns},
        ),
        "loader_lines": (_to_line_rows(UPLOADS), {"file_name": TEXT, **line_columns}),
        "title_lines": (
            _to_line_rows(TITLE_FILES),
            {"file_name": TEXT, **line_columns},
        ),
        "stage_lines": (
            _to_line_rows(STAGE_FILES),
            {"file_path": TEXT, **line_columns},
        ),
        "rating_cells": (CELLS, cell_columns),
        "cell_puts": (PUTS, {"put_id": LONG, **cell_columns, "written_at": TIME}),
        "rating_feed": (
            FEED,
            {
                "event_id": LONG,
                **id_columns,
                "rating": DOUBLE,
                "rated_at": TIME,
                "received_at": TIME,
            },
        ),
        "serve_requests": (
            REQUESTS,
            {"request_id": LONG, **id_columns, "requested_at": TIME},
        ),
        "user_factors": (USER_FACTORS, {"user_id": LONG, "features": pa.list_(DOUBLE)}),
        "item_factors": (ITEM_FACTORS, {"item_id": LONG, "features": pa.list_(DOUBLE)}),
        "account_removals": (
            REMOVALS,
            {"removal_id": LONG, "user_id": LONG, "reason": TEXT, "decided_at": TIME},
        ),
    }
    for name, (rows, columns) in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            rows if include_rows else [],
            pa.schema(columns),
        )
