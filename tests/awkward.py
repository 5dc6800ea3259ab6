"""Small input tables that cover edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta
from itertools import product

from celltide.schemas import FACT_MEASURES, RAW_MEASURES
from tests.builders import (
    DROP_DATE,
    HEADER,
    MODELS,
    START,
    landing_file_rows,
    fact_row,
    file_name,
    grid_rows,
    hour,
    csv_line,
    raw_row,
    hourly_series,
    square_geojson,
    staged_rows,
)

LARGE_CELL_ID = 10**17 + 1
BUSY_CELL_IDS = [
    1,
    2,
    3,
    99,
    100,
    101,
    102,
    103,
    200,
    201,
    202,
    LARGE_CELL_ID,
    LARGE_CELL_ID + 1,
]


def make_edge_case_tables():
    """Return rows for every input table. Timestamps span the start of DST in the test session's time zone."""
    rng = random.Random(7)
    return {
        "landing_lines": _make_landing_lines(),
        "raw_activity": _make_raw_activity(rng),
        "grid_reference": _make_grid_features(),
        "warehouse_activity": _make_facts(rng),
        "staged_hourly": _make_staged_rows(),
        "ingestion_log": _make_ingestion_log(),
        "activity_requests": _with_sequential_ids(
            "request_id", _make_activity_requests()
        ),
        "risk_requests": _with_sequential_ids("request_id", _build_risk_requests()),
        "report_windows": _with_sequential_ids("window_id", _make_time_filters()),
        "risk_models": MODELS,
    }


def _with_sequential_ids(id_column, rows):
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]


def _make_landing_lines():
    day_2, day_3, day_4 = (DROP_DATE + timedelta(days=days) for days in (1, 2, 3))
    number_format_lines = [
        csv_line(1, 50.5, "2.5e-3", "+7"),
        csv_line(2, 0, "-0.0", ".5"),
        csv_line(777, 1, "5."),
    ]
    valid_lines = [HEADER, csv_line(1, 50), csv_line(1, 50), *number_format_lines]
    cell_id_lines = [
        csv_line(cell, 1)
        for cell in ("", "x", "1.0", " 1", "+1", "-4", "007", "9" * 19, "\uff11")
    ]
    bad_numbers = [
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        " 1",
        "1e",
        "--1",
        ".",
        "1.2.3",
        "1_0",
        "1\u2028",
    ]
    bad_timestamps = ["", "2025-02-30 00:00:00", "2025-03-07 24:00:00"]
    bad_timestamps += ["2025-03-07T01:00:00", "2025-3-7 01:00:00", "2025-03-07"]
    deliveries = [
        (file_name("good"), valid_lines, DROP_DATE),
        (file_name("good"), [HEADER, csv_line(1, 50, "1000")], day_2),
        (file_name("good"), ["oops"], day_3),
        (
            file_name("blanks"),
            [
                "",
                "",
                HEADER,
                "",
                csv_line(1, 50),
                "",
                f"{hour(2)},3",
                f"{csv_line(3, 2)},x,y,z",
            ],
            day_2,
        ),
        (file_name("cells"), [HEADER, *cell_id_lines], DROP_DATE),
        (
            file_name("order"),
            ["internet,,CellID,internet,note," + HEADER, f"4,?,2,bad,é,{hour(0)}"],
            DROP_DATE,
        ),
        (
            file_name("numbers"),
            [
                HEADER,
                *[csv_line(1, 1, text) for text in bad_numbers],
                csv_line(1, 1, "-1"),
            ],
            DROP_DATE,
        ),
        (
            file_name("negative"),
            [HEADER, csv_line(1, 1, "x", "-2"), csv_line(1, 1, "x", "-2")],
            DROP_DATE,
        ),
        (file_name("negative"), [HEADER, csv_line(1, 1, "1", "-1e-3")], day_2),
        (file_name("negative"), [HEADER, csv_line(1, 1, "1", "2")], day_3),
        (
            file_name("times"),
            [HEADER, *[f"{text},1,801,,,,,-1" for text in bad_timestamps], " "],
            DROP_DATE,
        ),
        (
            file_name("future"),
            [HEADER, csv_line(1, 95), csv_line(1, 96), csv_line(555, 96)],
            DROP_DATE,
        ),
        (
            file_name("miscased"),
            [HEADER.lower().replace(",callin", ""), csv_line(1, 1)],
            DROP_DATE,
        ),
        (file_name("header only"), [HEADER], day_2),
        (file_name(""), [""], day_2),
        (file_name("good").upper(), valid_lines, DROP_DATE),
        ("notes.txt", ["nothing else came today"], day_4),
    ]
    return [
        row
        for name, lines, day in reversed(deliveries)
        for row in reversed(landing_file_rows(name, lines, day))
    ]


def _make_raw_activity(rng):
    def random_measures():
        return {
            name: rng.choice([None, math.nan, 0.0, round(rng.uniform(0, 400), 4)])
            for name in RAW_MEASURES
        }

    cells = [102] * 6 + [1, 2, 7, 777, LARGE_CELL_ID]
    offsets = [
        *range(44, 54),
        50.5,
        0,
        23,
        24,
        191,
        192,
        260,
        260 + 1.25 / 3600,
        260 + 1.75 / 3600,
    ]
    rows = [
        raw_row(
            *map(rng.choice, (cells, offsets, [801, 0, None])),
            f"{i % 4}.csv",
            **random_measures(),
        )
        for i in range(400)
    ]
    return [
        *rows,
        *rows[:5],
        *[{**row, "source_file": "again.csv"} for row in rows[3:9]],
        *[
            raw_row(3, offset, source_file="day.csv", internet=300.0)
            for offset in range(24)
        ],
        raw_row(4, 1, smsin=0.0, callin=math.nan),
        raw_row(4, 1, smsin=-0.0),
        raw_row(5, 1, smsin=0.1, smsout=0.2, internet=299.7),
        raw_row(None, None, source_file="1.csv", smsin=-1.0),
        raw_row(
            888, None, source_file="timeless.csv", **dict.fromkeys(RAW_MEASURES, 9000.0)
        ),
        raw_row(1, 2, -5, "2.csv", smsin=math.nan, callout=-0.5),
    ]


def _make_grid_features():
    def polygon(*rings):
        return json.dumps(
            {"coordinates": list(rings), "type": "Polygon"}, separators=(",", ":")
        )

    return grid_rows(
        [
            *[
                (cell, square_geojson(9 + i % 4 * 0.005, 45 + i // 4 * 0.005))
                for i, cell in enumerate(BUSY_CELL_IDS[2:])
            ],
            (1, square_geojson(179.997, 10)),
            (2, square_geojson(-179.999, 10)),
            (2, square_geojson(0, 0)),
            (4, None),
            (4, square_geojson(9, 45)),
            (None, square_geojson(9, 45)),
            (
                5,
                polygon(
                    [[9, 45], [9.002, 45], [9.002, 45.002]], [[1, 1], [2, 2], [1, 1]]
                ),
            ),
            (6, polygon([[9.001, 45.001]])),
            (7, polygon()),
            (8, polygon([])),
            (9, polygon([["9", "45"]])),
            (10, polygon([[9, 45], [9, None]])),
            (11, polygon([[9, 45], [9]])),
            (12, polygon([[9, 45], [9, "north"], [9, 46]])),
            (13, square_geojson(9, 45)[:-9]),
            (14, square_geojson(9, 45) + " junk"),
            (15, square_geojson(9, 45).replace("Polygon", "polygon")),
            (16, '{"type": "Point", "coordinates": [9, 45]}'),
            (17, '{"coordinates": [[[[9, 45]]]], "type": "MultiPolygon"}'),
            (18, '{"type": 5}'),
            (19, f"[{square_geojson(9, 45)}]"),
            (20, "{'type': 'Polygon'}"),
            (21, ""),
        ]
    )


def _make_facts(rng):
    boundaries = [0, 299.9999, 300, 500, 999.9999, 1000, 2000]
    shares = [0.2, 0.85, 0.9]
    rows = [
        fact_row(
            cell,
            offset,
            rng.choice([*boundaries, *[round(rng.uniform(0, 2600), 4)] * 9]),
            rng.choice(shares),
        )
        for cell, offset in product(BUSY_CELL_IDS, range(200))
        if rng.random() < 0.9 or offset == 199
    ]
    tied_totals = [round(rng.uniform(900, 3000), 4) for _ in range(200)]
    return [
        *rows,
        *hourly_series(4, [0] * 200),
        *hourly_series(5, [333.3333] * 200, share=0.0),
        *hourly_series(6, tied_totals),
        *hourly_series(7, tied_totals),
        *hourly_series(8, [700], first=199),
        *hourly_series(9, range(100, 1300, 100), first=188),
        *hourly_series(10, range(1, 14), first=187),
        *hourly_series(11, range(19), step=3),
        *hourly_series(12, range(20), step=10, first=9),
        *hourly_series(
            777, [0 if offset % 24 < 9 else 1500 + offset for offset in range(200)]
        ),
        *hourly_series(0, [1000] * 30),
        *hourly_series(-99, [1000] * 30),
    ]


def _make_staged_rows():
    grid_cell_ids = sorted({row["cell_id"] for row in _make_grid_features()} - {None})
    return staged_rows(
        [
            *[
                fact_row(cell, offset, 10)
                for cell, offset in product(grid_cell_ids, range(240, 264))
            ],
            fact_row(1, 50, 1),
            fact_row(1, 50, 1),
            fact_row(1, 50.5, 2),
            {**fact_row(1, 50, 3), "call_in": math.nan},
            {**fact_row(1, 50, 3), "call_in": None},
            fact_row(4, 3, 0),
            {**fact_row(4, 3, 0), "sms_in": -0.0},
            {**fact_row(2, 300, 5), "total_sms": -1.0},
            {**fact_row(2, 301, 5), "sms_in": -1.0, "internet_share": 1.5},
            {**fact_row(2, 302, 5), "internet_share": math.nan},
            {**fact_row(3, 302, 5), **dict.fromkeys(FACT_MEASURES)},
            *[
                fact_row(None, 300, 5),
                fact_row(2, None, 5),
                fact_row(777, None, 5),
                fact_row(777, 300, 5),
            ]
            * 2,
        ]
    )


def _make_ingestion_log():
    entries = [
        ("good", "VALID"),
        ("good", "VALID"),
        ("cells", "INVALID"),
        ("cells", "VALID"),
        ("times", "valid"),
    ]
    return [
        {
            "filename": file_name(tag),
            "status": status,
            "row_count": 1,
            "reason": "a, b",
            "processed_at": hour(-age),
        }
        for age, (tag, status) in enumerate(entries)
    ]


def _make_time_filters():
    bounds = [
        (None, None, None),
        (24, 47, None),
        (24, 47, None),
        (30.5, 60.25, None),
        (50, 50, None),
        (50.2, 50.7, None),
        (50.7, 50.2, None),
        (60, 30, None),
        (100, None, None),
        (None, 49.5, None),
        (None, None, 50.5),
        (None, None, -1),
        (10, None, 50),
        (10, 20, 50),
        (-(10**6), 10**6, None),
        (500, 600, None),
    ]
    return [
        {"from_ts": hour(start), "to_ts": hour(end), "as_of": hour(as_of)}
        for start, end, as_of in bounds
    ]


def _make_activity_requests():
    days = [None, (START + timedelta(days=2)).date()]
    return [
        {"grid_id": cell, "filter_date": day, "filter_hour": hour_of_day, **bounds}
        for cell, day, hour_of_day, bounds in product(
            [102, 8, 11, 13, 777, None], days, [None, 2, 24], _make_time_filters()
        )
    ]


def _build_risk_requests():
    all_features = {
        "avg_activity": 900.0,
        "activity_growth": -3.0,
        "active_hours": 24,
        "peak_ratio": 0.0,
        "variability": 1.0,
        "internet_share": 1.0,
    }
    overrides = [
        {},
        all_features,
        {"avg_activity": math.nan},
        {"active_hours": 25},
        {"internet_share": -0.1},
    ]
    return [
        *[
            {"grid_id": cell, "as_of": hour(offset)}
            for cell, offset in product([102, 4, 777], range(-1, 60))
        ],
        *[
            {
                "grid_id": cell,
                "model_version": version,
                "as_of": hour(offset),
                **override,
            }
            for cell, version, offset, override in product(
                [102, 8, 13, 777, None],
                [None, "", "risk_v2", "RISK_V1"],
                [None, 50.5, 10**6],
                overrides,
            )
        ],
    ]
