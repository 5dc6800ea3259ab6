"""Builders for small test datasets. All values are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from celltide.schemas import (
    DAY_FEATURES,
    INPUT_SCHEMAS,
    REQUIRED_HEADERS,
    SIX_HOUR_FEATURES,
)
from celltide.sources.inputs import create_small_df

START = datetime(2025, 3, 7)
DROP_DATE = date(2025, 3, 10)
HEADER = ",".join(REQUIRED_HEADERS)

MODELS = [
    {
        "model_version": version,
        "model_type": "LogisticRegression",
        "features": features,
        "coefficients": coefficients,
        "intercept": -3.0,
        "target_threshold": 1200.0,
    }
    for version, features, coefficients in [
        ("risk_v1", DAY_FEATURES, [0.003, 0.4, 0.03, -0.4, 0.2, 0.0]),
        ("risk_v2", SIX_HOUR_FEATURES, [0.003, 0.002, -0.05, 0.4, -0.001, -0.9]),
    ]
]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def hour(offset):
    """Return the timestamp `offset` hours after START, or None if `offset` is None."""
    return None if offset is None else START + timedelta(hours=offset)


def fact_row(grid_id, offset, total, share=0.5):
    """Build an hourly fact row, splitting non-internet activity evenly across the four SMS and call measures."""
    internet = round(total * share, 4)
    per_measure = (total - internet) / 4
    return {
        "grid_id": grid_id,
        "ts": hour(offset),
        **dict.fromkeys(["sms_in", "sms_out", "call_in", "call_out"], per_measure),
        "internet_activity": internet,
        "total_sms": 2 * per_measure,
        "total_calls": 2 * per_measure,
        "total_activity": float(total),
        "internet_share": share if total else 0.0,
    }


def hourly_series(grid_id, totals, first=0, step=1, share=0.5):
    """Build a time series of hourly fact rows for one cell."""
    return [
        fact_row(grid_id, first + i * step, total, share)
        for i, total in enumerate(totals)
    ]


def raw_row(cell, offset, country=801, source_file="a.csv", **measures):
    return {
        "datetime": hour(offset),
        "cellid": cell,
        "countrycode": country,
        "source_file": source_file,
        **measures,
    }


def staged_rows(rows):
    """Add a 1-based `stage_seq` to hourly rows in input order."""
    return [{**row, "stage_seq": stage_seq} for stage_seq, row in enumerate(rows, 1)]


def square_geojson(lon, lat, side=0.002):
    corners = [
        [lon, lat],
        [lon + side, lat],
        [lon + side, lat + side],
        [lon, lat + side],
    ]
    return json.dumps({"type": "Polygon", "coordinates": [[*corners, corners[0]]]})


def grid_rows(cell_geometries):
    """Build grid feature rows from (cell ID, geometry) pairs."""
    return [
        {"feature_id": feature_id, "cell_id": cell, "geometry_json": geometry}
        for feature_id, (cell, geometry) in enumerate(cell_geometries)
    ]


def default_grid_rows(*cells):
    return grid_rows((cell, square_geojson(9 + cell / 100, 45)) for cell in cells)


def file_name(tag):
    return f"sms-call-internet-mi-{tag}.csv"


def csv_line(cell, offset, internet="1", smsin=""):
    """Build a CSV data line with fields in HEADER order."""
    return f"{hour(offset)},{cell},801,{smsin},,,,{internet}"


def landing_file_rows(name, lines, drop_date=DROP_DATE):
    """Build one row per line of a landing file."""
    return [
        {
            "file_name": name,
            "drop_date": drop_date,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def write_landing_file(landing_dir, name, lines):
    """Write lines to a file in the landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    Path(landing_dir, name).write_text("".join(f"{line}\n" for line in lines))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_small_df(spark, rows, INPUT_SCHEMAS[table_name])


def create_facts_df(spark, *row_lists):
    return create_input_df(
        spark, "warehouse_activity", [row for rows in row_lists for row in rows]
    )


def write_table(path, table_name, rows):
    """Write rows to a Parquet file with the schema of the named input table."""
    fields = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
        ),
        path,
    )


def values(df, *columns):
    """Collect the selected columns as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
