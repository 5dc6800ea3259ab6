"""Tests for reading, validating and routing landing files. The malformed files are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from celltide.errors import NoInputError
from celltide.jobs.gate import validate_landing, validate_ranges
from celltide.operators.deliveries import as_raw_activity
from celltide.operators.grid import profile_geometries, grid_dimension, mapped_cells
from celltide.queries.landing import landing_typed_scan
from celltide.sources import landing, tables
from celltide.sources.geojson import read_geojson
from celltide.sources.landing import LandingFolder, LandingTable
from celltide.sources.raw_files import read_activity_csv
from tests.builders import (
    DROP_DATE,
    HEADER,
    landing_file_rows,
    file_name,
    create_input_df,
    grid_rows,
    hour,
    write_landing_file,
    csv_line,
    default_grid_rows,
    square_geojson,
    values,
    write_table,
)

NEXT_DAY = DROP_DATE + timedelta(days=1)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "drop zone+1"


def run_landing_validation(lake, folder, run_date=DROP_DATE):
    return validate_landing(lake, LandingFolder(lake.spark, str(folder), run_date))


def read_routed_files(lake, zone):
    return {
        path.name: path.read_bytes() for path in Path(lake.zones[zone]).glob("*.csv")
    }


def test_validation_reports_first_error_per_file_and_copies_files_unchanged(
    lake, folder
):
    success_reason = "All validation checks passed"
    cases = {
        "blank measures": ([HEADER, csv_line(1, 0, "")], success_reason),
        "reordered [50%]": (
            [",".join(reversed(line.split(","))) for line in (HEADER, csv_line(1, 0))],
            success_reason,
        ),
        "windows": ([f"\ufeff{HEADER}\r", f"{csv_line(1, 0)}\r"], success_reason),
        "no-bytes": ([], f"Missing required column(s): {HEADER.replace(',', ', ')}"),
        "short": (
            [HEADER.removesuffix(",internet")],
            "Missing required column(s): internet",
        ),
        "header": ([HEADER, ""], "File contains zero rows"),
        "time": ([HEADER, ",1,801,x,,,,"], "Malformed or missing datetime value(s): 1"),
        "text": (
            [HEADER, csv_line(1, 0, smsin="-1"), csv_line(1, 0, smsin="x")],
            "Invalid numeric value(s) in smsin: 1",
        ),
        "sign": (
            [HEADER, *[csv_line(1, 0, "x", smsin="-1")] * 2],
            "Negative activity value(s) in smsin: 2",
        ),
    }
    for tag, (lines, _) in cases.items():
        write_landing_file(folder, file_name(tag), lines)
    write_landing_file(folder, "grid.geojson", ["{}"])
    original_files = {path.name: path.read_bytes() for path in folder.iterdir()}

    validation_df = run_landing_validation(lake, folder)

    expected = sorted((file_name(tag), reason) for tag, (_, reason) in cases.items())
    assert values(validation_df, "file_name", "reason") == expected
    assert values(lake.read(tables.INGESTION_LOG), "filename", "reason") == expected
    assert read_routed_files(lake, "raw") == {
        name: original_files[name]
        for name, reason in expected
        if reason == success_reason
    }
    assert read_routed_files(lake, "rejected") == {
        name: original_files[name]
        for name, reason in expected
        if reason != success_reason
    }
    assert {path.name: path.read_bytes() for path in folder.iterdir()} == original_files


def test_redelivered_file_does_not_overwrite_first_copy(lake, folder):
    name = file_name("a")
    outcomes = []
    for day, lines in enumerate(
        [[HEADER], [HEADER, csv_line(1, 0)], [HEADER, csv_line(1, 0, "1234")]]
    ):
        write_landing_file(folder, name, lines)
        outcomes += values(
            run_landing_validation(lake, folder, DROP_DATE + timedelta(days=day)),
            "status",
            "newly_routed",
        )
    assert outcomes == [("INVALID", True), ("VALID", True), ("VALID", False)]
    assert (
        read_routed_files(lake, "raw")[name].decode() == f"{HEADER}\n{csv_line(1, 0)}\n"
    )
    assert run_landing_validation(lake, folder).isEmpty()
    assert lake.read(tables.INGESTION_LOG).count() == 3


def test_drop_date_is_derived_from_subfolder_name(lake, folder):
    for day in (NEXT_DAY, DROP_DATE):
        write_landing_file(folder / str(day), file_name("a"), [HEADER, csv_line(1, 0)])
    validation_df = run_landing_validation(lake, folder, DROP_DATE + timedelta(days=30))
    assert values(validation_df, "drop_date", "newly_routed") == [
        (DROP_DATE, True),
        (NEXT_DAY, False),
    ]


def test_files_are_validated_in_batches(lake, folder, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_GROUP", 4)
    for tag in range(7):
        write_landing_file(folder, file_name(tag), [HEADER, csv_line(tag, 0)])
    assert values(
        run_landing_validation(lake, folder), "file_name", "newly_routed"
    ) == [(file_name(tag), True) for tag in range(7)]
    assert len(lake.snapshot().paths(tables.INGESTION_LOG)) == 2


def test_header_is_detected_after_many_blank_lines(spark):
    rows = landing_file_rows(
        file_name("a"), [""] * 20 + [HEADER, csv_line(1, 0)]
    ) + landing_file_rows(file_name("b"), [HEADER, csv_line(2, 0)])
    assert values(
        as_raw_activity(create_input_df(spark, "landing_lines", rows)), "cellid"
    ) == [(1,), (2,)]


def test_landing_table_lines_are_routed_unchanged_exactly_once(spark, lake):
    valid_rows = landing_file_rows(file_name("a"), ["", HEADER, csv_line(1, 0)])
    invalid_rows = landing_file_rows(file_name("b"), [HEADER, "x"])
    lines_df = create_input_df(
        spark,
        "landing_lines",
        valid_rows + invalid_rows + landing_file_rows("notes.txt", ["hello"]),
    )
    assert validate_landing(lake, LandingTable(lines_df)).count() == 2
    assert validate_landing(lake, LandingTable(lines_df)).isEmpty()
    assert values(lake.read(tables.RAW_LINES), "*") == [
        tuple(row.values()) for row in valid_rows
    ]
    assert values(lake.read(tables.REJECTED_LINES), "*") == [
        tuple(row.values()) for row in invalid_rows
    ]


def test_landing_validation_skips_files_rejected_by_range_check(spark, lake, folder):
    for tag, line in {
        "fine": csv_line(1, 0),
        "future": csv_line(1, 500),
        "stray": csv_line(9, 0),
    }.items():
        write_landing_file(folder, file_name(tag), [HEADER, csv_line(1, 1), line])
    cells_df = mapped_cells(
        create_input_df(spark, "grid_reference", default_grid_rows(1))
    )
    validate_ranges(lake, LandingFolder(spark, str(folder), DROP_DATE), cells_df)
    assert sorted(read_routed_files(lake, "rejected")) == [
        file_name("future"),
        file_name("stray"),
    ]
    assert (
        lake.read(tables.INGESTION_LOG)
        .filter("status = 'INVALID' AND reason LIKE 'Range check%'")
        .count()
        == 2
    )
    assert values(run_landing_validation(lake, folder), "file_name", "status") == [
        (file_name("fine"), "VALID")
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, lake, folder, setting):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    lines = ["", HEADER, *[csv_line(cell, 0) for cell in range(400)]]
    write_landing_file(folder, file_name("large"), lines)
    lines_df = next(
        LandingFolder(spark, str(folder), DROP_DATE).arrivals(lake.snapshot())
    ).lines
    assert values(lines_df, "line_no", "line_text") == list(enumerate(lines, 1))
    for raw_df in (as_raw_activity(lines_df), read_activity_csv(spark, str(folder))):
        assert values(raw_df, "cellid", "datetime", "source_file") == [
            (cell, hour(0), file_name("large")) for cell in range(400)
        ]


def test_csv_reader_and_landing_parser_both_resolve_columns_by_header_name(
    spark, folder
):
    lines_by_file = {
        file_name("plain"): [
            HEADER,
            csv_line(1, 50, "2e-3"),
            "",
            csv_line("x", 0, "-1"),
            f"{hour(1)},3",
            f"{csv_line(4, 0)},9,9",
        ],
        file_name("twice [50%]"): [
            "",
            f"note,internet,{HEADER}",
            f'"open,7,{csv_line(5, 0)}',
            f"#,NaN,{csv_line(6, 0)}",
        ],
        file_name("short"): ["CellID,smsin,Internet", "7, 1,2"],
    }
    landing_rows = []
    for name, lines in lines_by_file.items():
        write_landing_file(folder, name, lines)
        landing_rows += landing_file_rows(name, lines)
    scanned_rows = values(read_activity_csv(spark, str(folder)), "*")
    assert scanned_rows == values(
        as_raw_activity(create_input_df(spark, "landing_lines", landing_rows)), "*"
    )
    assert (
        hour(0),
        5,
        801,
        None,
        None,
        None,
        None,
        7,
        file_name("twice [50%]"),
    ) in scanned_rows


def test_csv_reader_raises_with_path_and_pattern_when_no_files_match(spark, folder):
    write_landing_file(folder, "other.csv", [HEADER, csv_line(1, 0)])
    with pytest.raises(NoInputError) as exc_info:
        read_activity_csv(spark, str(folder))
    assert str(folder) in str(exc_info.value)
    assert "sms-call-internet-mi-*.csv" in str(exc_info.value)


def test_typed_scan_raises_with_path_and_pattern_when_no_files_match(spark, tmp_path):
    write_table(
        tmp_path / "landing_lines.parquet",
        "landing_lines",
        landing_file_rows("other.csv", [HEADER, csv_line(1, 0)]),
    )
    with pytest.raises(NoInputError) as exc_info:
        landing_typed_scan(spark, str(tmp_path))
    assert (
        str(exc_info.value)
        == f"No file in {tmp_path}/landing_lines.parquet matches sms-call-internet-mi-*.csv"
    )


def test_polygon_with_trailing_content_is_unreadable(spark):
    polygon = square_geojson(9, 45)
    malformed_geometries = [
        f"{polygon},{polygon}",
        f"{polygon}]",
        f"{polygon},null]",
        f'{polygon},{{"coordinates":["x"]}}]',
    ]
    features_df = create_input_df(
        spark, "grid_reference", grid_rows(enumerate(malformed_geometries))
    )
    assert (
        values(grid_dimension(features_df), "centroid_lon", "centroid_lat")
        == [(None, None)] * 4
    )
    assert values(
        profile_geometries(features_df), "geometry_type", "feature_count"
    ) == [("UNREADABLE", 4)]


def test_line_delimited_geojson_preserves_order_across_input_splits(
    spark, folder, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    cells = [37 * i % 100 for i in range(100)]
    features = [
        {"properties": {"cellId": cell}, "geometry": json.loads(square_geojson(9, 45))}
        for cell in cells
    ]
    write_landing_file(folder, "grid.geojsonl", map(json.dumps, features))
    actual = values(
        read_geojson(spark, f"{folder}/grid.geojsonl"),
        "feature_id",
        "cell_id",
        "geometry_json",
    )
    assert [cell for _, cell, _ in actual] == cells
    assert json.loads(actual[-1][2]) == features[-1]["geometry"]


def test_geojson_cell_id_comes_from_properties_not_feature_id(spark, folder):
    def build_feature_collection(*cells):
        features = [
            {
                "type": "Feature",
                "id": 1,
                "properties": {"cellId": cell},
                "geometry": geometry_json and json.loads(geometry_json),
            }
            for cell, geometry_json in cells
        ]
        return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)

    write_landing_file(
        folder,
        "a.geojson",
        [
            build_feature_collection(
                (7, square_geojson(9, 45, 0.1)), (8, None), (None, square_geojson(0, 0))
            )
        ],
    )
    write_landing_file(
        folder,
        "b.geojson",
        [
            build_feature_collection(
                (7, square_geojson(0, 0)),
                (9, '{"type": "Point", "coordinates": [1, 2]}'),
            )
        ],
    )
    dimension_df = grid_dimension(read_geojson(spark, f"{folder}/*.geojson"))
    assert values(dimension_df, "grid_id", "centroid_lon") == [
        (7, pytest.approx(9.04)),
        (8, None),
        (9, None),
    ]
    assert json.loads(
        dimension_df.filter("grid_id = 7").first().geometry_json
    ) == json.loads(square_geojson(9, 45, 0.1))
