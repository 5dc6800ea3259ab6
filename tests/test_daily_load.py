"""Tests for the daily load job: incremental runs, failures and retries."""

from datetime import timedelta
from itertools import pairwise

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from celltide.errors import DataQualityError
from celltide.jobs import daily_load
from celltide.jobs.daily_load import RUN_COUNTS, run_daily_load
from celltide.jobs.zones import read_raw_zone, rebuild_zones
from celltide.queries.landing import DAILY_ACTIVITY_ETL_SQL, ETL_RUN_RECORDS_SQL
from celltide.sources import tables
from celltide.sources.inputs import read_input
from celltide.sources.landing import LandingFolder, LandingTable, collect_drop_dates
from tests.builders import (
    DROP_DATE,
    HEADER,
    landing_file_rows,
    file_name,
    create_input_df,
    hour,
    write_landing_file,
    csv_line,
    default_grid_rows,
    values,
)
from tests.comparing import assert_matches_sql

PUBLISHED_TABLES = [
    tables.ENRICHED_HOURLY,
    tables.HOURLY,
    tables.FACTS,
    tables.TIME_DIMENSION,
    tables.LOADED_FILES,
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, lake, folder):
    def run_for_day(day_offset):
        landing = LandingFolder(
            spark, str(folder), DROP_DATE + timedelta(days=day_offset)
        )
        return run_daily_load(
            lake,
            landing,
            create_input_df(spark, "grid_reference", default_grid_rows(1, 2)),
        )

    return run_for_day


def collect_activity(df):
    return values(df, "grid_id", "ts", "total_activity")


def test_incremental_daily_runs_match_full_load(spark, lake, awkward_dir):
    lines, grid = (
        read_input(spark, awkward_dir, name)
        for name in ("landing_lines", "grid_reference")
    )
    for drop_date in collect_drop_dates(lines):
        run_daily_load(
            lake, LandingTable(lines.filter(F.col("drop_date") == drop_date)), grid
        )
    assert_matches_sql(
        lake.read(tables.ENRICHED_HOURLY).drop("hour_of_day"),
        DAILY_ACTIVITY_ETL_SQL,
        awkward_dir,
    )
    history = lake.read(tables.RUN_HISTORY)
    assert_matches_sql(
        history.select("drop_date", *RUN_COUNTS, "status"),
        ETL_RUN_RECORDS_SQL,
        awkward_dir,
    )
    assert history.filter(
        "started_at >= ended_at OR duration_seconds <= 0 OR error IS NOT NULL"
    ).isEmpty()


def test_run_history_records_failure_and_retry_on_growing_landing_table(
    spark, lake, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("the warehouse's disk is full")

    def load(lines):
        return run_daily_load(
            lake, LandingTable(create_input_df(spark, "landing_lines", lines))
        )

    first_day, second_day, third_day = (
        DROP_DATE + timedelta(days=day_offset) for day_offset in range(3)
    )
    lines = landing_file_rows(file_name("a"), [HEADER, csv_line(1, 0)], first_day)
    load(lines)
    lines += landing_file_rows(
        file_name("b"), [HEADER, csv_line(1, 1), csv_line(2, 1)], second_day
    )
    lines += landing_file_rows(file_name("c"), ["x"], second_day) + landing_file_rows(
        file_name("a"), [HEADER, csv_line(1, 2)], third_day
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_load, "upsert_facts", raise_disk_full)
        load(lines)
    load(lines)
    assert load(lines).isEmpty()

    history = lake.read(tables.RUN_HISTORY).orderBy("started_at").collect()
    assert [
        (row.drop_date, row.status, *(row[name] for name in RUN_COUNTS[:5]))
        for row in history
    ] == [
        (first_day, "SUCCESS", 1, 1, 0, 1, 1),
        (second_day, "FAILED", 0, 0, 0, 0, 0),
        (second_day, "SUCCESS", 2, 1, 1, 1, 2),
        (third_day, "SUCCESS", 1, 1, 0, 0, 0),
    ]
    assert all(
        earlier.ended_at < later.started_at for earlier, later in pairwise(history)
    )


def test_missing_landing_folder_is_successful_noop(run):
    assert values(run(0), *RUN_COUNTS, "status") == [
        (*[0] * len(RUN_COUNTS), "SUCCESS")
    ]


def test_unreadable_landing_zone_records_failed_run(spark, lake, tmp_path):
    # Intentionally not a valid Parquet file.
    write_landing_file(
        tmp_path,
        "landing_lines.parquet",
        ["some text that is long enough to be mistaken for a file"],
    )
    with pytest.raises(Py4JJavaError):
        run_daily_load(
            lake, LandingTable(read_input(spark, str(tmp_path), "landing_lines"))
        )
    assert values(lake.read(tables.RUN_HISTORY), "status") == [("FAILED",)]


def test_failed_run_publishes_nothing_and_retry_catches_up(
    spark, lake, folder, run, monkeypatch
):
    write_landing_file(
        folder,
        file_name("first"),
        [HEADER, csv_line(1, 0, "10"), csv_line(2, 0, "5"), csv_line(9, 0, "7")],
    )
    run(0)
    snapshot_before = lake.snapshot()

    def raise_disk_full(*_):
        raise OSError("the warehouse's disk is full")

    write_landing_file(
        folder,
        file_name("late"),
        [HEADER, csv_line(1, 0.5, "1"), csv_line(1, 30, "2"), csv_line("?", 0)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_load, "upsert_facts", raise_disk_full)
        run(1)
    assert [lake.snapshot().paths(table) for table in PUBLISHED_TABLES] == [
        snapshot_before.paths(table) for table in PUBLISHED_TABLES
    ]
    failed_runs = lake.read(tables.RUN_HISTORY).filter("status = 'FAILED'")
    assert values(failed_runs, "error") == [("OSError: the warehouse's disk is full",)]
    with pytest.raises(DataQualityError, match="daily load first"):
        read_raw_zone(lake)

    assert values(
        run(1), "loaded_files", "raw_rows", "quarantined_rows", "published_rows"
    ) == [(1, 3, 1, 2)]
    assert values(run(2), "loaded_files") == [(0,)]

    expected_facts = [(1, hour(0), 11), (1, hour(30), 2), (2, hour(0), 5)]
    assert collect_activity(lake.read(tables.FACTS)) == expected_facts
    for table in (tables.HOURLY, tables.ENRICHED_HOURLY):
        assert collect_activity(lake.read(table)) == [*expected_facts, (9, hour(0), 7)]
    assert values(lake.read(tables.TIME_DIMENSION), "time_key") == [
        ("2025030700",),
        ("2025030806",),
    ]
    assert values(lake.read(tables.QUARANTINED_LINES), "file_name", "line_no") == [
        (file_name("late"), 4)
    ]

    incremental_rows = values(lake.read(tables.ENRICHED_HOURLY), "*")
    rebuild_zones(
        lake,
        read_raw_zone(lake),
        create_input_df(spark, "grid_reference", default_grid_rows(1, 2)),
    )
    assert values(lake.read(tables.ENRICHED_HOURLY), "*") == incremental_rows
