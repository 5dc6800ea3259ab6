"""Tests for rebuilding, reprocessing, publishing and exporting the hourly tables."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from celltide.errors import DataQualityError
from celltide.jobs.reports import (
    audit_staged_keys,
    export_and_verify,
    export_usage,
    publish_dashboard,
)
from celltide.jobs.zones import (
    adopt_hourly,
    publish_staged,
    rebuild_zones,
    reprocess_dates,
)
from celltide.operators.grid import mapped_cells
from celltide.operators.health import reconcile_copies
from celltide.operators.profiling import (
    find_duplicate_rows,
    profile_feed,
    count_rows_per_partition,
)
from celltide.queries.warehouse import storage_round_trip_audit
from celltide.sources import tables
from tests.builders import (
    fact_row,
    create_facts_df,
    create_input_df,
    hour,
    default_grid_rows,
    raw_row,
    hourly_series,
    staged_rows,
    values,
)
from tests.comparing import assert_matches_sql

SPARSE_HOUR_ROWS = [
    raw_row(1, 0, 0, smsin=0.3521, callout=0.0273),
    raw_row(1, 0, 33, internet=0.0261, smsin=math.nan),
    raw_row(
        1,
        0,
        39,
        smsin=1.7322,
        smsout=1.1047,
        callin=0.5919,
        callout=0.402,
        internet=57.7729,
    ),
]


@pytest.fixture
def grid(spark):
    return create_input_df(spark, "grid_reference", default_grid_rows(1))


def read_csv_files(lake, table):
    """Return the rows of each of a table's CSV files, parsed without Spark as an external consumer would."""
    paths = [
        path
        for folder in lake.snapshot().paths(table)
        for path in Path(folder).glob("*.csv")
    ]
    return [list(csv.DictReader(path.read_text().splitlines())) for path in paths]


def test_nulls_count_as_zero_in_sums_but_exclude_record_from_profile_totals(
    spark, lake, grid
):
    raw_df = create_input_df(
        spark,
        "raw_activity",
        [*SPARSE_HOUR_ROWS, raw_row(2, 1, internet=1.0), raw_row(1, 0, smsin=-1.0)],
    )
    report = rebuild_zones(lake, raw_df, grid)
    assert values(lake.read(tables.HOURLY), "total_activity") == [
        (1.0,),
        (pytest.approx(62.0092),),
    ]
    assert profile_feed(raw_df).first().busiest_cell_activity == 61.6037
    assert {
        name: report[name]
        for name in ("raw_rows", "quarantined_rows", "smsin_nulls", "internet_nulls")
    } == {
        "raw_rows": 5,
        "quarantined_rows": 1,
        "smsin_nulls": 2,
        "internet_nulls": 2,
    }
    assert (report["row_reduction"], report["coverage_pct"]) == (2, 50)
    exported_timestamps = [
        row["ts"] for rows in read_csv_files(lake, tables.HOURLY_CSV) for row in rows
    ]
    assert sorted(exported_timestamps) == [str(hour(0)), str(hour(1))]
    assert "geometry_json" not in lake.read(tables.HOURLY).columns


def test_rebuild_quarantines_full_rows_with_occurrence_counts(spark, lake, grid):
    invalid_rows = [
        *[raw_row(None, 3, callin=math.nan, internet=2.0)] * 3,
        raw_row(1, None, 33, "b.csv"),
    ]
    report = rebuild_zones(
        lake, create_input_df(spark, "raw_activity", invalid_rows), grid
    )
    assert (report["quarantined_rows"], report["grain_rows"]) == (4, 0)
    assert values(lake.read(tables.QUARANTINED_RAW), "*") == [
        ("a.csv", hour(3), None, 801, None, None, None, None, 2, "MISSING_CELL", 3),
        ("b.csv", None, 1, 33, None, None, None, None, None, "MISSING_TIME", 1),
    ]


def test_must_shrink_rejects_pre_aggregated_input(spark, lake, grid):
    raw_df = create_input_df(
        spark,
        "raw_activity",
        [raw_row(1, 0, internet=15.5), raw_row(2, 1, internet=29.5)],
    )
    with pytest.raises(DataQualityError, match="did not reduce"):
        rebuild_zones(lake, raw_df, grid, must_shrink=True)
    assert lake.snapshot().folders == {}


def test_reprocessing_overwrites_date_idempotently(spark, lake):
    adopt_hourly(lake, create_facts_df(spark, hourly_series(1, [1, 2, 3], step=12)))
    for _ in range(2):
        report = reprocess_dates(
            lake,
            create_input_df(
                spark, "raw_activity", [raw_row(2, 5, smsin=9.0), raw_row(None, 24)]
            ),
        )
        assert report["dates"] == [hour(0).date()]
        assert values(lake.read(tables.HOURLY), "grid_id", "total_activity") == [
            (1, 3),
            (2, 9),
        ]


def test_staged_date_failing_validation_preserves_published_data(spark, lake, grid):
    adopt_hourly(lake, create_facts_df(spark, hourly_series(1, [1, 2], step=24)))
    staged_df = create_input_df(
        spark,
        "staged_hourly",
        staged_rows([*hourly_series(1, [7] * 48), fact_row(1, 30, 8)]),
    )
    checks_df = publish_staged(lake, staged_df, mapped_cells(grid))
    assert values(checks_df, "load_date", "passed") == [
        ("2025-03-07", True),
        ("2025-03-08", False),
    ]
    assert values(lake.read(tables.HOURLY), "total_activity") == [(2,)] + [(7,)] * 24
    assert values(
        lake.read(tables.PUBLICATION_CHECKS).filter("NOT passed"), "duplicate_keys"
    ) == [(1,)]
    assert audit_staged_keys(lake, staged_df) == {
        "result": "FAIL",
        "rows_checked": 49,
        "repeated_keys": 1,
    }
    assert (
        audit_staged_keys(lake, staged_df.filter("stage_seq < 49"))["result"] == "PASS"
    )


def test_strict_export_rejects_entire_files_with_invalid_rows(spark, lake):
    invalid_file_rows = [
        raw_row(2, 0, source_file="b.csv", internet=50.0),
        raw_row(2, None, source_file="b.csv"),
    ]
    raw_df = create_input_df(
        spark, "raw_activity", SPARSE_HOUR_ROWS + invalid_file_rows
    )
    export_usage(lake, raw_df)
    assert values(lake.read(tables.REFUSED_FILES), "*") == [
        ("b.csv", "MISSING_TIME", 1)
    ]
    [[daily_row]], [[cell_row]] = read_csv_files(
        lake, tables.DAILY_USAGE_CSV
    ), read_csv_files(lake, tables.GRID_USAGE_CSV)
    assert (daily_row["activity_date"], cell_row["grid_id"]) == ("2025-03-07", "1")
    assert (
        float(daily_row["total_activity"])
        == float(cell_row["total_activity"])
        == pytest.approx(62.0092)
    )
    with pytest.raises(DataQualityError, match="callin, internet"):
        export_usage(lake, raw_df.drop("internet", "callin"))


def test_dashboard_is_written_as_single_csv_file(spark, lake):
    publish_dashboard(
        lake,
        create_facts_df(
            spark, hourly_series(1, [1, 2]), hourly_series(2, [3])
        ).repartition(3),
    )
    [[row]] = read_csv_files(lake, tables.DASHBOARD_CSV)
    assert (row["total_records"], row["busiest_grid"], row["busiest_hour"]) == (
        "3",
        "1",
        "0",
    )


def test_export_round_trip_is_lossless(spark, awkward_dir):
    audit_df = storage_round_trip_audit(spark, awkward_dir)
    expected_sql = """
        SELECT unnest(['parquet', 'csv']) AS storage_format, *, 0::BIGINT AS duplicate_keys, 0::BIGINT AS changed_rows
        FROM (
            SELECT ts::DATE AS activity_date, count(*) AS rows_read, count(DISTINCT grid_id) AS cell_count,
                sum(total_activity) AS total_activity
            FROM warehouse_activity GROUP BY ALL
        )"""
    assert_matches_sql(audit_df.drop("stored_bytes"), expected_sql, awkward_dir)
    assert audit_df.filter("stored_bytes > 0").count() == audit_df.count()


def test_empty_export_returns_empty_audit(spark, lake):
    assert export_and_verify(lake, create_facts_df(spark)).isEmpty()


def test_export_and_verify_scans_facts_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    facts_df = create_facts_df(spark, hourly_series(1, range(30)))
    export_and_verify(lake, facts_df.mapInArrow(count_rows, facts_df.schema))
    assert rows_read.value == 30


def test_large_date_partition_is_exported_by_multiple_tasks(spark, lake, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    export_and_verify(
        lake,
        create_facts_df(
            spark, *[hourly_series(cell, range(24)) for cell in range(20)]
        ).repartition(4),
    )
    assert all(
        len(lake.read(table).inputFiles()) > 1
        for table in (tables.FACTS_PARQUET, tables.FACTS_CSV)
    )


def test_exports_preserve_missing_values_and_reject_duplicates(spark, lake):
    edge_case_rows = [
        fact_row(None, 0, 2),
        fact_row(1, 0, 3) | {"sms_in": None, "sms_out": math.nan, "call_in": -0.0},
    ]
    audit_df = export_and_verify(lake, create_facts_df(spark, edge_case_rows))
    assert (
        values(audit_df, "rows_read", "cell_count", "total_activity", "changed_rows")
        == [(2, 1, 5.0, 0)] * 2
    )
    with pytest.raises(DataQualityError, match="differs"):
        export_and_verify(lake, create_facts_df(spark, edge_case_rows, edge_case_rows))
    assert lake.read(tables.FACTS_CSV).count() == 2


def test_reconciliation_detects_corrupted_copy(spark):
    facts_df = create_facts_df(
        spark, hourly_series(1, [1, 2, 3]), hourly_series(2, [4])
    )
    corrupted_df = create_facts_df(
        spark, hourly_series(1, [1, 2.5, 3]), hourly_series(1, [1])
    )
    reconciliation_df = reconcile_copies(facts_df, {"damaged": corrupted_df})
    metrics = values(
        reconciliation_df,
        "rows_read",
        "cell_count",
        "total_activity",
        "duplicate_keys",
        "changed_rows",
    )
    assert metrics == [(4, 1, 7.5, 1, 2)]


def test_duplicate_records_with_missing_values_and_signed_zeros(spark):
    rows = [
        raw_row(1, 0, smsin=0.0),
        raw_row(1, 0, smsin=-0.0, smsout=math.nan),
        raw_row(1, 0, source_file="b.csv", smsin=0.0),
        raw_row(1, 0, smsout=0.0),
        *[raw_row(None, None, None)] * 2,
        *[raw_row(2, 0, source_file=None)] * 2,
    ]
    duplicates_df = find_duplicate_rows(create_input_df(spark, "raw_activity", rows))
    expected = [(None, None, 1, 1), (1, 0.0, 2, 2), (2, None, 1, 0)]
    assert (
        values(duplicates_df, "cellid", "smsin", "extra_copies", "file_count")
        == expected
    )
    assert find_duplicate_rows(create_input_df(spark, "raw_activity", [])).isEmpty()


def test_partition_sizes(spark):
    assert values(
        count_rows_per_partition(spark.range(0, 9, 1, 3).filter(F.col("id") > 0)), "*"
    ) == [(0, 2), (1, 3), (2, 3)]
