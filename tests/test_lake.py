"""Tests that lake releases commit atomically and never lose previously committed data."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from celltide.errors import ConfigError, ConflictError
from celltide.functions.times import timestamp_literal
from celltide.jobs.upkeep import compact, find_unreferenced_folders
from celltide.plans.scratch import materialize
from celltide.sources import lake as lakes
from celltide.sources import tables
from celltide.sources.lake import Lake, Table
from tests.builders import create_facts_df, hour, hourly_series, values

COLUMNS = "grid_id bigint, ts timestamp_ntz, activity_date date, total_activity double"
PARTITIONED_TABLE = Table(
    "dated", "analytics", COLUMNS, ["grid_id", "ts"], dated_by="ts"
)
UNPARTITIONED_TABLE = Table(
    "plain", "warehouse", "grid_id bigint, total_activity double", file_format="csv"
)


@pytest.fixture
def three_days(spark):
    return create_facts_df(
        spark,
        hourly_series(1, [1, 2, 3], step=24),
        hourly_series(2, [4, 5, 6], step=24),
    )


def collect_totals(df):
    return [total for *_, total in values(df, "grid_id", "ts", "total_activity")]


def test_unwritten_table_reads_as_empty(lake):
    assert lake.read(PARTITIONED_TABLE).collect() == []
    assert lake.read(PARTITIONED_TABLE).columns == [
        "grid_id",
        "ts",
        "activity_date",
        "total_activity",
    ]


def test_writes_are_isolated_until_release_commits(lake, three_days):
    with lake.release() as release:
        release.replace(PARTITIONED_TABLE, three_days)
        release.replace(UNPARTITIONED_TABLE, three_days)
        assert release.read(PARTITIONED_TABLE).count() == 6
        assert lake.read(PARTITIONED_TABLE).isEmpty()
    assert (
        lake.read(PARTITIONED_TABLE).count()
        == lake.read(UNPARTITIONED_TABLE).count()
        == 6
    )


def test_failed_release_rolls_back(spark, lake, three_days):
    lake.replace(PARTITIONED_TABLE, three_days)
    files_before = set(Path(lake.home(PARTITIONED_TABLE)).rglob("*"))
    with pytest.raises(RuntimeError), lake.release() as release:
        release.replace(
            PARTITIONED_TABLE, create_facts_df(spark, hourly_series(9, [9]))
        )
        raise RuntimeError
    assert collect_totals(lake.read(PARTITIONED_TABLE)) == [1, 2, 3, 4, 5, 6]
    assert set(Path(lake.home(PARTITIONED_TABLE)).rglob("*")) == files_before


def test_replace_dates_preserves_other_partitions(spark, lake, three_days):
    lake.replace(PARTITIONED_TABLE, three_days)
    snapshot_before = lake.snapshot()
    with lake.release() as release:
        release.replace_dates(
            PARTITIONED_TABLE, create_facts_df(spark, hourly_series(1, [20], first=25))
        )
    unchanged_dates = [hour(0).date(), hour(48).date()]
    assert collect_totals(lake.read(PARTITIONED_TABLE)) == [1, 20, 3, 4, 6]
    assert release.changed_dates(PARTITIONED_TABLE) == [hour(24).date()]
    assert lake.snapshot().paths(
        PARTITIONED_TABLE, unchanged_dates
    ) == snapshot_before.paths(PARTITIONED_TABLE, unchanged_dates)
    assert collect_totals(snapshot_before.read(PARTITIONED_TABLE)) == [1, 2, 3, 4, 5, 6]


def test_upsert_is_idempotent(spark, lake, three_days):
    lake.replace(PARTITIONED_TABLE, three_days)
    for _ in range(2):
        with lake.release() as release:
            release.upsert(
                PARTITIONED_TABLE,
                create_facts_df(spark, hourly_series(1, [30, 40], first=48, step=24)),
            )
        assert collect_totals(lake.read(PARTITIONED_TABLE)) == [1, 2, 30, 40, 4, 5, 6]


@pytest.mark.parametrize("order", ["ts", "grid_id"])
def test_files_per_date_are_bounded_regardless_of_source_partitioning(
    spark, lake, three_days, order
):
    source_df = create_facts_df(
        spark, *[hourly_series(cell, range(8), step=24) for cell in range(8)]
    )
    lake.replace(
        PARTITIONED_TABLE, three_days.withColumn("ts", timestamp_literal(hour(-24)))
    )
    with lake.release() as release:
        release.replace(
            PARTITIONED_TABLE,
            materialize(source_df.repartitionByRange(8, order)),
            dates_together=order == "ts",
        )
    assert collect_totals(lake.read(PARTITIONED_TABLE)) == collect_totals(source_df)
    assert len(lake.read(PARTITIONED_TABLE).inputFiles()) <= 32


def test_concurrent_writes_to_different_tables_both_commit(lake, three_days):
    with lake.release() as pending_release:
        pending_release.replace(PARTITIONED_TABLE, three_days)
        lake.replace(UNPARTITIONED_TABLE, three_days)
    assert (
        lake.read(PARTITIONED_TABLE).count()
        == lake.read(UNPARTITIONED_TABLE).count()
        == 6
    )


def test_write_conflict_on_same_table_fails_later_commit(lake, three_days):
    with pytest.raises(ConflictError, match="dated"), lake.release() as pending_release:
        pending_release.append(PARTITIONED_TABLE, three_days)
        lake.replace(PARTITIONED_TABLE, three_days.filter("grid_id = 2"))
    assert collect_totals(lake.read(PARTITIONED_TABLE)) == [4, 5, 6]


def test_simultaneous_commits_do_not_lose_updates(spark, lake):
    commit_barrier = Barrier(2, timeout=60)

    def commit_releases(writer_id):
        writer_lake = Lake(spark, zones=lake.zones)
        for i in range(200):
            with writer_lake.release() as release:
                release.marks[f"{writer_id} {i}"] = i
                commit_barrier.wait()

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(commit_releases, "ab"))
    assert len(lake.snapshot().marks) == 400
    assert not list(Path(lake.zones["logs"]).rglob("*.draft*"))


def test_read_returns_latest_revision_per_key_before_and_after_compaction(
    spark, lake, three_days, monkeypatch
):
    monkeypatch.setattr(lakes, "REVISIONS_PER_DATE", 3)
    table = replace(PARTITIONED_TABLE, revisable=True)
    folder_counts = []
    lake.replace(table, three_days)
    for total in (10, 20, 30, 40):
        with lake.release() as release:
            revised_df = create_facts_df(
                spark,
                hourly_series(1, [total]),
                hourly_series(2, [0] if total == 10 else []),
            )
            release.revise(
                table, revised_df.withColumn("withdrawn", F.col("grid_id") == 2)
            )
        assert collect_totals(lake.read(table)) == [total, 2, 3, 5, 6]
        folder_counts.append(len(release.paths(table)))
    assert folder_counts == [4, 5, 3, 4]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    lake, three_days
):
    table = tables.LIVE_HISTORY
    for cell in (1, 2, 3):
        with lake.release() as release:
            release.append(table, three_days.filter(f"grid_id = {cell}"))
    paths_before = lake.snapshot().paths(table)
    assert compact(lake, table) == {"folders_before": 6, "folders_after": 3}
    assert collect_totals(lake.read(table)) == [1, 2, 3, 4, 5, 6]
    assert sorted(find_unreferenced_folders(lake, timedelta(0))) == sorted(
        f"file:{path}" for path in paths_before
    )
    assert find_unreferenced_folders(lake, timedelta(days=1)) == []


def test_every_zone_requires_a_path(spark):
    assert Lake(spark, "/data", {"raw": "/archive"}).zones["raw"] == "/archive"
    with pytest.raises(ConfigError, match="warehouse"):
        Lake(spark, zones={"raw": "/archive"})
