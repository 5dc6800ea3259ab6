"""Tests for loading the star schema."""

import pytest

from celltide.errors import DataQualityError
from celltide.jobs import warehouse
from celltide.jobs.warehouse import (
    adopt_facts,
    load_grid,
    load_raw,
    reload_staged,
    upsert_staged,
)
from celltide.operators.health import check_fact_integrity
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


@pytest.fixture
def stocked(spark, lake):
    load_grid(lake, create_input_df(spark, "grid_reference", default_grid_rows(1, 2)))
    adopt_facts(lake, create_facts_df(spark, hourly_series(1, [1, 2])))
    return lake


@pytest.fixture
def corrections(spark):
    return create_input_df(
        spark,
        "staged_hourly",
        staged_rows(
            [
                fact_row(1, 1, 10),
                fact_row(1, 1.5, 20),
                fact_row(2, 30, 30),
                fact_row(9, 1, 40),
            ]
        ),
    )


def read_stored_facts(lake):
    return values(lake.read(tables.FACTS), "grid_id", "time_key", "total_activity")


def read_stored_time_keys(lake):
    return [key for (key,) in values(lake.read(tables.TIME_DIMENSION), "time_key")]


def test_grid_dimension_loads_only_once(spark, stocked):
    assert values(
        load_grid(
            stocked, create_input_df(spark, "grid_reference", default_grid_rows(7))
        ),
        "grid_id",
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "intruder",
    [
        fact_row(1, 0, 5),
        fact_row(1, 0.5, 5),
        fact_row(None, 0, 5),
        fact_row(1, None, 5),
    ],
)
def test_facts_violating_grain_are_rejected(spark, lake, intruder):
    with pytest.raises(DataQualityError):
        adopt_facts(
            lake,
            create_facts_df(spark, hourly_series(1, [1, 2]), [intruder]),
            check_grain=True,
        )


def test_quarantined_rows_accumulate_across_loads_without_duplicates(spark, stocked):
    for offset in (1, 2, 2):
        load_raw(
            stocked, create_input_df(spark, "raw_activity", [raw_row(None, offset)])
        )
    assert values(stocked.read(tables.QUARANTINED_RAW), "datetime", "copies") == [
        (hour(1), 1),
        (hour(2), 1),
    ]


def test_upsert_is_idempotent(stocked, corrections):
    for expected_kinds in (
        ["KEPT", "UPDATED", "INSERTED"],
        ["KEPT", "UPDATED", "UPDATED"],
    ):
        assert [
            kind
            for _, kind in values(
                upsert_staged(stocked, corrections), "ts", "change_kind"
            )
        ] == expected_kinds
        assert read_stored_facts(stocked) == [
            (1, "2025030700", 1),
            (1, "2025030701", 20),
            (2, "2025030806", 30),
        ]
        assert read_stored_time_keys(stocked) == [
            "2025030700",
            "2025030701",
            "2025030806",
        ]
        assert values(
            stocked.read(tables.QUARANTINED_STAGED), "grid_id", "reject_reason"
        ) == [(9, "UNMAPPED_CELL")]


def test_new_staging_folder_can_reuse_sequence_numbers(spark, stocked):
    for cell in (8, 9):
        upsert_staged(
            stocked,
            create_input_df(
                spark, "staged_hourly", staged_rows([fact_row(cell, None, 1)])
            ),
        )
    assert values(stocked.read(tables.QUARANTINED_STAGED), "stage_seq", "grid_id") == [
        (1, 8),
        (1, 9),
    ]


def test_reload_overwrites_previous_loads(stocked, corrections):
    assert reload_staged(stocked, corrections) == {"fact_rows": 2}
    assert read_stored_facts(stocked) == [(1, "2025030701", 20), (2, "2025030806", 30)]
    assert read_stored_time_keys(stocked) == ["2025030701", "2025030806"]


def test_reload_with_row_count_mismatch_is_not_published(
    stocked, corrections, monkeypatch
):
    replace_facts = warehouse._replace_facts
    monkeypatch.setattr(
        warehouse,
        "_replace_facts",
        lambda release, df: replace_facts(release, df.limit(1)),
    )
    with pytest.raises(DataQualityError, match="Expected 2 facts but stored 1"):
        reload_staged(stocked, corrections)
    assert read_stored_facts(stocked) == [(1, "2025030700", 1), (1, "2025030701", 2)]
    assert read_stored_time_keys(stocked) == ["2025030700", "2025030701"]


def test_integrity_check_counts_each_violation_type(spark, stocked):
    rows = [
        fact_row(1, 0, 8),
        fact_row(3, 0, 8),
        {**fact_row(1, 1, 8), "internet_share": 1.1},
        {**fact_row(2, 1, 8), "sms_in": -1.0},
    ]
    integrity_df = check_fact_integrity(
        create_facts_df(spark, rows, [fact_row(1, 24, 8)]),
        stocked.read(tables.GRID_DIMENSION),
        highest_cell=2,
    )
    assert values(integrity_df.drop("activity_date"), "*") == [
        (1, 0, 0, 0, 0, 0, True),
        (4, 1, 1, 1, 1, 1, False),
    ]
