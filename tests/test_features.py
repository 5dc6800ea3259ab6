"""Tests for feature values and look-ahead leakage."""

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.errors import DataQualityError
from celltide.jobs import features as jobs
from celltide.operators import features
from celltide.operators.series import cell_time_window
from celltide.schemas import DAY_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from tests.builders import create_facts_df, create_input_df, hour, hourly_series, values

RAMP_SERIES = hourly_series(1, range(1, 25), share=0.3)
EXPECTED_RAMP_FEATURES = pytest.approx(
    (12.5, 1.846151, 24, 1.919998, 0.553774, 0.3), abs=1e-6
)
IRREGULAR_SERIES = hourly_series(1, [(7 * step) % 23 for step in range(60)])


def test_current_profile_of_ramp_series(spark):
    profile_df = features.current_profiles(
        create_facts_df(spark, hourly_series(1, [999] * 5, first=-5), RAMP_SERIES)
    )
    assert values(profile_df, *DAY_FEATURES) == [EXPECTED_RAMP_FEATURES]
    assert values(profile_df, "feature_timestamp", "data_quality_status") == [
        (hour(23), "VALID")
    ]


def test_profiles_exclude_rows_after_as_of_timestamp(spark):
    facts_df = create_facts_df(
        spark, RAMP_SERIES, hourly_series(1, [99999] * 3, first=24)
    )
    requests = [
        {"request_id": 1, "grid_id": 1, "as_of": hour(23.5)},
        {"request_id": 2, "grid_id": 1},
    ]
    historical, latest = values(
        features.profiles_as_of(
            create_input_df(spark, "risk_requests", requests), facts_df
        ),
        *DAY_FEATURES
    )
    assert historical == EXPECTED_RAMP_FEATURES
    assert latest != EXPECTED_RAMP_FEATURES


@pytest.mark.parametrize(
    ("build", "names"),
    [
        (features.day_features, DAY_FEATURES),
        (features.six_hour_features, SIX_HOUR_FEATURES),
    ],
)
def test_later_rows_do_not_change_earlier_features(spark, build, names):
    before = values(
        build(create_facts_df(spark, IRREGULAR_SERIES)), "feature_timestamp", *names
    )
    after = values(
        build(
            create_facts_df(
                spark, IRREGULAR_SERIES, hourly_series(1, [99999] * 3, first=60)
            )
        ),
        "feature_timestamp",
        *names
    )
    assert after[:-3] == before


def test_look_ahead_window_fails_leakage_check(spark, lake, monkeypatch):
    def look_ahead_window(rows, skip=0):
        return cell_time_window().rowsBetween(2 - rows - skip, 1 - skip)

    monkeypatch.setattr(features, "_trailing", look_ahead_window)
    with pytest.raises(DataQualityError, match="depend on later facts"):
        jobs.rebuild_training_features(lake, create_facts_df(spark, IRREGULAR_SERIES))
    assert lake.read(tables.TRAINING_FEATURES).isEmpty()


@pytest.mark.parametrize(
    ("job", "build"),
    [
        (jobs.update_day_features, "day_features"),
        (jobs.rebuild_training_features, "training_table"),
    ],
)
def test_backward_filled_feature_fails_leakage_check(
    spark, lake, monkeypatch, job, build
):
    def build_with_backward_fill(facts_df):
        descending_window = W.partitionBy("grid_id").orderBy(
            F.desc("feature_timestamp")
        )
        return getattr(features, build)(facts_df).withColumn(
            "peak_ratio", F.last("peak_ratio", True).over(descending_window)
        )

    monkeypatch.setattr(jobs, build, build_with_backward_fill)
    with pytest.raises(DataQualityError, match="depend on later facts"):
        job(
            lake,
            create_facts_df(
                spark, hourly_series(1, [0] * 12, first=-12), IRREGULAR_SERIES
            ),
        )
    assert lake.snapshot().folders == {}


def test_day_features_are_rewritten_only_from_earliest_changed_date(spark, lake):
    table = tables.DAY_FEATURE_HISTORY
    totals = [(7 * step) % 23 for step in range(120)]
    jobs.update_day_features(
        lake, create_facts_df(spark, hourly_series(1, totals[:96]))
    )
    paths_before = lake.snapshot().paths(table)
    assert (
        jobs.update_day_features(
            lake, create_facts_df(spark, hourly_series(1, totals))
        )["rows_checked_for_look_ahead"]
        == 24
    )
    assert set(paths_before) < set(lake.snapshot().paths(table))

    totals[80] = 500
    corrected_df = create_facts_df(spark, hourly_series(1, totals))
    assert (
        jobs.update_day_features(lake, corrected_df)["updated_from"] == hour(80).date()
    )
    assert jobs.update_day_features(lake, corrected_df) == {"updated_from": None}
    columns = ["feature_timestamp", *DAY_FEATURES]
    assert values(lake.read(table), *columns) == values(
        features.day_features(corrected_df), *columns
    )


def test_day_features_are_upserted_by_cell_and_timestamp(spark, lake):
    report = jobs.update_day_features(
        lake, create_facts_df(spark, RAMP_SERIES, hourly_series(2, [0] * 24))
    )
    assert report["rows_checked_for_look_ahead"] == 48
    assert report["null_values"] == dict(
        zip(DAY_FEATURES, [46, 48, 46, 47, 46, 24], strict=True)
    )
    assert set(report["infinite_values"].values()) == {0}

    jobs.update_day_features(lake, create_facts_df(spark, hourly_series(2, [6] * 24)))
    history_df = lake.read(tables.DAY_FEATURE_HISTORY)
    assert history_df.count() == 48
    assert values(
        history_df.filter(F.isnotnull("avg_activity")), "grid_id", "avg_activity"
    ) == [(1, 12.5), (2, 6)]


def test_feature_store_is_overwritten_unless_input_is_empty(spark, lake):
    for fact_rows, expected_cells in [
        (RAMP_SERIES, [(1,)]),
        ([], [(1,)]),
        (hourly_series(2, [5]), [(2,)]),
    ]:
        jobs.refresh_feature_store(lake, create_facts_df(spark, fact_rows))
        assert values(lake.read(tables.FEATURE_STORE), "grid_id") == expected_cells


def test_freshness_is_relative_to_reference_time(spark):
    freshness_df = features.profile_freshness(
        create_facts_df(spark, RAMP_SERIES, hourly_series(2, [5])), now=hour(25.5)
    )
    assert values(freshness_df, "grid_id", "freshness_hours", "has_enough_rows") == [
        (1, 2.5, True),
        (2, 25.5, False),
    ]
