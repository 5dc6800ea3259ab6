"""Tests for anomaly scores, rule-based alerts and the jobs that persist them."""

import pytest
from pyspark.sql import functions as F

from celltide.jobs import anomalies as jobs
from celltide.jobs.warehouse import load_grid
from celltide.operators.anomalies import (
    anomaly_scores,
    top_activity_increases,
    aggregate_baseline,
)
from celltide.operators.health import check_score_coverage
from celltide.operators.rule_alerts import (
    AlertRules,
    activity_floors,
    evaluate_alert_rules,
)
from celltide.sources import tables
from tests.builders import (
    create_facts_df,
    create_input_df,
    hour,
    default_grid_rows,
    raw_row,
    hourly_series,
    values,
)


def create_daily_facts_df(spark, *totals_per_cell):
    """Create facts at midnight on consecutive days, with one series per cell and cell IDs starting at 1."""
    return create_facts_df(
        spark,
        *[
            hourly_series(cell, totals, step=24)
            for cell, totals in enumerate(totals_per_cell, 1)
        ]
    )


def test_anomaly_scores_at_boundary_values(spark):
    facts = create_daily_facts_df(
        spark,
        [100, 100, 160],
        [100, 100, 150],
        [100, 100, 50],
        [100, 100, 149],
        [0, 0, 5],
    )
    last_day = anomaly_scores(facts).filter(F.dayofmonth("feature_timestamp") == 9)
    assert values(
        last_day, "grid_id", "anomaly_score", "direction", "anomaly_flag"
    ) == [
        (1, 60, "HIGH", True),
        (2, 50, "HIGH", True),
        (3, -50, "LOW", True),
        (4, 49, "NORMAL", False),
        (5, None, "NORMAL", False),
    ]


@pytest.mark.parametrize(
    ("method", "baseline"), [("median", 3), ("mean", 4), ("approx_median", 2)]
)
def test_baseline_methods(spark, method, baseline):
    assert (
        anomaly_scores(create_daily_facts_df(spark, [1, 2, 4, 9]), method=method)
        .first()
        .baseline_value
        == baseline
    )


def test_rejects_unknown_baseline_method():
    with pytest.raises(ValueError, match="mode"):
        aggregate_baseline("total_activity", "mode")


def test_top_activity_increases_filters_by_time_and_direction(spark):
    scores = anomaly_scores(create_daily_facts_df(spark, [200, 100, 10, 100, 400]))

    def get_increases(**filters):
        return [
            score
            for _, score in values(
                top_activity_increases(scores, **filters), "rank_no", "pct_increase"
            )
        ]

    assert get_increases() == [300, 100]
    assert get_increases(as_of=hour(95.5)) == [100]
    assert get_increases(direction=" low ") == [-90]
    assert get_increases(direction=None, limit=3) == [300, 100, 0]


def test_incremental_scoring_preserves_existing_scores(spark, lake):
    assert jobs.score_new(lake, create_daily_facts_df(spark, [100, 200])) == {
        "run_no": 1,
        "scored_rows": 2,
    }
    assert jobs.score_new(lake, create_daily_facts_df(spark, [100, 200, 900])) == {
        "run_no": 2,
        "scored_rows": 1,
    }
    assert jobs.score_new(lake, create_daily_facts_df(spark, [100, 200, 900])) == {
        "run_no": 3,
        "scored_rows": 0,
    }
    assert values(lake.read(tables.ANOMALY_SCORES), "run_no", "baseline_value") == [
        (1, 150),
        (1, 150),
        (2, 200),
    ]

    report = jobs.score_all(lake, create_daily_facts_df(spark, [100, 200, 900]))
    assert report == {
        "run_no": 4,
        "high_scores": 1,
        "low_scores": 1,
        "normal_scores": 1,
    }
    assert (
        values(lake.read(tables.ANOMALY_SCORES), "run_no", "baseline_value")
        == [(4, 200)] * 3
    )


def test_incremental_scoring_computes_only_required_medians(spark, lake, monkeypatch):
    def anomaly_scores_spy(facts, threshold):
        input_counts.append(facts.count())
        return anomaly_scores(facts, threshold)

    input_counts = []
    history = hourly_series(1, range(48)) + hourly_series(2, range(48))
    monkeypatch.setattr(jobs, "anomaly_scores", anomaly_scores_spy)
    jobs.score_new(lake, create_facts_df(spark, history))
    paths_before = lake.snapshot().paths(tables.ANOMALY_SCORES)
    for _ in range(2):
        jobs.score_new(
            lake, create_facts_df(spark, history, hourly_series(1, [7], first=53))
        )
    assert input_counts == [96, 3]
    assert lake.snapshot().paths(tables.ANOMALY_SCORES)[:-1] == paths_before


def test_incident_keeps_stable_id_and_resolves_when_alert_type_changes(spark, lake):
    for _ in range(2):
        jobs.publish_incidents(
            lake, create_daily_facts_df(spark, [100, 150, 160, 40, 100, 100, 0])
        )
    assert values(
        lake.read(tables.ALERT_INCIDENTS),
        "ts",
        "alert_id",
        "alert_type",
        "severity",
        "resolved_at",
    ) == [
        (hour(24), "1-2025030800", "Surge", "INFO", hour(72)),
        (hour(48), "1-2025030800", "Surge", "WARNING", hour(72)),
        (hour(72), "1-2025031000", "Sudden Drop", "INFO", hour(96)),
        (hour(144), "1-2025031300", "Zero Activity", "CRITICAL", None),
    ]


def test_coverage_check_detects_missing_scores_duplicates_and_null_reasons(spark):
    facts = create_daily_facts_df(spark, [1], [2], [3], [4])
    scores = anomaly_scores(facts).withColumn(
        "reason", F.when(F.col("grid_id") != 3, F.col("reason"))
    )
    invalid_scores = scores.filter("grid_id > 1").unionByName(
        scores.filter("grid_id = 2")
    )
    assert check_score_coverage(facts, invalid_scores).first().faulty_keys == 3


def test_next_run_backfills_scores_after_failure_between_load_and_scoring(
    spark, lake, monkeypatch
):
    def raise_timeout(*_):
        raise TimeoutError

    load_grid(lake, create_input_df(spark, "grid_reference", default_grid_rows(1)))
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(jobs, "score_new", raise_timeout)
        jobs.load_and_score(
            lake,
            create_input_df(
                spark,
                "raw_activity",
                [raw_row(1, 0, smsin=1.0), raw_row(9, 0, smsin=1.0)],
            ),
        )
    assert (
        lake.read(tables.FACTS).count(),
        lake.read(tables.ANOMALY_SCORES).count(),
    ) == (1, 0)

    report = jobs.load_and_score(
        lake, create_input_df(spark, "raw_activity", [raw_row(1, 24, smsin=3.0)])
    )
    assert (report["loaded_rows"], report["scored_rows"]) == (1, 2)


def test_baseline_excludes_current_hour(spark):
    facts = create_facts_df(
        spark,
        hourly_series(1, [1, 3, 5, 9]),
        hourly_series(2, [7]),
        hourly_series(3, [2, 2, 8]),
    )
    evaluated = evaluate_alert_rules(facts, activity_floors(facts))
    baselines = [
        baseline
        for *_, baseline in values(evaluated, "grid_id", "ts", "baseline_activity")
    ]
    assert baselines == [5, 5, 3, 3, None, 5, 5, 2]


def test_exported_alerts_skip_low_activity_cells_and_zero_baselines(spark, lake):
    facts = create_facts_df(
        spark,
        hourly_series(1, [10, 10, 10, 30]),
        hourly_series(2, [0, 0, 0, 40]),
        hourly_series(3, [1, 1, 1, 9]),
    )
    report = jobs.export_rule_alerts(lake, facts, AlertRules(floor_percentile=0.5))
    assert report == {"alerts": 2, "activity_floors": {"2025-03-07": 40}}
    assert values(
        lake.read(tables.RULE_ALERTS_CSV), "grid_id", "alert_type", "reason"
    ) == [
        (
            1,
            "ACTIVITY_SPIKE",
            "Activity of 30.0000 is far above the preceding hour's 10.0000.",
        ),
        (
            1,
            "HIGH_ACTIVITY",
            "Activity of 30.0000 is far above the median of the day's other hours, 10.0000.",
        ),
    ]
