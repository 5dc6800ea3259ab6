"""Tests for parameterized operator queries and the evidence supporting their results."""

import pytest

from celltide.operators.briefs import build_cell_briefs
from celltide.operators.evidence import (
    get_cell_states,
    explain_cells,
    build_cell_narratives,
    review_signals,
)
from celltide.operators.grid import grid_dimension
from celltide.operators.hotspots import get_alerts_at_hour, get_hotspots_at_hour
from celltide.operators.models import RiskModel
from celltide.operators.series import get_cell_activity
from celltide.operators.summaries import network_summary, get_top_cells
from tests.builders import (
    MODELS,
    create_facts_df,
    create_input_df,
    hour,
    default_grid_rows,
    hourly_series,
    values,
)


@pytest.fixture
def facts(spark):
    """Midnight facts for three days: cell 1 spikes, 2 drops, 3 stays high, 4 is idle, and 5 lacks the last day."""
    totals = {
        1: [100, 100, 400],
        2: [100, 100, 20],
        3: [2500] * 3,
        4: [0] * 3,
        5: [600, 3000],
    }
    return create_facts_df(
        spark,
        *[
            hourly_series(cell, cell_totals, step=24)
            for cell, cell_totals in totals.items()
        ]
    )


@pytest.fixture
def dimension(spark):
    return grid_dimension(
        create_input_df(spark, "grid_reference", default_grid_rows(1, 2, 3, 4, 6))
    )


def test_severity_filter_applies_before_limit(facts):
    assert values(get_hotspots_at_hour(facts, limit=1), "grid_id") == [(3,)]
    assert values(get_hotspots_at_hour(facts, limit=1, severity=" low"), "grid_id") == [
        (1,)
    ]
    assert values(
        get_hotspots_at_hour(facts, limit=1, as_of=hour(24.9)), "grid_id"
    ) == [(5,)]
    assert values(
        get_alerts_at_hour(facts, limit=1, severity="info"), "grid_id", "alert_type"
    ) == [(1, "ELEVATED_ACTIVITY")]
    assert get_alerts_at_hour(facts, as_of=hour(1)).isEmpty()


def test_network_summary_filters_by_time_range(facts):
    assert values(network_summary(facts, as_of=hour(24.5)), "*") == [
        (hour(0), hour(24.5), 9000, 5, 0, 3)
    ]
    assert network_summary(facts, from_ts=hour(0), as_of=hour(24)).isEmpty()


def test_top_cells_filters_by_date(facts):
    assert values(get_top_cells(facts, limit=2, day=hour(24).date()), "*") == [
        (1, 5, 3000),
        (2, 3, 2500),
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, range(26, 50)),
        ({"as_of": hour(30.5)}, range(31)),
        ({"span": (hour(2.5), hour(4.5))}, [2, 3, 4]),
        ({"span": (hour(4), hour(2))}, []),
        ({"day": hour(48).date()}, [48, 49]),
        ({"hour": 0}, [0, 24, 48]),
        ({"day": hour(24).date(), "hour": 5}, [29]),
    ],
)
def test_cell_activity_applies_time_filters(spark, filters, expected):
    activity_df = get_cell_activity(
        create_facts_df(spark, hourly_series(1, range(50)), hourly_series(2, [7] * 60)),
        1,
        **filters
    )
    assert [row.total_activity for row in activity_df.collect()] == list(expected)


def test_explanations_include_features_and_coordinates(facts, dimension):
    explanations_df = explain_cells(
        get_cell_states(facts, RiskModel(**MODELS[0])), dimension
    ).filter("grid_id IN (1, 5)")
    assert values(
        explanations_df, "avg_activity", "active_hours", "centroid_lon", "severity"
    ) == [
        (200, 3, pytest.approx(9.0108), "ELEVATED"),
        (1800, 2, None, "CRITICAL"),
    ]


def test_reviews_list_conflicting_signals(facts):
    assert dict(
        values(
            review_signals(get_cell_states(facts, RiskModel(**MODELS[0]))),
            "grid_id",
            "conflicts",
        )
    ) == {
        1: ["ANOMALY_WITHOUT_MODEL", "RULE_WITHOUT_MODEL"],
        2: ["ANOMALY_WITHOUT_MODEL"],
        3: ["MODEL_WITHOUT_ANOMALY"],
        4: [],
        5: [],
    }


def test_briefs_escalate_only_on_healthy_data_and_omit_missing_evidence(
    spark, facts, dimension
):
    def collect_briefs(status):
        log_df = create_input_df(
            spark, "ingestion_log", [{"filename": "a", "status": status}]
        )
        return {
            row.grid_id: row
            for row in build_cell_briefs(
                get_cell_states(facts), facts, dimension, log_df
            ).collect()
        }

    healthy_briefs = collect_briefs("VALID")
    severities = ["HIGH", "ATTENTION", "NORMAL", "NORMAL", "HIGH", "ATTENTION"]
    assert {cell: brief.severity for cell, brief in healthy_briefs.items()} == dict(
        enumerate(severities, 1)
    )
    assert {brief.severity for brief in collect_briefs("INVALID").values()} == {
        "ATTENTION"
    }
    assert (
        "Grid 1 anomaly anomaly_score",
        300,
        None,
        "anomaly_score",
    ) in healthy_briefs[1].evidence
    assert "Grid 4 anomaly anomaly_score" not in {
        entry.claim for entry in healthy_briefs[4].evidence
    }
    assert {entry.source for entry in healthy_briefs[6].evidence} == {
        "pipeline_status",
        "network_summary",
        "grid_location",
    }


def test_narratives_separate_facts_from_interpretation(facts):
    narratives = {
        row.grid_id: row
        for row in build_cell_narratives(get_cell_states(facts)).collect()
    }
    severities = ["HIGH", "ATTENTION", "NORMAL", "UNDETERMINED", "ATTENTION"]
    assert {cell: row.severity for cell, row in narratives.items()} == dict(
        enumerate(severities, 1)
    )
    assert all(
        value in narratives[1].facts for value in ("400.0000", "100.0000", "300.0%")
    )
    assert "change of" not in narratives[4].facts
    assert "no row for the latest hour" in narratives[5].next_checks
    for row in narratives.values():
        assert " may " in row.interpretation
        assert " may " not in row.facts
        assert all(
            part in row.narrative
            for part in (row.severity, row.facts, row.interpretation, row.next_checks)
        )
