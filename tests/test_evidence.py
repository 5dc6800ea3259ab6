"""Tests for current and point-in-time cell evidence, using small hand-verifiable datasets."""

import pytest

from celltide.errors import UnknownCellError
from celltide.jobs.anomalies import score_new
from celltide.jobs.features import refresh_feature_store
from celltide.jobs.serving import read_cell_evidence
from celltide.jobs.warehouse import load_grid
from celltide.operators.briefs import build_cell_briefs
from celltide.operators.evidence import get_cell_states, with_signal_assessment
from celltide.operators.grid import grid_dimension
from celltide.operators.models import RiskModel
from tests.builders import (
    MODELS,
    create_facts_df,
    create_input_df,
    hour,
    default_grid_rows,
    hourly_series,
    values,
)

MODEL = RiskModel(**MODELS[0])


@pytest.fixture
def facts(spark):
    """Cell 1 spikes on day three, then returns to baseline. Cell 2 spikes at the latest timestamp."""
    return create_facts_df(
        spark,
        hourly_series(1, [100, 100, 400, 100], step=24),
        hourly_series(2, [10, 10, 10, 30], step=24),
    )


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (None, (hour(72), 0, "NORMAL", False, [])),
        (
            hour(48.5),
            (
                hour(48),
                300,
                "ELEVATED",
                True,
                ["ANOMALY_WITHOUT_MODEL", "RULE_WITHOUT_MODEL"],
            ),
        ),
        (hour(50), (hour(48), 300, "ELEVATED", False, ["ANOMALY_WITHOUT_MODEL"])),
    ],
)
def test_cell_assessment_reflects_as_of_timestamp(facts, as_of, expected):
    assessed_df = with_signal_assessment(
        get_cell_states(facts, MODEL, cell=1, as_of=as_of)
    )
    assert values(
        assessed_df,
        "latest_ts",
        "anomaly_score",
        "severity",
        "rule_active",
        "conflicts",
    ) == [expected]


def test_briefs_on_healthy_data_include_network_context_and_recommended_checks(
    spark, facts
):
    dimension_df = grid_dimension(
        create_input_df(spark, "grid_reference", default_grid_rows(2, 3))
    )
    briefs_df = build_cell_briefs(
        get_cell_states(facts),
        facts,
        dimension_df,
        create_input_df(spark, "ingestion_log", []),
    )
    assert values(
        briefs_df, "grid_id", "severity", "recommended_checks.check_code"
    ) == [
        (1, "ATTENTION", ["VERIFY_DATA", "VERIFY_LOCATION"]),
        (2, "HIGH", ["REVIEW_TREND"]),
        (3, "ATTENTION", ["VERIFY_DATA", "INSPECT_ANOMALY_EVIDENCE"]),
    ]
    assert set(map(tuple, briefs_df.filter("grid_id = 2").first().evidence)) > {
        ("Pipeline status", None, "HEALTHY", "pipeline_status"),
        ("Network total_activity", 760, None, "network_summary"),
        ("Network top_grid", 1, None, "network_summary"),
        ("Grid 2 latest timestamp", None, "2025-03-10 00:00:00", "grid_activity"),
        ("Grid 2 anomaly anomaly_score", 200, None, "anomaly_score"),
    }


def test_read_cell_evidence_returns_stored_values_or_raises_for_unknown_cell(
    spark, lake, facts
):
    load_grid(lake, create_input_df(spark, "grid_reference", default_grid_rows(2, 3)))
    refresh_feature_store(lake, facts)
    score_new(lake, facts)
    (evidence,) = read_cell_evidence(lake.snapshot(), MODEL, cell=2).collect()
    assert (
        evidence.avg_activity,
        evidence.anomaly_score,
        0 < evidence.risk_score < 1,
    ) == (15, 200, True)
    assert evidence.rule_alerts == [
        ("HIGH", "Activity of 30.0000 is far above its baseline of 10.0000.")
    ]
    with pytest.raises(UnknownCellError, match="Cell 3 was not found"):
        read_cell_evidence(lake.snapshot(), MODEL, cell=3)
