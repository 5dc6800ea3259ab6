"""Regression tests for the physical plan properties that keep queries scalable."""

import re

import pytest

from celltide.jobs.warehouse import adopt_facts
from celltide.operators import (
    anomalies,
    evidence,
    features,
    grid,
    hotspots,
    hourly,
    neighbourhood,
    series,
    signals,
)
from celltide.operators.deliveries import summarize_deliveries
from celltide.operators.models import RiskModel
from celltide.operators.profiling import find_duplicate_rows
from celltide.operators.summaries import daily_summary
from celltide.queries.catalogue import QUERIES
from celltide.queries.support import read_facts, read_grid_features, read_raw_activity
from celltide.sources import tables
from celltide.sources.inputs import read_input
from tests.builders import MODELS, hour
from tests.comparing import assert_same_rows, get_physical_plan

QUERIES_WITH_JOINS = [
    "network_summary_by_window",
    "grid_activity_lookups",
    "grid_evidence_asof",
    "nearby_hotspots",
    "attention_evidence_package",
    "rule_alert_summary",
    "ingestion_health_status",
    "landing_schema_drift",
]


@pytest.fixture
def facts(spark, sample_dir):
    return read_facts(spark, sample_dir)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, sample_dir, name):
    forbidden_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert forbidden_operators.isdisjoint(
        get_plan_operators(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "build",
    [
        anomalies.anomaly_scores,
        anomalies.hour_baselines,
        features.day_features,
        features.training_table,
        anomalies.incident_history,
        series.recent_trend,
        neighbourhood.compare_with_neighbours,
        lambda facts: anomalies.top_surges(
            anomalies.anomaly_scores(series.repartition_by_cell(facts))
        ),
        lambda facts: signals.compute_signal_flags(facts, RiskModel(**MODELS[1])),
    ],
)
def test_per_cell_operators_use_one_scan_and_one_shuffle(facts, build):
    operators = get_plan_operators(build(facts))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_hourly_activity_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    hourly_df = hourly.aggregate_hourly_activity(read_raw_activity(spark, sample_dir))
    operators = get_plan_operators(hourly_df)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "source_file" not in get_physical_plan(hourly_df)


def test_duplicate_detection_filters_out_unique_rows_before_counting_files(
    spark, sample_dir
):
    operators = get_plan_operators(
        find_duplicate_rows(read_raw_activity(spark, sample_dir))
    )
    assert "ShuffledHashJoin" in operators[: operators.index("HashAggregate")]
    assert not {"BroadcastExchange", "Sort", "ObjectHashAggregate"} & set(operators)


def test_top_n_applies_window_group_limit_before_shuffle(facts):
    for df in (
        hotspots.get_hotspots_by_severity(facts),
        features.current_profiles(facts),
    ):
        operators = get_plan_operators(df)
        assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_daily_and_delivery_summaries_aggregate_without_sorting(
    spark, sample_dir, facts
):
    assert not {"Sort", "SortAggregate"} & set(get_plan_operators(daily_summary(facts)))
    delivery_operators = get_plan_operators(
        summarize_deliveries(read_input(spark, sample_dir, "landing_lines"))
    )
    assert delivery_operators[:5] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_single_cell_state_pushes_down_cell_filter_and_filters_by_hour_of_day(facts):
    plan = get_physical_plan(evidence.get_cell_states(facts, cell=102, as_of=hour(-50)))
    assert re.search(
        r"warehouse_activity.*\nPushedFilters: .*EqualTo\(grid_id,102\)", plan
    )
    assert re.search(r"Condition : .*hour\(ts", plan)
    assert "Window" not in plan


def test_anomaly_scoring_prunes_unused_columns(facts):
    assert (
        "struct<grid_id:bigint,ts:timestamp_ntz,total_activity:double>"
        in get_physical_plan(anomalies.anomaly_scores(facts))
    )


def test_time_filters_use_partition_pruning_and_predicate_pushdown(lake, facts):
    adopt_facts(lake, facts)
    stored_df = lake.read(tables.FACTS)
    cell_plan = get_physical_plan(
        series.get_cell_activity(stored_df, 102, span=(hour(-50), hour(-40)))
    )
    assert re.search(
        r"PartitionFilters: .*activity_date#\d+ >= 2025-03-04.*activity_date#\d+ <= 2025-03-05",
        cell_plan,
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(grid_id,102\).*GreaterThanOrEqual\(ts", cell_plan
    )
    assert re.search(
        r"PartitionFilters: .*activity_date#\d+ >= ",
        get_physical_plan(hourly.filter_by_hour(stored_df)),
    )


def test_geometry_join_returns_same_rows_with_and_without_broadcast(
    spark, sample_dir, facts, setting
):
    def join_geometry():
        return grid.with_geometry(
            facts.select("grid_id", "ts"),
            grid.cell_geometry(read_grid_features(spark, sample_dir)),
        )

    assert "BroadcastHashJoin" in get_plan_operators(join_geometry())
    broadcast_rows = join_geometry().collect()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" in get_plan_operators(join_geometry())
    assert_same_rows(join_geometry().collect(), broadcast_rows)
