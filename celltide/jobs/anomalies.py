"""Jobs that maintain the anomaly score and incident tables and export rule alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import NoInputError
from celltide.functions.basics import any_of, alias_columns
from celltide.functions.levels import ANOMALY_THRESHOLD
from celltide.jobs.reporting import Report, collect_metrics, log_metrics, require
from celltide.jobs.warehouse import load_raw
from celltide.operators.anomalies import anomaly_scores, incident_history
from celltide.operators.health import check_score_coverage
from celltide.operators.hourly import (
    compute_date_digests,
    collect_distinct_dates,
    filter_by_dates,
)
from celltide.operators.rule_alerts import (
    DEFAULT_RULES,
    AlertRules,
    activity_floors,
    explode_alerts,
    evaluate_alert_rules,
)
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize
from celltide.schemas import CELL_HOUR_KEY, FEATURE_KEY
from celltide.sources import tables
from celltide.sources.lake import Lake, Release, Snapshot, rebalance_by_date

_RUNS = "anomaly_scoring_runs"


def score_all(
    lake: Lake, facts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> Report:
    """Score all fact rows and overwrite the anomaly score table."""
    if facts.isEmpty():
        raise NoInputError("The warehouse holds no facts to score; load it first")
    with lake.release() as release:
        scores = anomaly_scores(facts, threshold).withColumn(
            "run_no", F.lit(_next_run_id(release))
        )
        stored_scores = release.replace(tables.ANOMALY_SCORES, scores)
        coverage = collect_metrics(check_score_coverage(facts, stored_scores))
        invalid_count = coverage.pop("faulty_keys")
        require(
            not invalid_count,
            f"{invalid_count} cell-hour(s) don't have exactly one fact and one score with a reason",
        )
    return log_metrics("score_all", run_no=release.marks[_RUNS], **coverage)


def score_new(
    lake: Lake, facts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> Report:
    """Incrementally score unscored facts against the full fact history. Existing scores are never updated.

    Only dates whose fact keys differ from their score keys are searched, and medians are computed only for the cells
    and hours of day with new rows. New keys never overlap existing ones, so the write is append-only.
    """
    with lake.release() as release:
        run_id, scores = _next_run_id(release), _compute_missing_scores(
            release, facts, threshold
        )
        scored_rows = 0
        if scores is not None:
            scores = rebalance_by_date(
                tables.ANOMALY_SCORES, scores.withColumn("run_no", F.lit(run_id))
            )
            scored_rows = release.append(tables.ANOMALY_SCORES, scores).count()
    return log_metrics("score_new", run_no=run_id, scored_rows=scored_rows)


def load_and_score(lake: Lake, raw: DataFrame) -> Report:
    """Run the nightly pipeline: load raw data and, once the load is committed, score all unscored facts."""
    load_metrics = load_raw(lake, raw)
    return {**load_metrics, **score_new(lake, lake.read(tables.FACTS))}


def export_rule_alerts(
    lake: Lake, facts: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> Report:
    """Export all rule alerts as CSV and report the activity floor applied on each date."""
    floors = materialize(activity_floors(facts, rules))
    with lake.release() as release:
        alerts = release.replace(
            tables.RULE_ALERTS_CSV,
            explode_alerts(evaluate_alert_rules(facts, floors, rules)),
        )
        is_incomplete = any_of(map(F.isnull, ["grid_id", "ts", "alert_type", "reason"]))
        counts = collect_metrics(
            alerts.agg(
                *alias_columns(
                    alerts=F.count("*"), incomplete=F.count_if(is_incomplete)
                )
            )
        )
        require(
            not counts["incomplete"],
            f"{counts['incomplete']} alert(s) lack their cell, time, type or reason",
        )
    floor_by_date = {str(day): floor for day, floor in sorted(floors.collect())}
    return log_metrics(
        "export_rule_alerts", alerts=counts["alerts"], activity_floors=floor_by_date
    )


def publish_incidents(
    lake: Lake, facts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Overwrite the table that maps alerting hours to incidents."""
    return lake.replace(tables.ALERT_INCIDENTS, incident_history(facts, threshold))


def _next_run_id(release: Release) -> int:
    release.marks[_RUNS] = release.marks.get(_RUNS, 0) + 1
    return release.marks[_RUNS]


def _compute_missing_scores(
    snapshot: Snapshot, facts: DataFrame, threshold: float
) -> DataFrame | None:
    table = tables.ANOMALY_SCORES
    if not snapshot.paths(table):
        return anomaly_scores(facts, threshold)
    changed_digests = compute_date_digests(facts).subtract(
        compute_date_digests(snapshot.read(table), "feature_timestamp")
    )
    if not (dates := collect_distinct_dates(changed_digests, "activity_date")):
        return None
    fact_keys = filter_by_dates(facts, dates).select(
        "grid_id", F.col("ts").alias("feature_timestamp")
    )
    unscored_keys = materialize(
        fact_keys.join(snapshot.read(table, dates), FEATURE_KEY, "left_anti")
    )
    baseline_keys = materialize(
        unscored_keys.select(
            "grid_id", F.hour("feature_timestamp").alias("hour_of_day")
        ).distinct()
    )
    history = facts.select(
        *CELL_HOUR_KEY, "total_activity", F.hour("ts").alias("hour_of_day")
    )
    baseline_facts = lookup_join(
        history, baseline_keys, baseline_keys.columns, "ts", "left_semi"
    )
    return filter_by_dates(
        anomaly_scores(baseline_facts, threshold), dates, "feature_timestamp"
    ).join(unscored_keys, FEATURE_KEY)
