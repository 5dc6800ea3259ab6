"""Per-cell evidence (activity, anomaly scores, risk and alerts) for operator triage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import first_match, is_true, alias_columns
from celltide.functions.levels import (
    DEFAULT_LIMITS,
    ActivityLimits,
    classify_anomaly_severity,
    request_risk_level,
)
from celltide.functions.measures import round_score
from celltide.functions.text import all_matches, number_text, concat_text
from celltide.functions.times import hour_start, timestamp_literal
from celltide.operators.anomalies import (
    hour_baselines,
    with_anomaly_score,
    with_score_against_baseline,
)
from celltide.operators.features import (
    latest_day_features,
    latest_rows_with_profile,
    filter_requested_cells,
    with_day_features,
    with_point_in_time_profile,
    with_six_hour_features,
)
from celltide.operators.hourly import between, get_latest_timestamp, get_time_bounds
from celltide.operators.models import DAY_FEATURE_SET, RiskModel
from celltide.operators.series import cell_time_window, get_recent_rows
from celltide.plans.joins import lookup_join
from celltide.plans.ranking import get_top_n
from celltide.plans.scratch import materialize
from celltide.schemas import CELL_HOUR_KEY, DAY_FEATURES


def get_cell_states(
    facts: DataFrame,
    model: RiskModel | None = None,
    cell: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the latest row up to `as_of`, with its anomaly score and profile, for every cell or a single `cell`.

    `is_current` is true if the row falls in the `as_of` hour, which defaults to the latest hour in `facts`. Passing a
    `model` adds `risk_score`. Each task keeps only a cell's most recent rows before the shuffle. The baseline is
    computed only for the latest row's hour of day, and includes dates after `as_of`.
    """
    cell_facts = facts if cell is None else facts.filter(F.col("grid_id") == cell)
    history = (
        cell_facts
        if as_of is None
        else between(cell_facts, end=timestamp_literal(as_of))
    )
    columns = [
        *CELL_HOUR_KEY,
        "total_activity",
        "internet_activity",
        F.col("internet_share").alias("latest_share"),
    ]
    latest = materialize(latest_rows_with_profile(history.select(columns)))
    now = (
        hour_start(timestamp_literal(as_of))
        if as_of
        else get_time_bounds(latest if cell is None else facts)[1]
    )

    lagging = latest.select("grid_id", F.hour("ts").alias("last_hour")).filter(
        F.col("last_hour") != F.hour(now)
    )
    joined = lookup_join(
        cell_facts.select(*CELL_HOUR_KEY, "total_activity"),
        lagging,
        ["grid_id"],
        "ts",
        "left",
    )
    baselines = hour_baselines(
        joined.filter(F.hour("ts") == F.coalesce("last_hour", F.hour(now)))
    )
    states = with_score_against_baseline(
        latest.join(
            baselines.select(
                "grid_id", F.col("median_baseline").alias("baseline_value")
            ),
            "grid_id",
        )
    ).withColumn("is_current", F.col("ts") == now)
    if model is not None and model.feature_set == DAY_FEATURE_SET:
        risks = latest_day_features(history).select(
            "grid_id", model.probability().alias("risk_score")
        )
        states = states.join(risks, "grid_id")
    elif model is not None:
        states = _with_profile_risk(states, model)
    return states.withColumnsRenamed(
        {"ts": "latest_ts", "total_activity": "latest_activity"}
    )


def _with_profile_risk(states: DataFrame, model: RiskModel) -> DataFrame:
    """Add an imported model's `risk_score`, using the profile features with the latest hour's internet share."""
    swap = {
        "internet_share": F.col("latest_share"),
        "latest_share": F.col("internet_share"),
    }
    return (
        states.withColumns(swap)
        .withColumn("risk_score", model.probability())
        .withColumns(swap)
    )


def rule_alerts() -> Column:
    """Build a scored row's alert array: empty if `direction` is NORMAL, otherwise one (direction, reason) struct."""
    direction = F.col("direction")
    relation = F.when(direction == "HIGH", "above").otherwise("below")
    reason = concat_text(
        "Activity of ",
        number_text("current_activity"),
        " is far ",
        relation,
        " its baseline of ",
        number_text("baseline_activity"),
        ".",
    )
    return all_matches(
        [
            (
                direction != "NORMAL",
                F.struct(*alias_columns(direction=direction, reason=reason)),
            )
        ]
    )


def build_serving_evidence(
    profiles: DataFrame,
    scores: DataFrame,
    day_features: DataFrame,
    cells: DataFrame,
    model: RiskModel,
) -> DataFrame:
    """Join each cell's stored profile to its latest stored score, adding rule alerts and, for mapped cells, risk.

    `day_features` is only read if the model was trained on that feature set.
    """

    def get_latest_per_cell(df: DataFrame) -> DataFrame:
        return get_recent_rows(df.withColumnRenamed("feature_timestamp", "ts"), 1)

    inputs = (
        get_latest_per_cell(day_features)
        if model.feature_set == DAY_FEATURE_SET
        else profiles
    )
    risks = inputs.join(cells, "grid_id", "left_semi").select(
        "grid_id", model.probability().alias("risk_score")
    )
    activity_columns = alias_columns(
        current_activity="current_value", baseline_activity="baseline_value"
    )
    latest_scores = get_latest_per_cell(scores).select(
        "grid_id", *activity_columns, "anomaly_score", "direction"
    )
    return (
        profiles.select("grid_id", "feature_timestamp", *DAY_FEATURES)
        .join(risks, "grid_id", "left")
        .join(latest_scores, "grid_id", "left")
        .withColumn("rule_alerts", rule_alerts())
    )


def evidence_as_of(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the cell's profile, latest anomaly score and resulting severity at each request's `as_of`."""
    history = with_anomaly_score(filter_requested_cells(facts, requests))
    return (
        with_point_in_time_profile(
            requests, history, ["baseline_value", "anomaly_score", "direction"]
        )
        .select("request_id", "grid_id", "past.*")
        .select(
            "request_id",
            "grid_id",
            *alias_columns(
                score_ts="ts",
                current_activity="total_activity",
                baseline_activity="baseline_value",
            ),
            "anomaly_score",
            "direction",
            "activity_growth",
            "peak_ratio",
            "variability",
            "internet_share",
        )
        .withColumns(
            {
                "rule_alerts": rule_alerts(),
                "has_rule_alert": F.col("direction") != "NORMAL",
            }
        )
        .withColumn("severity", classify_anomaly_severity("anomaly_score", "direction"))
    )


def explain_cells(states: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summarize each risk-scored cell state: activity, anomaly score, risk, overall severity, features and centroid."""
    return (
        with_signal_assessment(states)
        .join(dimension, "grid_id", "left")
        .select(
            "grid_id",
            "latest_ts",
            "latest_activity",
            "anomaly_score",
            "direction",
            "risk_score",
            "risk_level",
            "severity",
            *DAY_FEATURES,
            "centroid_lon",
            "centroid_lat",
        )
    )


def review_signals(
    states: DataFrame, limits: ActivityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report whether the threshold rule, model and anomaly score agree for each state, and list any conflicts."""
    return with_signal_assessment(states, limits).select(
        "grid_id",
        "risk_score",
        "model_elevated",
        "rule_active",
        "stat_anomaly",
        "agreement_status",
        "conflicts",
    )


def review_incidents(
    requests: DataFrame,
    facts: DataFrame,
    model: RiskModel,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the cell's severity and signal agreement at each request's `as_of`, dropping requests with no history."""
    history = filter_requested_cells(facts, requests).withColumn(
        "latest_share", F.col("internet_share")
    )
    if uses_day_features := model.feature_set == DAY_FEATURE_SET:
        history = with_day_features(history).withColumn(
            "risk_score", model.probability()
        )
    extra_columns = ["direction", "risk_score" if uses_day_features else "latest_share"]
    requested_hour = F.coalesce(hour_start("as_of"), get_latest_timestamp(facts))
    states = (
        with_point_in_time_profile(requests, with_anomaly_score(history), extra_columns)
        .select("request_id", "grid_id", "as_of", "past.*")
        .withColumns(
            {
                "is_current": F.col("ts") == requested_hour,
                "latest_activity": F.col("total_activity"),
            }
        )
    )
    return with_signal_assessment(
        states if uses_day_features else _with_profile_risk(states, model), limits
    ).select(
        "request_id",
        "grid_id",
        "risk_score",
        "direction",
        "rule_active",
        "severity",
        "agreement_status",
        "conflicts",
    )


def with_signal_assessment(
    states: DataFrame, limits: ActivityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add the risk level, overall `severity`, signal flags, agreement status and conflicts to risk-scored states."""
    level = F.col("risk_level")
    direction = F.col("direction")
    severity_rules = [
        (level == "CRITICAL", "CRITICAL"),
        ((level == "HIGH") | (direction == "HIGH"), "ELEVATED"),
    ]
    flags = {
        "model_elevated": is_true(level != "LOW"),
        "rule_active": F.col("is_current")
        & (F.col("latest_activity") >= limits.alert_floor),
        "stat_anomaly": direction != "NORMAL",
    }
    elevated, rule, anomaly = map(F.col, flags)
    agreements = [
        (elevated & anomaly, "AGREEMENT (ELEVATED)"),
        (~(elevated | rule | anomaly), "AGREEMENT (NORMAL)"),
    ]
    conflicts = [
        (anomaly & ~elevated, "ANOMALY_WITHOUT_MODEL"),
        (rule & ~elevated, "RULE_WITHOUT_MODEL"),
        (elevated & ~anomaly, "MODEL_WITHOUT_ANOMALY"),
    ]
    return (
        states.withColumn("risk_level", request_risk_level("risk_score"))
        .withColumns({"severity": first_match(severity_rules, "NORMAL"), **flags})
        .withColumn("agreement_status", first_match(agreements, "PARTIAL DISAGREEMENT"))
        .withColumn("conflicts", all_matches(conflicts))
    )


def build_evidence_package(
    facts: DataFrame, model: RiskModel, limit: int = 10
) -> DataFrame:
    """Return the latest hour's most anomalous cells with their profile quality and latest batch risk score.

    Ranking only needs rows for that hour of day, and features only need the top cells' history. Batch scores end at
    each cell's second-to-last row.
    """
    latest_ts = get_latest_timestamp(facts)
    candidates = with_anomaly_score(facts.filter(F.hour("ts") == F.hour(latest_ts)))
    candidates = candidates.filter(
        (F.col("ts") == latest_ts) & F.isnotnull("anomaly_score")
    )
    top_cells = F.broadcast(
        get_top_n(
            candidates, [round_score("anomaly_score").desc(), "grid_id"], limit
        ).select(
            "grid_id",
            "rank_no",
            *alias_columns(baseline="baseline_value", score="anomaly_score"),
        )
    )
    risk = F.when(F.col("has_history"), 100 * model.probability())
    history = with_six_hour_features(facts.join(top_cells, "grid_id"))
    return latest_rows_with_profile(
        history.withColumn("risk_score", F.lag(risk).over(cell_time_window()))
    ).select(
        "rank_no",
        "grid_id",
        "ts",
        "total_activity",
        "baseline",
        "score",
        "avg_activity",
        "data_quality_status",
        "risk_score",
    )


def build_cell_narratives(states: DataFrame) -> DataFrame:
    """Build a four-part narrative for each cell: severity, facts, interpretation and next checks.

    The facts quote only measured values, and the interpretation is always worded as a possibility. Activity is
    unitless and does not measure capacity, so the text never mentions units or capacity.
    """
    direction = F.col("direction")
    severity = F.col("severity")
    growth = F.col("activity_growth")
    unscored = F.isnull("anomaly_score")
    partial_profile = F.col("data_quality_status") != "VALID"
    stale = ~F.col("is_current")
    always = F.lit(True)
    sections = {
        "facts": [
            (
                always,
                concat_text(
                    "At ",
                    F.col("latest_ts"),
                    " activity was ",
                    number_text("latest_activity"),
                    ".",
                ),
            ),
            (
                always,
                concat_text(
                    "Its median for that hour of day is ",
                    number_text("baseline_value"),
                    ".",
                ),
            ),
            (
                ~unscored,
                concat_text(
                    "That is a change of ", number_text("anomaly_score", 1), "%."
                ),
            ),
            (
                always,
                concat_text("Recent growth is ", number_text(100 * growth, 1), "%."),
            ),
            (
                always,
                concat_text(
                    "The recent peak is ",
                    number_text("peak_ratio", 2),
                    " times the mean.",
                ),
            ),
            (
                always,
                concat_text(
                    "Internet makes up ",
                    number_text(100 * F.col("internet_share"), 1),
                    "% of activity.",
                ),
            ),
        ],
        "interpretation": [
            (
                unscored,
                "With a zero baseline there is no anomaly_score, so the hour may or may not be unusual.",
            ),
            (
                ~unscored & (direction == "NORMAL"),
                "The cell may simply be following its usual rhythm.",
            ),
            (
                (direction == "HIGH") & (growth > 0),
                "The rise may be part of a longer build-up, such as a gathering.",
            ),
            (
                (direction == "HIGH") & (growth <= 0),
                "The rise may be a short burst, as activity has not been growing.",
            ),
            (
                direction == "LOW",
                "The drop may come from fewer people in the area or from records that are missing.",
            ),
            (partial_profile, "The profile rests on few rows and may mislead."),
        ],
        "next_checks": [
            (stale, "Find out why the cell has no row for the latest hour."),
            (unscored, "Check whether the cell is expected to be idle at this hour."),
            (
                direction == "HIGH",
                "Compare the adjacent cells to tell a local rise from a regional one.",
            ),
            (
                direction == "LOW",
                "Confirm that all of the hour's files were loaded, then check the site's alarms.",
            ),
            (severity == "HIGH", "Look for events or maintenance in the area."),
            (always, "Look at the cell again after the next load."),
        ],
    }
    narrative = concat_text(
        "Severity: ",
        severity,
        "\nFacts: ",
        F.col("facts"),
        "\nInterpretation: ",
        F.col("interpretation"),
        "\nNext checks: ",
        F.col("next_checks"),
    )
    return (
        states.withColumn(
            "severity", classify_anomaly_severity("anomaly_score", direction)
        )
        .withColumns(
            {
                name: F.array_join(all_matches(rules), " ")
                for name, rules in sections.items()
            }
        )
        .select(
            "grid_id", "latest_ts", "severity", *sections, narrative.alias("narrative")
        )
    )
