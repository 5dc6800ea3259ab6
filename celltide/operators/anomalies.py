"""How far a cell's activity departs from what is usual for it at that hour of day."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import (
    ColumnOrName,
    as_column,
    count_or_zero,
    first_match,
    is_true,
    alias_columns,
)
from celltide.functions.levels import (
    ANOMALY_THRESHOLD,
    DEFAULT_LIMITS,
    SEVERE_ANOMALY,
    anomaly_direction,
)
from celltide.functions.measures import percent, percent_change, round_score
from celltide.functions.text import number_text, concat_text
from celltide.functions.times import timestamp_literal, time_key
from celltide.operators.hourly import between
from celltide.operators.series import repartition_by_cell, cell_time_window
from celltide.plans.ranking import get_top_n, get_top_n_per_group, global_window

BaselineMethod = Literal["median", "mean", "approx_median"]


def aggregate_baseline(
    value: ColumnOrName, method: BaselineMethod = "median"
) -> Column:
    """Aggregate: a group's baseline. The exact median holds the group's values, so it suits groups within one cell."""
    match method:
        case "median":
            return F.median(value)
        case "mean":
            return F.avg(value)
        case "approx_median":
            return F.percentile_approx(value, 0.5)
    raise ValueError(f"Unknown baseline method {method!r}")


def hour_baselines(facts: DataFrame) -> DataFrame:
    """Each cell's usual activity per hour of day, over all dates, as median and as mean."""
    # A median cannot shrink before the shuffle, and plain rows are cheaper to move than half-built medians.
    return (
        facts.withColumn("hour_of_day", F.hour("ts"))
        .repartition("grid_id", "hour_of_day")
        .groupBy("grid_id", "hour_of_day")
        .agg(
            *alias_columns(
                sample_count=F.count("*"),
                median_baseline=aggregate_baseline("total_activity", "median"),
                mean_baseline=aggregate_baseline("total_activity", "mean"),
            )
        )
    )


def with_score_against_baseline(
    rows: DataFrame,
    value: ColumnOrName = "total_activity",
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compare a value with the rows' `baseline_value`. A missing or zero baseline gives no score and no flag."""
    baseline = F.col("baseline_value")
    return (
        rows.withColumns(
            {
                "deviation": as_column(value) - baseline,
                "anomaly_score": percent_change(value, baseline),
            }
        )
        .withColumn("direction", anomaly_direction("anomaly_score", threshold))
        .withColumn("anomaly_flag", F.col("direction") != "NORMAL")
    )


def with_anomaly_score(
    facts: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    method: BaselineMethod = "median",
) -> DataFrame:
    """Score every fact against all of its cell's facts with the same hour of day, itself and later ones included."""
    baseline = aggregate_baseline("total_activity", method).over(
        W.partitionBy("grid_id", F.hour("ts"))
    )
    return with_score_against_baseline(
        facts.withColumn("baseline_value", baseline), threshold=threshold
    )


def anomaly_scores(
    facts: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    method: BaselineMethod = "median",
) -> DataFrame:
    """The score table: one row per fact, with a sentence that explains it."""
    direction = F.col("direction")
    relation = first_match(
        [(direction == "HIGH", "above"), (direction == "LOW", "below")],
        "within the range of",
    )
    caveat = F.when(
        F.isnull("anomaly_score"), "; a zero baseline gives no score."
    ).otherwise(".")
    reason = concat_text(
        "Activity of ",
        number_text("total_activity"),
        " is ",
        relation,
        " its baseline of ",
        number_text("baseline_value"),
        caveat,
    )
    return with_anomaly_score(facts, threshold, method).select(
        "grid_id",
        *alias_columns(feature_timestamp="ts", current_value="total_activity"),
        "baseline_value",
        "deviation",
        "anomaly_score",
        "direction",
        "anomaly_flag",
        reason.alias("reason"),
    )


def direction_stats(scores: DataFrame) -> DataFrame:
    """How often and how strongly activity is above, below and within its baseline."""
    return (
        scores.groupBy("direction")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                cell_count=F.count_distinct("grid_id"),
                unscored_rows=F.count_if(F.isnull("anomaly_score")),
                mean_score=F.avg("anomaly_score"),
                min_score=F.min("anomaly_score"),
                max_score=F.max("anomaly_score"),
            )
        )
        .select(
            "direction",
            "row_count",
            percent("row_count", F.sum("row_count").over(global_window())).alias(
                "row_pct"
            ),
            "cell_count",
            "unscored_rows",
            "mean_score",
            "min_score",
            "max_score",
        )
    )


def incident_history(
    facts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Every flagged hour with its incident: the run of the cell's successive rows that have the same alert type.

    The next row of another kind resolves an incident; missing hours don't. Its id is its cell and first hour, so reruns
    keep it. An hour is CRITICAL if its score is severe, else INFO if it opens the incident and WARNING if that lasts.
    """
    direction = F.col("direction")
    kind = F.col("alert_type")
    timeline = cell_time_window()
    kinds = {
        "Zero Activity": ((direction == "LOW") & (F.col("total_activity") == 0), 0.0),
        "Sudden Drop": (direction == "LOW", 1 - threshold / 100),
        "Surge": (direction == "HIGH", 1 + threshold / 100),
    }
    # Newest first, so that the frame grows; one that shrinks would be summed anew for every row.
    later_rows = (
        W.partitionBy("grid_id")
        .orderBy(F.desc("ts"))
        .rowsBetween(W.unboundedPreceding, -1)
    )
    severities = [
        (F.abs("anomaly_score") >= SEVERE_ANOMALY, "CRITICAL"),
        (F.col("ts") > F.col("opened_at"), "WARNING"),
    ]
    factor = first_match((kind == name, factor) for name, (_, factor) in kinds.items())
    return (
        with_anomaly_score(repartition_by_cell(facts), threshold)
        .withColumn(
            "alert_type",
            first_match((applies, name) for name, (applies, _) in kinds.items()),
        )
        .withColumn(
            "turn", F.when(~F.equal_null(kind, F.lag(kind).over(timeline)), F.col("ts"))
        )
        .withColumns(
            {
                "opened_at": F.max("turn").over(timeline),
                "resolved_at": F.min("turn").over(later_rows),
            }
        )
        .filter(kind.isNotNull())
        .select(
            concat_text(F.col("grid_id"), "-", time_key("opened_at")).alias("alert_id"),
            "grid_id",
            "ts",
            "alert_type",
            *alias_columns(
                severity=first_match(severities, "INFO"),
                metric_name=F.lit("total_activity"),
                observed_value="total_activity",
                threshold_value=F.col("baseline_value") * factor,
            ),
            "opened_at",
            "resolved_at",
            F.when(F.isnull("resolved_at"), "OPEN")
            .otherwise("RESOLVED")
            .alias("status"),
        )
    )


def top_activity_increases(
    scores: DataFrame,
    limit: int = 10,
    as_of: datetime | None = None,
    direction: str | None = "HIGH",
) -> DataFrame:
    """The highest scores up to `as_of` that have the given direction, or any but LOW if none is given."""
    wanted = (
        F.col("direction") == direction.strip().upper()
        if direction
        else F.col("direction") != "LOW"
    )
    if as_of is not None:
        scores = between(scores, end=timestamp_literal(as_of), time="feature_timestamp")
    order = [round_score("anomaly_score").desc(), "grid_id", "feature_timestamp"]
    return get_top_n(scores.filter(wanted), order, limit).select(
        "rank_no",
        "grid_id",
        "feature_timestamp",
        *alias_columns(
            current_activity="current_value",
            baseline_activity="baseline_value",
            absolute_delta="deviation",
            pct_increase="anomaly_score",
        ),
    )


def top_surges(scores: DataFrame, per_cell: int = 3) -> DataFrame:
    """Each cell's highest scores, whatever their direction."""
    scored = scores.filter(F.isnotnull("anomaly_score"))
    order = [round_score("anomaly_score").desc(), "feature_timestamp"]
    return get_top_n_per_group(scored, ["grid_id"], order, per_cell).select(
        "grid_id",
        "rank_no",
        "feature_timestamp",
        "current_value",
        "baseline_value",
        "anomaly_score",
        "direction",
    )


def threshold_sweep(
    scores: DataFrame,
    thresholds: Sequence[float] = (ANOMALY_THRESHOLD, 40),
    top: int = 20,
    rule_floor: float = DEFAULT_LIMITS.alert_floor,
) -> DataFrame:
    """What each threshold would flag, against the first one and against the fixed alert rule in the latest hour.

    All thresholds are counted in one pass. Every threshold's top list is the start of the same ranking, so two lists
    share as many cells as the shorter one has, and nothing needs sorting.
    """
    reached = F.array(
        *[is_true(F.col("anomaly_score") >= threshold) for threshold in thresholds]
    )
    is_latest = F.col("is_latest")
    rule = F.col("rule")

    def rows_where(condition: Column) -> Column:
        return count_or_zero(F.sum(F.when(condition, F.col("count"))))

    def outcome(place: int) -> Column:
        flagged = F.col("reached")[place]
        flagged_now = F.col("reached")[0]
        return F.struct(
            *alias_columns(
                threshold=F.lit(thresholds[place]),
                flagged_rows=rows_where(flagged),
                change_pct=percent_change(rows_where(flagged), rows_where(flagged_now)),
                flagged_latest=rows_where(is_latest & flagged),
                both_active=rows_where(is_latest & flagged & rule),
                both_normal=rows_where(is_latest & ~flagged & ~rule),
                rule_only=rows_where(is_latest & ~flagged & rule),
                anomaly_only=rows_where(is_latest & flagged & ~rule),
                agreement_pct=percent(
                    rows_where(is_latest & (flagged == rule)), rows_where(is_latest)
                ),
                retained_in_top=F.least(
                    rows_where(is_latest & flagged & flagged_now), F.lit(top)
                ),
            )
        )

    return (
        scores.groupBy(
            "feature_timestamp",
            *alias_columns(reached=reached, rule=F.col("current_value") >= rule_floor),
        )
        .count()
        .withColumn(
            "is_latest",
            F.col("feature_timestamp")
            == F.max("feature_timestamp").over(global_window()),
        )
        .agg(F.array(*map(outcome, range(len(thresholds)))).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
