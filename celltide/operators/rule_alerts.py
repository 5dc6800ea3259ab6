"""Rule-based alerts that compare a cell's hourly activity with its own daily baseline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import is_true, alias_columns
from celltide.functions.measures import settled
from celltide.functions.text import all_matches, number_text, concat_text
from celltide.operators.series import cell_time_window
from celltide.plans.percentiles import compute_exact_percentiles
from celltide.plans.ranking import get_top_n
from celltide.plans.scratch import materialize


@dataclass(frozen=True)
class AlertRules:
    """Threshold multipliers for each alert rule, and the percentile below which low-activity cells are skipped."""

    high_factor: float = 1.5
    spike_factor: float = 1.5
    drop_factor: float = 0.5
    floor_percentile: float = 0.25


DEFAULT_RULES = AlertRules()


def _cell_day_window() -> WindowSpec:
    return W.partitionBy("grid_id", "activity_date")


def activity_floors(facts: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Compute each date's minimum daily total for alert eligibility, as an exact percentile of all cells' totals."""
    daily_totals_df = facts.groupBy(
        F.to_date("ts").alias("activity_date"), "grid_id"
    ).agg(settled(F.sum("total_activity")).alias("day_total"))
    percentiles = {"activity_floor": rules.floor_percentile}
    return compute_exact_percentiles(
        materialize(daily_totals_df.drop("grid_id")),
        "day_total",
        percentiles,
        ["activity_date"],
    )


def leave_one_out_median(excluded: Column, sorted_values: Column) -> Column:
    """Return the median of a sorted array after removing one occurrence of `excluded`, or null if no values remain."""

    def get_remaining(index: Column) -> Column:
        return F.when(
            F.get(sorted_values, index) < excluded, F.get(sorted_values, index)
        ).otherwise(F.get(sorted_values, index + 1))

    num_remaining = F.array_size(sorted_values) - 1
    return F.when(
        num_remaining > 0,
        (
            get_remaining(F.shiftright(num_remaining - 1, 1))
            + get_remaining(F.shiftright(num_remaining, 1))
        )
        / 2,
    )


def evaluate_alert_rules(
    facts: DataFrame, floors_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return each fact row with its comparison values and a `fired` array of the rules it triggers.

    The baseline is the median of the cell's other hours on the same date. A rule does not fire if its comparison value
    is null or zero, or if the cell's daily total is below the activity floor.
    """
    current = F.col("total_activity")
    baseline = F.col("baseline_activity")
    previous = F.col("previous_activity")
    is_eligible = F.col("is_eligible")
    fired_rules = all_matches(
        [
            (
                is_eligible
                & (baseline > 0)
                & (current >= rules.high_factor * baseline),
                "HIGH_ACTIVITY",
            ),
            (
                is_eligible
                & (previous > 0)
                & (current >= rules.spike_factor * previous),
                "ACTIVITY_SPIKE",
            ),
            (
                is_eligible
                & (baseline > 0)
                & (current <= rules.drop_factor * baseline),
                "ACTIVITY_DROP",
            ),
        ]
    )
    daily_floors_df = F.broadcast(floors_df)
    return (
        facts.select(
            "grid_id",
            "ts",
            "total_activity",
            *alias_columns(
                activity_date=F.to_date("ts"),
                previous_activity=F.lag(current).over(cell_time_window()),
            ),
        )
        .withColumns(
            {
                "day": F.collect_list(current).over(_cell_day_window()),
                "day_total": F.sum(current).over(_cell_day_window()),
            }
        )
        .withColumn("day", F.sort_array("day"))
        .withColumn("baseline_activity", leave_one_out_median(current, F.col("day")))
        .join(daily_floors_df, "activity_date")
        .withColumn("is_eligible", settled("day_total") >= F.col("activity_floor"))
        .withColumn("fired", fired_rules)
        .drop("day", "day_total")
    )


def explode_alerts(evaluated_df: DataFrame) -> DataFrame:
    """Return one row per cell-hour and triggered rule, with a `reason` message stating the compared values."""
    alert_type = F.col("alert_type")
    direction = F.when(alert_type == "ACTIVITY_DROP", "below").otherwise("above")
    previous_text = concat_text(
        "the preceding hour's ", number_text("previous_activity")
    )
    median_text = concat_text(
        "the median of the day's other hours, ", number_text("baseline_activity")
    )
    comparison_text = F.when(alert_type == "ACTIVITY_SPIKE", previous_text).otherwise(
        median_text
    )
    return evaluated_df.withColumn("alert_type", F.explode("fired")).select(
        "grid_id",
        "ts",
        "alert_type",
        F.col("total_activity").alias("current_activity"),
        "baseline_activity",
        "previous_activity",
        concat_text(
            "Activity of ",
            number_text("total_activity"),
            " is far ",
            direction,
            " ",
            comparison_text,
            ".",
        ).alias("reason"),
    )


def count_daily_alerts(evaluated_df: DataFrame) -> DataFrame:
    """Count alerts by type for each date, and compute the share of cell-hours with at least one alert."""

    def count_alerts(alert_type: str) -> Column:
        return F.count_if(F.array_contains("fired", alert_type))

    alerted_hours = F.count_if(F.array_size("fired") > 0)
    return evaluated_df.groupBy("activity_date").agg(
        *alias_columns(
            activity_floor=F.max("activity_floor"),
            eligible_cells=F.count_distinct(
                F.when(F.col("is_eligible"), F.col("grid_id"))
            ),
            high_alerts=count_alerts("HIGH_ACTIVITY"),
            spike_alerts=count_alerts("ACTIVITY_SPIKE"),
            drop_alerts=count_alerts("ACTIVITY_DROP"),
            alerted_hours=alerted_hours,
            total_hours=F.count("*"),
            alerted_share=alerted_hours / F.count("*"),
        )
    )


def get_most_alerted_cells(evaluated_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cells by alert count."""
    num_alerts = F.array_size("fired")
    counts_df = evaluated_df.groupBy("grid_id").agg(
        *alias_columns(
            alert_count=F.sum(num_alerts), alerted_hours=F.count_if(num_alerts > 0)
        )
    )
    ranked_df = get_top_n(
        counts_df.filter("alert_count > 0"), [F.desc("alert_count"), "grid_id"], limit
    )
    return ranked_df.select("rank_no", *counts_df.columns)


def with_day_median_flag(
    facts: DataFrame, factor: float = DEFAULT_RULES.high_factor
) -> DataFrame:
    """Add the cell's `day_median` (including the current hour) and an `above_day_median` flag. No floor is applied."""
    median = F.col("day_median")
    return (
        facts.withColumn("activity_date", F.to_date("ts"))
        .withColumn("day_median", F.median("total_activity").over(_cell_day_window()))
        .withColumn(
            "above_day_median",
            is_true((median > 0) & (F.col("total_activity") >= factor * median)),
        )
    )


def filter_above_day_median(
    facts: DataFrame, factor: float = DEFAULT_RULES.high_factor
) -> DataFrame:
    """Return the cell-hours whose daily median is positive and whose activity is at least `factor` times that median."""
    return (
        with_day_median_flag(facts, factor)
        .filter("above_day_median")
        .select(
            "grid_id",
            "ts",
            "total_activity",
            *alias_columns(
                baseline_activity="day_median",
                activity_ratio=F.try_divide("total_activity", "day_median"),
            ),
        )
    )
