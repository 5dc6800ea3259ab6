"""Features that describe a cell's recent activity.

The three feature sets share column names but not definitions, so a model only works with the set it was trained on.

=================  =========================  ========================  ===============================
feature            profile (up to 24 rows)    day (24 rows)             six-hour (6 rows)
=================  =========================  ========================  ===============================
activity_growth    relative to older half     relative to prior 24      difference from prior 6
variability        population stddev / mean   sample stddev             sample stddev
internet share     ratio of the sums          current row's share       mean of the shares
=================  =========================  ========================  ===============================

No feature window extends past the current row, which prevents data leakage. Window sizes are in rows, not hours.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.functions.measures import internet_share
from celltide.functions.times import hours_between, timestamp_literal
from celltide.operators.hourly import get_latest_timestamp
from celltide.operators.series import RECENT_ROWS, cell_time_window, get_recent_rows
from celltide.plans.as_of import AS_OF_KEY, as_of_join
from celltide.plans.joins import LeftJoinType
from celltide.plans.percentiles import compute_exact_percentiles
from celltide.plans.scratch import materialize
from celltide.schemas import CELL_HOUR_KEY, DAY_FEATURES, SIX_HOUR_FEATURES

# Added to the profile's denominators to avoid division by zero for idle cells.
EPSILON = 0.00001

# A profile built from at least this many rows is VALID.
VALID_FROM_ROWS = 20

# Window sizes, in rows, for the day and six-hour features. Growth needs two consecutive windows.
DAY_SPAN = 24
SHORT_SPAN = 6

PROFILE_COLUMNS = [*DAY_FEATURES, "data_quality_status"]


def _profile_aggregates(place: Column, count: Column, internet: Column) -> list[Column]:
    """Build the profile aggregates for a group of `count` rows. `place` is the 1-based row position, oldest first."""
    activity = F.col("total_activity")
    is_older = 2 * place <= count
    mean, total = F.avg(activity), F.sum(activity)
    older_mean = F.avg(F.when(is_older, activity))
    newer_mean = F.avg(F.when(~is_older, activity))
    return alias_columns(
        avg_activity=mean,
        activity_growth=F.coalesce(
            (newer_mean - older_mean) / (older_mean + EPSILON), F.lit(0.0)
        ),
        active_hours=F.count_if(activity > 0).cast("int"),
        peak_ratio=F.max(activity) / (mean + EPSILON),
        variability=F.stddev_pop(activity) / (mean + EPSILON),
        internet_share=F.when(total > 0, internet / (total + EPSILON)).otherwise(0.0),
        data_quality_status=F.when(F.count("*") >= VALID_FROM_ROWS, "VALID").otherwise(
            "PARTIAL"
        ),
    )


def latest_rows_with_profile(facts: DataFrame) -> DataFrame:
    """Return each cell's latest row with its profile. Profile columns replace input columns of the same name."""
    count = F.col("recent_count")
    latest_values = [
        F.max_by(name, "ts").alias(name)
        for name in facts.drop("grid_id", *PROFILE_COLUMNS).columns
    ]
    return (
        get_recent_rows(facts)
        .withColumn("recent_count", F.count("*").over(W.partitionBy("grid_id")))
        .groupBy("grid_id")
        .agg(
            *latest_values,
            *_profile_aggregates(
                count - F.col("age") + 1, count, F.sum("internet_activity")
            ),
        )
    )


def current_profiles(facts: DataFrame) -> DataFrame:
    """Return one profile per cell, with `feature_timestamp` set to the latest timestamp in the whole table."""
    return latest_rows_with_profile(facts).select(
        "grid_id",
        get_latest_timestamp(facts).alias("feature_timestamp"),
        *PROFILE_COLUMNS,
    )


def filter_requested_cells(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter `facts` to the cells that appear in `requests`."""
    return facts.join(requests.select("grid_id").distinct(), "grid_id", "left_semi")


def with_point_in_time_profile(
    requests: DataFrame,
    facts: DataFrame,
    extra_columns: Sequence[str] = (),
    how: LeftJoinType = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add a `past` struct with the profile at `as_of` and the matched row's timestamp, activity and `extra_columns`.

    Window values are collected for every row, but features are only computed for the requested timestamps.
    """

    def compute_profiles(timeline: DataFrame) -> DataFrame:
        window = (
            W.partitionBy("grid_id").orderBy("row_no").rangeBetween(1 - RECENT_ROWS, 0)
        )
        window_columns = {
            "run": F.collect_list("total_activity").over(window),
            "internet": F.sum("internet_activity").over(window),
        }
        return (
            timeline.withColumns(window_columns)
            .filter("is_question")
            .select(
                *AS_OF_KEY,
                "last_row",
                *window_columns,
                F.posexplode("run").alias("index", "total_activity"),
            )
            .groupBy(*AS_OF_KEY, "last_row")
            .agg(
                *_profile_aggregates(
                    F.col("index") + 1, F.array_size("run"), F.max("internet")
                )
            )
            .select(*AS_OF_KEY, "last_row.*", *PROFILE_COLUMNS)
        )

    history = facts.select(
        *CELL_HOUR_KEY, "total_activity", "internet_activity", *extra_columns
    )
    return as_of_join(requests, history, "past", how, compute_profiles, counted)


def profiles_as_of(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the point-in-time profile for each request. Requests with no facts up to their `as_of` are dropped."""
    return with_point_in_time_profile(
        requests, filter_requested_cells(facts, requests)
    ).select(
        "request_id",
        "grid_id",
        F.col("past.ts").alias("feature_timestamp"),
        *[f"past.{name}" for name in PROFILE_COLUMNS],
    )


def profile_freshness(facts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the hours from each cell's latest row to `now`, and whether the cell has enough rows for a valid profile.

    `now` defaults to the latest timestamp in the whole table.
    """
    reference_time = (
        get_latest_timestamp(facts) if now is None else timestamp_literal(now)
    )
    return (
        facts.groupBy("grid_id")
        .agg(
            *alias_columns(
                last_ts=F.max("ts"), has_enough_rows=F.count("*") >= VALID_FROM_ROWS
            )
        )
        .withColumn("freshness_hours", hours_between("last_ts", reference_time))
    )


def _trailing(rows: int, skip: int = 0) -> WindowSpec:
    """Return a per-cell trailing window of size `rows` that ends `skip` rows before the current row."""
    return cell_time_window().rowsBetween(1 - rows - skip, -skip)


def _with_rolling_statistics(
    facts: DataFrame, rows: int, **extra_columns: Column
) -> DataFrame:
    activity = F.col("total_activity")
    window = _trailing(rows)
    return facts.withColumns(
        {
            "row_no": F.row_number().over(cell_time_window()),
            "avg_activity": F.avg(activity).over(window),
            "active_hours": F.count_if(activity > 0).over(window).cast("int"),
            "_peak": F.max(activity).over(window),
            **extra_columns,
        }
    )


def with_day_features(facts: DataFrame) -> DataFrame:
    """Add the 24-row features (null until the window is full) and the next row's activity, used to derive labels."""
    activity = F.col("total_activity")
    mean = F.col("avg_activity")
    prior_mean = F.col("_earlier")
    rolling_stats = _with_rolling_statistics(
        facts,
        DAY_SPAN,
        variability=F.stddev_samp(activity).over(_trailing(DAY_SPAN)),
        next_total_activity=F.lead(activity).over(cell_time_window()),
    ).withColumn("_earlier", F.lag(mean, DAY_SPAN).over(cell_time_window()))
    has_full_window = F.col("row_no") >= DAY_SPAN
    return rolling_stats.withColumns(
        {
            **{
                name: F.when(has_full_window, F.col(name))
                for name in ("avg_activity", "active_hours", "variability")
            },
            "peak_ratio": F.when(has_full_window, F.try_divide("_peak", mean)),
            "activity_growth": F.when(
                F.col("row_no") >= 2 * DAY_SPAN,
                F.try_divide(mean - prior_mean, prior_mean),
            ),
            "internet_share": internet_share(style="null_if_idle"),
        }
    ).drop("row_no", "_peak", "_earlier")


def day_features(facts: DataFrame) -> DataFrame:
    """Return the 24-row features for every fact row."""
    return with_day_features(facts).select(
        "grid_id",
        F.col("ts").alias("feature_timestamp"),
        *DAY_FEATURES,
        "next_total_activity",
    )


def latest_day_features(facts: DataFrame) -> DataFrame:
    """Return each cell's latest 24-row features. Tasks prune rows outside the last two windows before the shuffle."""
    return (
        with_day_features(get_recent_rows(facts, 2 * DAY_SPAN))
        .filter("age = 1")
        .select(*CELL_HOUR_KEY, *DAY_FEATURES)
    )


def with_six_hour_features(facts: DataFrame) -> DataFrame:
    """Add the six-row features and the next row's activity. They are only meaningful where `has_history` is true."""
    activity = F.col("total_activity")
    rolling_stats = _with_rolling_statistics(
        facts,
        SHORT_SPAN,
        variability=F.stddev_samp(activity).over(_trailing(SHORT_SPAN)),
        internet_share_avg=F.avg("internet_share").over(_trailing(SHORT_SPAN)),
        _earlier=F.avg(activity).over(_trailing(SHORT_SPAN, skip=SHORT_SPAN)),
        next_total_activity=F.lead(activity).over(cell_time_window()),
    )
    return rolling_stats.withColumns(
        {
            "has_history": F.col("row_no") >= 2 * SHORT_SPAN,
            "activity_growth": F.col("avg_activity") - F.col("_earlier"),
            "peak_ratio": F.try_divide("_peak", "avg_activity"),
        }
    ).drop("row_no", "_peak", "_earlier")


def six_hour_features(facts: DataFrame) -> DataFrame:
    """Return the six-row features from each cell's twelfth row onward."""
    return (
        with_six_hour_features(facts)
        .filter("has_history")
        .select(
            "grid_id",
            F.col("ts").alias("feature_timestamp"),
            *SIX_HOUR_FEATURES,
            "next_total_activity",
        )
    )


def training_table(facts: DataFrame) -> DataFrame:
    """Return the six-row features for rows with a non-null `next_total_activity`."""
    return six_hour_features(facts).filter(F.isnotnull("next_total_activity"))


def count_invalid_values(
    features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Count the missing (null or NaN) values and the infinite values of each feature."""

    def build_counts(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double")
        return {
            "null_count": F.count_if(value.isNull() | F.isnan(value)),
            "infinite_count": F.count_if(F.abs(value) == float("inf")),
        }

    return _aggregate_per_feature(features, feature_names, build_counts)


def describe_features(
    features: DataFrame, feature_names: Sequence[str] = SIX_HOUR_FEATURES
) -> DataFrame:
    """Return each feature's counts, mean, sample standard deviation, min, max and exact quartiles."""

    def build_statistics(name: str) -> dict[str, Column]:
        return {
            "value_count": F.count(name),
            "null_count": F.count_if(F.isnull(name)),
            "mean_value": F.avg(name),
            "std_value": F.stddev_samp(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }

    materialized = materialize(
        features.select([F.col(name).cast("double") for name in feature_names])
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    unpivoted = materialized.unpivot([], list(feature_names), "feature_name", "value")
    summary = _aggregate_per_feature(materialized, feature_names, build_statistics)
    quartile_values = compute_exact_percentiles(
        unpivoted, "value", quartiles, ["feature_name"]
    )
    return summary.join(quartile_values, "feature_name", "left").select(
        *summary.drop("max_value").columns, *quartiles, "max_value"
    )


def target_correlations(
    features: DataFrame,
    feature_names: Sequence[str] = SIX_HOUR_FEATURES,
    target: str = "next_total_activity",
) -> DataFrame:
    """Return each feature's Pearson correlation with `target` over non-null pairs, or null if either is constant."""

    def build_correlation(name: str) -> dict[str, Column]:
        both_non_null = F.isnotnull(name) & F.isnotnull(target)
        x = F.when(both_non_null, F.col(name))
        y = F.when(both_non_null, F.col(target))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return {
            "pair_count": F.count(x),
            "correlation": F.when(both_vary, _pearson(x, y)),
        }

    return _aggregate_per_feature(features, feature_names, build_correlation)


def _pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant column, where `corr` would fail in ANSI mode."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _aggregate_per_feature(
    features: DataFrame,
    feature_names: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Evaluate `build_aggregates(name)` for all features in one pass, returning one row each even for empty input."""
    structs = [
        F.struct(*alias_columns(feature_name=F.lit(name), **build_aggregates(name)))
        for name in feature_names
    ]
    return features.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
