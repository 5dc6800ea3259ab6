"""Queries for feature engineering and feature profiling."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.features import (
    rebuild_training_features,
    refresh_feature_store,
    update_day_features,
)
from celltide.operators import features
from celltide.queries.shared_sql import (
    CELL_PROFILES,
    LATEST_TS,
    REQUEST_PROFILES,
    SIX_HOUR_ROWS,
    render_for_each,
)
from celltide.queries.support import create_scratch_lake, read_facts
from celltide.schemas import SHAPE_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from celltide.sources.inputs import read_input

_PROFILE_COLUMNS = f"{render_for_each('{0}', SHAPE_FEATURES)}, profile_share AS internet_share, data_quality_status"

_TRAINING_ROWS = f"{SIX_HOUR_ROWS}, training AS (FROM six_hour WHERE next_total_activity IS NOT NULL)"


def grid_feature_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the feature store: one profile per cell, computed from its latest 24 rows."""
    lake = create_scratch_lake(spark)
    refresh_feature_store(lake, read_facts(spark, data_dir))
    return lake.read(tables.FEATURE_STORE)


GRID_FEATURE_STORE_REFRESH_SQL = f"""
WITH {CELL_PROFILES} SELECT grid_id, {LATEST_TS} AS feature_timestamp, {_PROFILE_COLUMNS} FROM profiles
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell profile for each queued request as of the requested time."""
    return features.profiles_as_of(
        read_input(spark, data_dir, "risk_requests"), read_facts(spark, data_dir)
    )


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {REQUEST_PROFILES} SELECT request_id, grid_id, last_ts AS feature_timestamp, {_PROFILE_COLUMNS} FROM profiles
"""


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's lag behind the latest warehouse timestamp, and whether it has enough rows for its profile."""
    return features.profile_freshness(read_facts(spark, data_dir))


FEATURE_FRESHNESS_SQL = f"""
SELECT grid_id, max(ts) AS last_ts, count(*) >= 20 AS has_enough_rows,
    date_diff('second', max(ts), {LATEST_TS}) / 3600 AS freshness_hours
FROM warehouse_activity GROUP BY grid_id
"""


def rolling_features_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 24-row rolling window features for every cell and hour."""
    lake = create_scratch_lake(spark)
    update_day_features(lake, read_facts(spark, data_dir))
    return lake.read(tables.DAY_FEATURE_HISTORY).drop("activity_date")


ROLLING_FEATURES_24H_SQL = """
WITH spans AS (
    SELECT *, if(count(*) OVER span = 24, list(total_activity) OVER span, NULL) AS xs
    FROM warehouse_activity WINDOW span AS (PARTITION BY grid_id ORDER BY ts ROWS 23 PRECEDING)
)
SELECT grid_id, ts AS feature_timestamp, list_avg(xs) AS avg_activity,
    list_avg(xs) / nullif(lag(list_avg(xs), 24) OVER (PARTITION BY grid_id ORDER BY ts), 0) - 1 AS activity_growth,
    len([x FOR x IN xs IF x > 0])::INT AS active_hours, list_max(xs) / nullif(list_avg(xs), 0) AS peak_ratio,
    list_stddev_samp(xs) AS variability, internet_activity / nullif(total_activity, 0) AS internet_share
FROM spans
"""


def training_features_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the risk model's training table: six-row window features with the next row's activity."""
    lake = create_scratch_lake(spark)
    rebuild_training_features(lake, read_facts(spark, data_dir))
    return lake.read(tables.TRAINING_FEATURES)


TRAINING_FEATURES_6H_SQL = (
    f"WITH {_TRAINING_ROWS} SELECT * RENAME (ts AS feature_timestamp) FROM training"
)


def feature_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each model feature, including range, quartiles and null count."""
    return features.describe_features(
        features.training_table(read_facts(spark, data_dir))
    )


_FEATURE_STATISTICS = """
SELECT '{0}' AS feature_name, count({0}) AS value_count, count(*) - count({0}) AS null_count, avg({0}) AS mean_value,
    stddev_samp({0}) AS std_value, min({0})::DOUBLE AS min_value, quantile_cont({0}::DOUBLE, 0.25) AS p25,
    quantile_cont({0}::DOUBLE, 0.5) AS p50, quantile_cont({0}::DOUBLE, 0.75) AS p75, max({0})::DOUBLE AS max_value
FROM training
"""

FEATURE_HEALTH_PROFILE_SQL = f"WITH {_TRAINING_ROWS} {render_for_each(_FEATURE_STATISTICS, SIX_HOUR_FEATURES, 'UNION ALL')}"


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each model feature and the target (the next row's activity)."""
    return features.target_correlations(
        features.training_table(read_facts(spark, data_dir))
    )


_FEATURE_CORRELATION = """
SELECT '{0}' AS feature_name, count(*) AS pair_count,
    if(count(DISTINCT {0}) > 1 AND count(DISTINCT next_total_activity) > 1, corr({0}, next_total_activity), NULL)
        AS correlation
FROM training WHERE {0} IS NOT NULL
"""

FEATURE_TARGET_CORRELATION_SQL = f"WITH {_TRAINING_ROWS} {render_for_each(_FEATURE_CORRELATION, SIX_HOUR_FEATURES, 'UNION ALL')}"
