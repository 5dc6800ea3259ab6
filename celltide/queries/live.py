"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from celltide.functions.levels import DEFAULT_LIMITS
from celltide.queries.shared_sql import (
    ALERT_SEVERITY,
    ALERT_TYPE,
    BATCH_RISKS,
    HOURLY_SUMS,
    SCORE_AND_DIRECTION,
    SCORED_FACTS,
    VALID_ROWS,
    render_for_each,
)
from celltide.queries.support import load_batch_model, create_scratch_lake, read_facts
from celltide.schemas import FACT_MEASURES
from celltide.sources import tables
from celltide.sources.inputs import stream_input
from celltide.streaming.activity import start_activity_stream
from celltide.streaming.closing import start_closed_hours_stream
from celltide.streaming.risk import start_risk_stream

_SETTLED_HOURS = f"""{VALID_ROWS}, {HOURLY_SUMS},
settled AS (
    SELECT grid_id, ts, hour(ts) AS hour_of_day, round(total_activity, 4) AS total_activity,
        round(internet_activity, 4) AS internet_activity
    FROM hourly
)"""


def stream_hourly_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw activity stream into hourly totals per cell."""
    lake = create_scratch_lake(spark)
    start_activity_stream(
        lake, stream_input(spark, data_dir, "raw_activity")
    ).awaitTermination()
    return lake.read(tables.LIVE_HOURLY).drop("activity_date", "hour_of_day")


STREAM_HOURLY_GRID_ACTIVITY_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS} SELECT grid_id, ts, {render_for_each("{0}", FACT_MEASURES)}, record_count FROM hourly
"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for finalized hourly windows, where event time is at least two hours past the window end."""
    lake = create_scratch_lake(spark)
    start_closed_hours_stream(
        lake, stream_input(spark, data_dir, "raw_activity")
    ).awaitTermination()
    return lake.read(tables.CLOSED_HOURS).drop("activity_date", "hour_of_day")


STREAM_CLOSED_HOURS_SQL = f"""
{STREAM_HOURLY_GRID_ACTIVITY_SQL} WHERE ts + INTERVAL 3 HOUR <= (
    SELECT ts FROM (SELECT ts, sum(record_count) AS n FROM hourly GROUP BY ts)
    QUALIFY coalesce(lead(ts) OVER (ORDER BY ts) > ts + INTERVAL 6 HOUR, true)
        AND sum(n) OVER (ORDER BY ts DESC) - n <= sum(n) OVER (ORDER BY ts RANGE INTERVAL 2 HOUR PRECEDING)
    ORDER BY ts LIMIT 1
)
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixed-threshold alerts, raised and updated as each hour's records arrive."""
    lake = create_scratch_lake(spark)
    raw_stream = stream_input(spark, data_dir, "raw_activity")
    start_activity_stream(
        lake, raw_stream, alert_limits=DEFAULT_LIMITS
    ).awaitTermination()
    return lake.read(tables.LIVE_ALERTS).drop("activity_date")


STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {_SETTLED_HOURS}
SELECT grid_id, ts, total_activity, internet_activity, internet_activity / total_activity AS internet_share,
    {ALERT_TYPE} AS alert_type, {ALERT_SEVERITY} AS severity
FROM settled WHERE total_activity >= 300
"""


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming hourly activity for anomalies against static baselines from the warehouse."""
    lake = create_scratch_lake(spark)
    raw_stream = stream_input(spark, data_dir, "raw_activity")
    start_activity_stream(
        lake, raw_stream, history=read_facts(spark, data_dir)
    ).awaitTermination()
    return lake.read(tables.LIVE_SCORES).drop("deviation", "activity_date")


STREAM_ANOMALY_FLAGS_SQL = f"""
WITH {_SETTLED_HOURS}, {SCORED_FACTS}
SELECT grid_id, ts, total_activity AS current_value, baseline_value, {SCORE_AND_DIRECTION},
    direction <> 'NORMAL' AS anomaly_flag
FROM settled LEFT JOIN baselines USING (grid_id, hour_of_day)
"""


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell's next-hour risk with the saved six-hour model as hourly rows arrive."""
    lake = create_scratch_lake(spark)
    hourly_stream = stream_input(spark, data_dir, "warehouse_activity")
    start_risk_stream(
        lake, hourly_stream, load_batch_model(spark, data_dir)
    ).awaitTermination()
    return lake.read(tables.LIVE_RISK).drop("model_version", "activity_date")


STREAM_RISK_SCORING_SQL = f"""
WITH {BATCH_RISKS} SELECT grid_id, ts AS feature_timestamp, risk_score, risk_level FROM risks
"""
