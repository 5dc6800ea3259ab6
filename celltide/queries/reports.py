"""Summary and lookup queries over warehouse activity."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.reports import (
    publish_daily_hotspots,
    publish_daily_summary,
    publish_dashboard,
)
from celltide.operators import series, summaries
from celltide.operators.estimates import activity_percentiles
from celltide.queries.support import read_cell_ids, create_scratch_lake, read_facts
from celltide.sources.inputs import read_input


def daily_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily summary per cell: totals by service, peak hour and dominant service."""
    return publish_daily_summary(
        create_scratch_lake(spark), read_facts(spark, data_dir)
    )


DAILY_GRID_SUMMARY_SQL = """
SELECT *, coalesce(100 * total_internet / nullif(daily_total_activity, 0), 0) AS internet_share_pct,
    CASE WHEN round(total_sms, 4) >= round(greatest(total_calls, total_internet), 4) THEN 'sms'
        WHEN round(total_calls, 4) >= round(total_internet, 4) THEN 'calls' ELSE 'internet' END AS dominant_service
FROM (
    SELECT ts::DATE AS activity_date, grid_id, sum(total_activity) AS daily_total_activity, sum(total_sms) AS total_sms,
        sum(total_calls) AS total_calls, sum(internet_activity) AS total_internet,
        avg(total_activity) AS avg_hourly_activity, first(hour(ts) ORDER BY total_activity DESC, ts)::INT AS peak_hour,
        max(total_activity) AS peak_hour_activity
    FROM warehouse_activity GROUP BY ALL
)
"""


def daily_hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each date's ten busiest cells, with activity z-scores and a persistent hotspot flag."""
    return publish_daily_hotspots(
        create_scratch_lake(spark), read_facts(spark, data_dir)
    )


DAILY_HOTSPOT_RANKING_SQL = """
WITH daily AS (
    SELECT ts::DATE AS activity_date, grid_id, round(sum(total_activity), 4) AS total_activity
    FROM warehouse_activity GROUP BY ALL
),
ranked AS (
    SELECT activity_date, (row_number() OVER (one_date ORDER BY total_activity DESC, grid_id))::INT AS rank_no,
        grid_id, total_activity,
        if(min(total_activity) OVER one_date = max(total_activity) OVER one_date, NULL,
            (total_activity - avg(total_activity) OVER one_date) / stddev_samp(total_activity) OVER one_date
        ) AS activity_zscore
    FROM daily WINDOW one_date AS (PARTITION BY activity_date) QUALIFY rank_no <= 10
)
SELECT *, count(*) OVER (PARTITION BY grid_id) AS days_ranked,
    days_ranked >= greatest(2, (SELECT count(DISTINCT activity_date) FROM daily) / 2) AS is_persistent_hotspot
FROM ranked
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network activity by hour of day and flag the peak hour."""
    return summaries.aggregate_by_hour_of_day(read_facts(spark, data_dir))


HOURLY_TREND_SQL = """
SELECT *, row_number() OVER (ORDER BY round(total_activity, 4) DESC, hour_of_day) = 1 AS is_peak
FROM (
    SELECT hour(ts)::INT AS hour_of_day, count(*) AS row_count, sum(total_activity) AS total_activity
    FROM warehouse_activity GROUP BY ALL
)
"""


def internet_heavy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours by network-wide internet activity."""
    return summaries.get_top_internet_hours(read_facts(spark, data_dir))


INTERNET_HEAVY_HOURS_SQL = """
SELECT (row_number() OVER (ORDER BY round(sum(internet_activity), 4) DESC, ts))::INT AS rank_no,
    strftime(ts, '%Y%m%d%H') AS time_key, ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day,
    sum(internet_activity) AS total_internet, avg(internet_share) AS avg_internet_share
FROM warehouse_activity GROUP BY ts QUALIFY rank_no <= 10
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard KPIs."""
    return publish_dashboard(create_scratch_lake(spark), read_facts(spark, data_dir))


DASHBOARD_KPIS_SQL = """
WITH hours AS (SELECT hour(ts)::INT AS hour_of_day, sum(total_activity) AS total FROM warehouse_activity GROUP BY ALL),
cells AS (SELECT grid_id, sum(total_activity) AS total FROM warehouse_activity GROUP BY ALL)
SELECT count(*) AS total_records, count(DISTINCT grid_id) AS unique_grids, sum(total_sms) AS total_sms,
    sum(total_calls) AS total_calls, sum(total_activity) AS total_activity,
    (SELECT avg(total) FROM hours) AS average_hourly_activity,
    (SELECT hour_of_day FROM hours ORDER BY round(total, 4) DESC, hour_of_day LIMIT 1) AS busiest_hour,
    (SELECT max(total) FROM hours) AS busiest_hour_activity,
    (SELECT grid_id FROM cells ORDER BY round(total, 4) DESC, grid_id LIMIT 1) AS busiest_grid,
    (SELECT max(total) FROM cells) AS busiest_grid_activity
FROM warehouse_activity
"""


def network_summary_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total activity, active cell count, peak hour and top cell for each requested time window."""
    return summaries.summarize_time_windows(
        read_facts(spark, data_dir), read_input(spark, data_dir, "report_windows")
    )


NETWORK_SUMMARY_BY_WINDOW_SQL = """
WITH bounds AS (
    SELECT window_id, coalesce(from_ts, (SELECT min(ts) FROM warehouse_activity)) AS effective_from,
        coalesce(to_ts, as_of, (SELECT max(ts) FROM warehouse_activity)) AS effective_to
    FROM report_windows WHERE as_of IS NULL OR coalesce(from_ts, to_ts) IS NULL
),
inside AS (
    SELECT *, round(sum(total_activity) OVER (PARTITION BY window_id, hour(ts)), 4) AS hour_total,
        round(sum(total_activity) OVER (PARTITION BY window_id, grid_id), 4) AS cell_total
    FROM bounds JOIN warehouse_activity ON ts BETWEEN effective_from AND effective_to
)
SELECT window_id, effective_from, effective_to, sum(total_activity) AS total_activity,
    count(DISTINCT grid_id) AS active_grids, first(hour(ts) ORDER BY hour_total DESC, hour(ts))::INT AS peak_hour,
    first(grid_id ORDER BY cell_total DESC, grid_id) AS top_grid
FROM inside GROUP BY window_id, effective_from, effective_to
"""


def grid_activity_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity rows matching each queued time-series lookup request."""
    requests = read_input(spark, data_dir, "activity_requests")
    return series.resolve_activity_lookups(
        requests, read_facts(spark, data_dir), read_cell_ids(spark, data_dir)
    )


GRID_ACTIVITY_LOOKUPS_SQL = """
SELECT request_id, w.*
FROM activity_requests r JOIN warehouse_activity w ON w.grid_id = r.grid_id
WHERE r.grid_id IN (SELECT cell_id FROM grid_reference)
    AND (from_ts IS NULL) = (to_ts IS NULL) AND (as_of IS NULL OR from_ts IS NULL)
    AND coalesce(ts::DATE = filter_date, true) AND coalesce(hour(ts) = filter_hour, true)
    AND coalesce(ts <= date_trunc('hour', as_of), true)
    AND coalesce(ts BETWEEN date_trunc('hour', from_ts) AND date_trunc('hour', to_ts), true)
QUALIFY filter_date IS NOT NULL OR filter_hour IS NOT NULL OR coalesce(as_of, from_ts) IS NOT NULL
    OR row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) <= 24
"""


def grid_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cell's latest 24 rows with mean, peak and minimum activity and a trend label."""
    return series.recent_trend(read_facts(spark, data_dir))


GRID_HISTORY_TREND_SQL = """
SELECT grid_id, count(*)::INT AS hours_analyzed, avg(total_activity) AS average_activity,
    max(total_activity) AS peak_activity, min(total_activity) AS min_activity, max(ts) AS latest_ts,
    arg_max(total_activity, ts) AS latest_activity,
    CASE WHEN abs(latest_activity - average_activity) < 0.2 * average_activity THEN 'Stable'
        WHEN latest_activity > average_activity THEN 'Spiking' ELSE 'Dropping' END AS trend
FROM (FROM warehouse_activity QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY ts DESC) <= 24)
GROUP BY grid_id
"""


def approx_activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the activity percentiles used to set minimum-activity and label thresholds, per date and overall."""
    return activity_percentiles(read_facts(spark, data_dir))
