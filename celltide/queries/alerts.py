"""Queries that generate alerts and list hotspots."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.anomalies import export_rule_alerts
from celltide.operators import hotspots, rule_alerts
from celltide.queries.shared_sql import (
    ALERT_SEVERITY,
    ALERT_TYPE,
    HOTSPOT_SEVERITY,
    LATEST_TS,
    format_number_sql,
)
from celltide.queries.support import read_cell_ids, create_scratch_lake, read_facts
from celltide.sources import tables

_JUDGED_HOURS = """
days AS (
    SELECT *, quantile_cont(day_total, 0.25) OVER (PARTITION BY activity_date) AS activity_floor
    FROM (
        SELECT grid_id, ts::DATE AS activity_date, round(sum(total_activity), 4) AS day_total
        FROM warehouse_activity GROUP BY ALL
    )
),
compared AS (
    SELECT grid_id, ts, ts::DATE AS activity_date, total_activity AS current_activity,
        (SELECT median(o.total_activity) FROM warehouse_activity o
            WHERE o.grid_id = w.grid_id AND o.ts::DATE = w.ts::DATE AND o.ts <> w.ts) AS baseline_activity,
        lag(total_activity) OVER (PARTITION BY grid_id ORDER BY ts) AS previous_activity
    FROM warehouse_activity w
),
judged AS (
    SELECT *, day_total >= activity_floor AS eligible, list_filter([
        if(baseline_activity > 0 AND current_activity >= 1.5 * baseline_activity, 'HIGH_ACTIVITY', NULL),
        if(previous_activity > 0 AND current_activity >= 1.5 * previous_activity, 'ACTIVITY_SPIKE', NULL),
        if(baseline_activity > 0 AND current_activity <= 0.5 * baseline_activity, 'ACTIVITY_DROP', NULL)
    ], lambda kind: kind IS NOT NULL AND day_total >= activity_floor) AS fired
    FROM compared JOIN days USING (grid_id, activity_date)
)"""

_CURRENT_SEVERITIES = f"""
latest AS (
    SELECT *, {HOTSPOT_SEVERITY} AS hotspot_severity, {ALERT_SEVERITY} AS alert_severity
    FROM warehouse_activity WHERE ts = {LATEST_TS}
)"""

_BY_SERVICE = "total_activity, total_sms AS sms_activity, total_calls AS call_activity, internet_activity"


def _evaluate_hourly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = read_facts(spark, data_dir)
    return rule_alerts.evaluate_alert_rules(facts, rule_alerts.activity_floors(facts))


def baseline_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return high-activity, spike and drop alerts relative to each cell's daily median or previous hour."""
    lake = create_scratch_lake(spark)
    export_rule_alerts(lake, read_facts(spark, data_dir))
    return lake.read(tables.RULE_ALERTS_CSV)


BASELINE_RULE_ALERTS_SQL = f"""
WITH {_JUDGED_HOURS}
SELECT *, 'Activity of ' || {format_number_sql("current_activity")} || ' is far '
    || if(alert_type = 'ACTIVITY_DROP', 'below ', 'above ')
    || if(alert_type = 'ACTIVITY_SPIKE', 'the preceding hour''s ' || {format_number_sql("previous_activity")},
        'the median of the day''s other hours, ' || {format_number_sql("baseline_activity")}) || '.' AS reason
FROM (
    SELECT grid_id, ts, unnest(fired) AS alert_type, current_activity, baseline_activity, previous_activity FROM judged
)
"""


def rule_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rule alert counts by type and the share of cell-hours with an alert."""
    return rule_alerts.count_daily_alerts(_evaluate_hourly_rules(spark, data_dir))


RULE_ALERT_SUMMARY_SQL = f"""
WITH {_JUDGED_HOURS}
SELECT activity_date, activity_floor, count(DISTINCT grid_id) FILTER (eligible) AS eligible_cells,
    count(*) FILTER (list_contains(fired, 'HIGH_ACTIVITY')) AS high_alerts,
    count(*) FILTER (list_contains(fired, 'ACTIVITY_SPIKE')) AS spike_alerts,
    count(*) FILTER (list_contains(fired, 'ACTIVITY_DROP')) AS drop_alerts,
    count(*) FILTER (len(fired) > 0) AS alerted_hours, count(*) AS total_hours,
    alerted_hours / total_hours AS alerted_share
FROM judged GROUP BY activity_date, activity_floor
"""


def top_alerted_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cells by rule alert count."""
    return rule_alerts.get_most_alerted_cells(_evaluate_hourly_rules(spark, data_dir))


TOP_ALERTED_GRIDS_SQL = f"""
WITH {_JUDGED_HOURS}
SELECT (row_number() OVER (ORDER BY sum(len(fired)) DESC, grid_id))::INT AS rank_no, grid_id,
    sum(len(fired))::BIGINT AS alert_count, count(*) AS alerted_hours
FROM judged WHERE len(fired) > 0 GROUP BY grid_id QUALIFY rank_no <= 10
"""


def day_median_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-hours with activity at least 50% above the cell's daily median."""
    return rule_alerts.filter_above_day_median(read_facts(spark, data_dir))


DAY_MEDIAN_ALERTS_SQL = """
SELECT grid_id, ts, total_activity, median(total_activity) OVER (PARTITION BY grid_id, ts::DATE) AS baseline_activity,
    total_activity / baseline_activity AS activity_ratio
FROM warehouse_activity QUALIFY baseline_activity > 0 AND total_activity >= 1.5 * baseline_activity
"""


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-hours that meet the minimum alert threshold, classified by fixed thresholds and ranked per hour."""
    return hotspots.rank_alerts(read_facts(spark, data_dir))


THRESHOLD_ALERTS_SQL = f"""
SELECT grid_id, ts, {ALERT_TYPE} AS alert_type, {ALERT_SEVERITY} AS severity,
    (row_number() OVER (PARTITION BY ts ORDER BY total_activity DESC, grid_id))::INT AS rank_no, {_BY_SERVICE}
FROM warehouse_activity WHERE total_activity >= 300
"""


def hotspots_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cells by activity for each hour and severity level."""
    return hotspots.get_hotspots_by_severity(read_facts(spark, data_dir))


HOTSPOTS_BY_SEVERITY_SQL = f"""
SELECT ts, severity,
    (row_number() OVER (PARTITION BY ts, severity ORDER BY total_activity DESC, grid_id))::INT AS rank_no,
    grid_id, {_BY_SERVICE}
FROM (SELECT *, {HOTSPOT_SEVERITY} AS severity FROM warehouse_activity) QUALIFY rank_no <= 10
"""


def current_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cells by activity in the latest hour, each with its severity and reason."""
    return hotspots.get_hotspots_at_hour(read_facts(spark, data_dir))


CURRENT_HOTSPOTS_SQL = f"""
WITH {_CURRENT_SEVERITIES}
SELECT (row_number() OVER (ORDER BY total_activity DESC, grid_id))::INT AS rank_no, grid_id, ts,
    hotspot_severity AS severity, {_BY_SERVICE},
    'Activity of ' || {format_number_sql("total_activity")} || ' lies in the ' || severity || ' band.' AS reason
FROM latest QUALIFY rank_no <= 10
"""


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 threshold alerts by activity in the latest hour, each with its reason."""
    return hotspots.get_alerts_at_hour(read_facts(spark, data_dir))


CURRENT_ALERTS_SQL = f"""
WITH {_CURRENT_SEVERITIES}
SELECT (row_number() OVER (ORDER BY total_activity DESC, grid_id))::INT AS rank_no, grid_id, ts,
    {ALERT_TYPE} AS alert_type, alert_severity AS severity, {_BY_SERVICE},
    'Activity of ' || {format_number_sql("total_activity")} || ', of which ' || {format_number_sql("internet_activity")}
        || ' is internet, meets the ' || alert_type || ' rule.' AS reason
FROM latest WHERE alert_severity IS NOT NULL QUALIFY rank_no <= 20
"""


def attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hour's top-20 operator lists, overall and per severity. Alerts take precedence over hotspots."""
    return hotspots.build_attention_lists(read_facts(spark, data_dir))


ATTENTION_LIST_SQL = f"""
WITH {_CURRENT_SEVERITIES},
offered AS (SELECT *, unnest(['ALL', 'CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO']) AS severity_filter FROM latest),
entries AS (
    SELECT *, CASE WHEN alert_severity IS NOT NULL AND severity_filter IN ('ALL', alert_severity) THEN 'Alert'
        WHEN severity_filter IN ('ALL', hotspot_severity) THEN 'Hotspot' END AS item_type
    FROM offered
)
SELECT severity_filter,
    (row_number() OVER (PARTITION BY severity_filter ORDER BY total_activity DESC, grid_id))::INT AS rank_no,
    grid_id, ts, item_type, if(item_type = 'Alert', alert_severity, hotspot_severity) AS severity, total_activity
FROM entries WHERE item_type IS NOT NULL QUALIFY rank_no <= 20
"""


def grid_severity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped cell's highest severity in the latest hour, for the map layer."""
    return hotspots.build_severity_map(
        read_facts(spark, data_dir), read_cell_ids(spark, data_dir)
    )


GRID_SEVERITY_MAP_SQL = f"""
WITH {_CURRENT_SEVERITIES},
judged AS (
    SELECT grid_id, hotspot_severity, alert_severity,
        [worst FOR worst IN ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO']
            IF worst = hotspot_severity OR worst = alert_severity][1] AS severity,
        if(alert_severity IS NULL, 'Hotspot', 'Alert') AS status_source
    FROM latest
)
FROM (SELECT DISTINCT cell_id AS grid_id FROM grid_reference WHERE cell_id IS NOT NULL) LEFT JOIN judged USING (grid_id)
"""
