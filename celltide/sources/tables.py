"""Definitions of all tables written by the jobs, grouped by zone.

A table is partitioned by date when jobs overwrite individual dates. Tables that are only fully replaced or appended to
are left unpartitioned, which avoids a shuffle on write.
"""

from dataclasses import replace

from celltide.schemas import (
    CATALOGUE_DDL,
    CELL_HOUR_KEY,
    DELIVERY_KEY,
    FACT_MEASURES,
    FEATURE_KEY,
    INPUT_SCHEMAS,
    RAW_MEASURES,
    SHAPE_FEATURES_DDL,
    TOTALS,
    double_columns_ddl,
)
from celltide.sources.lake import Table

_HOURLY = f"grid_id bigint, ts timestamp_ntz, activity_date date, hour_of_day int, {double_columns_ddl(FACT_MEASURES)}"
_CELL_AND_TIME = "grid_id bigint, feature_timestamp timestamp_ntz"
_SCORE = "baseline_value double, deviation double, anomaly_score double, direction string, anomaly_flag boolean"
_RISK = "risk_score double, risk_level string, model_version string"


def _define_hourly_table(name: str, zone: str, columns: str) -> Table:
    return Table(name, zone, columns, key=CELL_HOUR_KEY, dated_by="ts")


def _define_live_table(name: str, zone: str, columns: str) -> Table:
    return replace(_define_hourly_table(name, zone, columns), revisable=True)


def _define_feature_table(name: str, columns: str) -> Table:
    columns = f"{_CELL_AND_TIME}, {columns}, activity_date date"
    return Table(
        name, "warehouse", columns, key=FEATURE_KEY, dated_by="feature_timestamp"
    )


# Raw and rejected zones. File deliveries are kept as files; deliveries received as lines are stored in these tables.
RAW_LINES = Table(
    "lines_accepted",
    "raw",
    INPUT_SCHEMAS["landing_lines"],
    dated_by="drop_date",
    date_column="drop_date",
)
WAITING_LINES = replace(RAW_LINES, name="lines_waiting")
REJECTED_LINES = Table("lines_rejected", "rejected", INPUT_SCHEMAS["landing_lines"])
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "rejected",
    "file_name string, drop_date date, line_no bigint, datetime timestamp_ntz, cellid bigint, countrycode bigint, "
    f"{double_columns_ddl(RAW_MEASURES)}, reject_reason string",
)
QUARANTINED_STREAMED_LINES = replace(
    QUARANTINED_LINES, name="quarantined_streamed_lines"
)
QUARANTINED_RAW = Table(
    "quarantined_raw",
    "rejected",
    "source_file string, datetime timestamp_ntz, cellid bigint, countrycode bigint, "
    f"{double_columns_ddl(RAW_MEASURES)}, reject_reason string, copies bigint",
)
QUARANTINED_LIVE = replace(QUARANTINED_RAW, name="quarantined_live")
QUARANTINED_CLOSING = replace(QUARANTINED_RAW, name="quarantined_closing")
QUARANTINED_STAGED = Table(
    "quarantined_staged",
    "rejected",
    f"{INPUT_SCHEMAS['staged_hourly']}, reject_reason string",
)

# Processed and analytics zones.
ENRICHED_HOURLY = _define_hourly_table(
    "enriched_hourly", "processed", f"{_HOURLY}, geometry_json string"
)
HOURLY = _define_hourly_table("hourly", "analytics", _HOURLY)
HOURLY_CSV = Table("hourly_csv", "analytics", _HOURLY, file_format="csv")
DAILY_USAGE_CSV = Table(
    "daily_usage_csv",
    "analytics",
    f"activity_date date, {double_columns_ddl(TOTALS)}",
    file_format="csv",
)
GRID_USAGE_CSV = Table(
    "grid_usage_csv",
    "analytics",
    f"grid_id bigint, {double_columns_ddl(TOTALS)}",
    file_format="csv",
)
FACTS_PARQUET = _define_hourly_table(
    "facts_parquet",
    "analytics",
    f"{INPUT_SCHEMAS['warehouse_activity']}, activity_date date",
)
FACTS_CSV = replace(FACTS_PARQUET, name="facts_csv", file_format="csv")
DAILY_SUMMARY = Table(
    "daily_summary",
    "analytics",
    "activity_date date, grid_id bigint, daily_total_activity double, total_sms double, total_calls double, "
    "total_internet double, avg_hourly_activity double, peak_hour int, peak_hour_activity double, "
    "internet_share_pct double, dominant_service string",
)
DAILY_HOTSPOTS = Table(
    "daily_hotspots",
    "analytics",
    "activity_date date, rank_no int, grid_id bigint, total_activity double, activity_zscore double, "
    "days_ranked bigint, is_persistent_hotspot boolean",
)
DASHBOARD_CSV = Table(
    "dashboard_csv",
    "analytics",
    f"total_records bigint, unique_grids bigint, {double_columns_ddl(TOTALS)}, average_hourly_activity double, "
    "busiest_hour int, busiest_hour_activity double, busiest_grid bigint, busiest_grid_activity double",
    file_format="csv",
)
RULE_ALERTS_CSV = Table(
    "rule_alerts_csv",
    "analytics",
    "grid_id bigint, ts timestamp_ntz, alert_type string, current_activity double, baseline_activity double, "
    "previous_activity double, reason string",
    file_format="csv",
)
RISK_ANSWERS = Table(
    "risk_answers",
    "analytics",
    "request_id bigint, grid_id bigint, model_version string, status string, risk_score double, risk_level string, "
    "missing_features array<string>, top_feature string, top_weight double, anomaly_score double, direction string, "
    "explanation string",
)
EXPLANATIONS = Table(
    "explanations",
    "analytics",
    "grid_id bigint, latest_ts timestamp_ntz, latest_activity double, anomaly_score double, direction string, "
    f"risk_score double, risk_level string, severity string, {SHAPE_FEATURES_DDL}, internet_share double, "
    "centroid_lon double, centroid_lat double",
)
SIGNAL_REVIEWS = Table(
    "signal_reviews",
    "analytics",
    "grid_id bigint, risk_score double, model_elevated boolean, rule_active boolean, stat_anomaly boolean, "
    "agreement_status string, conflicts array<string>",
)
BRIEFS = Table(
    "briefs",
    "analytics",
    "grid_id bigint, has_activity boolean, is_mapped boolean, data_status string, latest_ts timestamp_ntz, "
    "latest_activity double, anomaly_score double, direction string, uncertain boolean, severity string, "
    "evidence array<struct<claim: string, value_number: double, value_text: string, source: string>>, "
    "doubts array<string>, recommended_checks array<struct<check_code: string, advice: string>>",
)
ALERT_INCIDENTS = Table(
    "alert_incidents",
    "analytics",
    "alert_id string, grid_id bigint, ts timestamp_ntz, alert_type string, severity string, metric_name string, "
    "observed_value double, threshold_value double, opened_at timestamp_ntz, resolved_at timestamp_ntz, status string",
    CELL_HOUR_KEY,
)

# Tables maintained by the streaming jobs.
LANDED_HOURLY = _define_hourly_table(
    "landed_hourly", "analytics", f"{_HOURLY}, line_count bigint, file_count bigint"
)
LIVE_HOURLY = _define_live_table(
    "live_hourly", "analytics", f"{_HOURLY}, record_count bigint"
)
CLOSED_HOURS = _define_hourly_table(
    "closed_hours", "analytics", f"{_HOURLY}, record_count bigint"
)
OPEN_HOURS = Table("open_hours", "analytics", CLOSED_HOURS.columns, CELL_HOUR_KEY)
LATE_HOURS = replace(CLOSED_HOURS, name="late_hours")
LIVE_ALERTS = _define_live_table(
    "live_alerts",
    "analytics",
    "grid_id bigint, ts timestamp_ntz, total_activity double, internet_activity double, internet_share double, "
    "alert_type string, severity string, activity_date date",
)
LIVE_BASELINES = Table(
    "live_baselines",
    "analytics",
    "grid_id bigint, hour_of_day int, baseline_value double",
)
LIVE_SCORES = _define_live_table(
    "live_scores",
    "analytics",
    f"grid_id bigint, ts timestamp_ntz, current_value double, {_SCORE}, activity_date date",
)
LIVE_HISTORY = _define_live_table(
    "live_history",
    "warehouse",
    "grid_id bigint, ts timestamp_ntz, total_activity double, internet_share double, activity_date date",
)
LIVE_RISK = replace(_define_feature_table("live_risk", _RISK), revisable=True)

# Warehouse: a star schema and the tables derived from its fact table.
GRID_DIMENSION = Table(
    "grid_dimension",
    "warehouse",
    "grid_id bigint, centroid_lon double, centroid_lat double, geometry_json string",
)
TIME_DIMENSION = Table(
    "time_dimension",
    "warehouse",
    "time_key string, ts timestamp_ntz, activity_date date, hour_of_day int, day_of_month int, month_no int, "
    "year_no int",
)
FACTS = _define_hourly_table(
    "facts",
    "warehouse",
    f"grid_id bigint, time_key string, ts timestamp_ntz, {double_columns_ddl(FACT_MEASURES)}, activity_date date",
)
ANOMALY_SCORES = _define_feature_table(
    "anomaly_scores", f"run_no int, current_value double, {_SCORE}, reason string"
)
FEATURE_STORE = Table(
    "feature_store",
    "warehouse",
    f"{_CELL_AND_TIME}, {SHAPE_FEATURES_DDL}, internet_share double, data_quality_status string",
)
DAY_FEATURE_HISTORY = _define_feature_table(
    "day_features", f"{SHAPE_FEATURES_DDL}, internet_share double"
)
DAY_FEATURE_INPUTS = Table(
    "day_feature_inputs", "warehouse", "activity_date date, digest bigint"
)
TRAINING_FEATURES = Table(
    "training_features",
    "warehouse",
    f"{_CELL_AND_TIME}, {SHAPE_FEATURES_DDL}, internet_share_avg double, next_total_activity double",
    FEATURE_KEY,
)
RISK_SCORES = Table(
    "risk_scores", "warehouse", f"{_CELL_AND_TIME}, {_RISK}", FEATURE_KEY
)
RISK_FORECASTS = Table(
    "risk_forecasts", "warehouse", f"grid_id bigint, forecast_ts timestamp_ntz, {_RISK}"
)
MODEL_CATALOGUE = Table("model_catalogue", "warehouse", CATALOGUE_DDL)
TEST_PREDICTIONS = Table(
    "test_predictions",
    "warehouse",
    "model_version string, grid_id bigint, ts timestamp_ntz, label int, probability double, predicted int",
)

# Logs.
INGESTION_LOG = Table(
    "ingestion_log",
    "logs",
    f"{INPUT_SCHEMAS['ingestion_log']}, drop_date date, fingerprint string, newly_routed boolean",
)
LOADED_FILES = Table(
    "loaded_files", "logs", "file_name string, drop_date date", DELIVERY_KEY
)
STREAMED_FILES = replace(LOADED_FILES, name="streamed_files")
RANGE_CHECKS = Table(
    "range_checks",
    "logs",
    "file_name string, drop_date date, data_lines bigint, future_lines bigint, bad_cell_lines bigint, "
    "unmapped_lines bigint, passed boolean",
)
RUN_HISTORY = Table(
    "run_history",
    "logs",
    "drop_date date, detected_files bigint, valid_files bigint, rejected_files bigint, loaded_files bigint, "
    "raw_rows bigint, nulls_handled bigint, quarantined_rows bigint, published_rows bigint, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double, error string, drop_dates array<date>",
)
REFUSED_FILES = Table(
    "refused_files", "logs", "source_file string, fault string, faulty_rows bigint"
)
PUBLICATION_CHECKS = Table(
    "publication_checks",
    "logs",
    "load_date string, row_count bigint, duplicate_keys bigint, null_key_rows bigint, negative_rows bigint, "
    "bad_share_rows bigint, unmapped_rows bigint, expected_rows bigint, volume_ok boolean, passed boolean, "
    "checked_at timestamp_ntz",
)
REPEATED_KEYS = Table(
    "repeated_keys",
    "logs",
    "grid_id bigint, ts timestamp_ntz, copies bigint, variants bigint, first_seq bigint, last_seq bigint",
)
EXPORT_CHECKS = Table(
    "export_checks",
    "logs",
    "storage_format string, activity_date date, rows_read bigint, cell_count bigint, total_activity double, "
    "duplicate_keys bigint, changed_rows bigint, stored_bytes bigint",
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
