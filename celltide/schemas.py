"""Column groups and the fixed schemas of the input tables.

All timestamps are UTC and stored without a time zone. Measures are unitless. NaN is treated as missing, like null.
"""

from collections.abc import Iterable

from celltide.errors import DataQualityError

# File name pattern and CSV headers of the source feed.
ACTIVITY_FILE_PATTERN = "sms-call-internet-mi-*.csv"
RAW_MEASURES = ["smsin", "smsout", "callin", "callout", "internet"]
REQUIRED_HEADERS = ["datetime", "CellID", "countrycode", *RAW_MEASURES]

RAW_COLUMNS = [header.lower() for header in REQUIRED_HEADERS]
MEASURES = ["sms_in", "sms_out", "call_in", "call_out", "internet_activity"]
TOTALS = ["total_sms", "total_calls", "total_activity"]
FACT_MEASURES = [*MEASURES, *TOTALS, "internet_share"]

SHAPE_FEATURES = [
    "avg_activity",
    "activity_growth",
    "active_hours",
    "peak_ratio",
    "variability",
]
DAY_FEATURES = [*SHAPE_FEATURES, "internet_share"]
SIX_HOUR_FEATURES = [*SHAPE_FEATURES, "internet_share_avg"]

DELIVERY_KEY = ["file_name", "drop_date"]
CELL_HOUR_KEY = ["grid_id", "ts"]
FEATURE_KEY = ["grid_id", "feature_timestamp"]


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each of the given columns as a double."""
    return ", ".join(f"{name} double" for name in names)


SHAPE_FEATURES_DDL = "avg_activity double, activity_growth double, active_hours int, peak_ratio double, variability double"

INPUT_SCHEMAS = {
    "landing_lines": "file_name string, drop_date date, line_no bigint, line_text string",
    "raw_activity": (
        f"datetime timestamp_ntz, cellid bigint, countrycode int, {double_columns_ddl(RAW_MEASURES)}, source_file string"
    ),
    "grid_reference": "feature_id bigint, cell_id bigint, geometry_json string",
    "warehouse_activity": f"grid_id bigint, ts timestamp_ntz, {double_columns_ddl(FACT_MEASURES)}",
    "staged_hourly": f"stage_seq bigint, grid_id bigint, ts timestamp_ntz, {double_columns_ddl(FACT_MEASURES)}",
    "ingestion_log": "filename string, status string, row_count bigint, reason string, processed_at timestamp_ntz",
    "activity_requests": (
        "request_id bigint, grid_id bigint, filter_date date, filter_hour int, "
        "as_of timestamp_ntz, from_ts timestamp_ntz, to_ts timestamp_ntz"
    ),
    "risk_requests": (
        "request_id bigint, grid_id bigint, model_version string, as_of timestamp_ntz, "
        f"{SHAPE_FEATURES_DDL}, internet_share double"
    ),
    "report_windows": "window_id bigint, from_ts timestamp_ntz, to_ts timestamp_ntz, as_of timestamp_ntz",
    "risk_models": (
        "model_version string, model_type string, features array<string>, coefficients array<double>, "
        "intercept double, target_threshold double"
    ),
}

# The stored catalogue also records the feature set a model was trained on, which is null for imported models.
CATALOGUE_DDL = f"{INPUT_SCHEMAS['risk_models']}, feature_set string"


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise a `DataQualityError` listing the missing columns if any required column is absent."""
    columns = set(columns)
    if missing := [name for name in required_columns if name not in columns]:
        raise DataQualityError(f"{source} lacks the column(s) {', '.join(missing)}")
