"""Threshold-based hotspots and alerts, and the ranked lists and map layer that operators monitor."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.levels import (
    DEFAULT_LIMITS,
    ActivityLimits,
    classify_hotspot_severity,
    threshold_alert,
    max_severity,
)
from celltide.functions.text import number_text, concat_text
from celltide.operators.hourly import filter_by_hour
from celltide.plans.ranking import rank_large_groups, get_top_n, get_top_n_per_group

_ACTIVITY_COLUMNS = [
    "total_activity",
    "sms_activity",
    "call_activity",
    "internet_activity",
]


def _activity_desc_order() -> list[Column]:
    return [F.desc("total_activity"), F.asc("grid_id")]


def _rename_service_columns(facts: DataFrame) -> DataFrame:
    return facts.withColumnsRenamed(
        {"total_sms": "sms_activity", "total_calls": "call_activity"}
    )


def alerting_rows(
    hourly: DataFrame, limits: ActivityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the hourly rows at or above the alert threshold, with their `alert_type` and `severity`."""
    alert = threshold_alert(limits)
    return hourly.filter(F.col("total_activity") >= limits.alert_floor).withColumns(
        {"alert_type": alert["alert_type"], "severity": alert["severity"]}
    )


def rank_alerts(facts: DataFrame, limits: ActivityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Rank all alerts in the full history by activity within each hour."""
    columns = ["grid_id", "ts", "alert_type", "severity"]
    alerts = _rename_service_columns(alerting_rows(facts, limits)).select(
        *columns, *_ACTIVITY_COLUMNS
    )
    return rank_large_groups(alerts, ["ts"], _activity_desc_order()).select(
        *columns, "rank_no", *_ACTIVITY_COLUMNS
    )


def get_hotspots_by_severity(
    facts: DataFrame, limit: int = 10, limits: ActivityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the top cells by activity per hour and severity band, so that lower bands are also represented."""
    classified = _rename_service_columns(facts).withColumn(
        "severity", classify_hotspot_severity(limits)
    )
    ranked = get_top_n_per_group(
        classified, ["ts", "severity"], _activity_desc_order(), limit
    )
    return ranked.select("ts", "severity", "rank_no", "grid_id", *_ACTIVITY_COLUMNS)


def get_hotspots_at_hour(
    facts: DataFrame,
    limit: int = 10,
    as_of: datetime | None = None,
    severity: str | None = None,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top cells by activity in the `as_of` hour (default: latest), applying `severity` before `limit`."""
    classified = filter_by_hour(facts, as_of).withColumn(
        "severity", classify_hotspot_severity(limits)
    )
    reason = concat_text(
        "Activity of ",
        number_text("total_activity"),
        " lies in the ",
        F.col("severity"),
        " band.",
    )
    return _get_top_by_activity(classified, severity, limit).select(
        "rank_no",
        "grid_id",
        "ts",
        "severity",
        *_ACTIVITY_COLUMNS,
        reason.alias("reason")
    )


def get_alerts_at_hour(
    facts: DataFrame,
    limit: int = 20,
    as_of: datetime | None = None,
    severity: str | None = None,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top alerts by activity in the `as_of` hour (default: latest), applying `severity` before `limit`."""
    reason = concat_text(
        "Activity of ",
        number_text("total_activity"),
        ", of which ",
        number_text("internet_activity"),
        " is internet, meets the ",
        F.col("alert_type"),
        " rule.",
    )
    return _get_top_by_activity(
        alerting_rows(filter_by_hour(facts, as_of), limits), severity, limit
    ).select(
        "rank_no",
        "grid_id",
        "ts",
        "alert_type",
        "severity",
        *_ACTIVITY_COLUMNS,
        reason.alias("reason")
    )


def build_attention_lists(
    facts: DataFrame,
    limit: int = 20,
    as_of: datetime | None = None,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build one hour's top-N list for each severity and ALL. Cells appear once per list; alerts take precedence."""
    severity_filter = F.col("severity_filter")
    alert_severity = F.col("alert_severity")
    matching_filters = F.array_distinct(
        F.array_compact(F.array(F.lit("ALL"), alert_severity, "hotspot_severity"))
    )
    is_alert = alert_severity.isNotNull() & (
        (severity_filter == "ALL") | (severity_filter == alert_severity)
    )
    entries = _get_severities_at_hour(facts, as_of, limits).withColumn(
        "severity_filter", F.explode(matching_filters)
    )
    return get_top_n_per_group(
        entries, ["severity_filter"], _activity_desc_order(), limit
    ).select(
        "severity_filter",
        "rank_no",
        "grid_id",
        "ts",
        F.when(is_alert, "Alert").otherwise("Hotspot").alias("item_type"),
        F.when(is_alert, alert_severity)
        .otherwise(F.col("hotspot_severity"))
        .alias("severity"),
        "total_activity",
    )


def build_severity_map(
    facts: DataFrame,
    cells: DataFrame,
    as_of: datetime | None = None,
    limits: ActivityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the higher of each cell's hotspot and alert severity for one hour, or nulls if it has no row that hour."""
    severities = _get_severities_at_hour(facts, as_of, limits).select(
        "grid_id",
        "hotspot_severity",
        "alert_severity",
        max_severity("hotspot_severity", "alert_severity").alias("severity"),
        F.when(F.isnotnull("alert_severity"), "Alert")
        .otherwise("Hotspot")
        .alias("status_source"),
    )
    return cells.select("grid_id").join(severities, "grid_id", "left")


def _get_severities_at_hour(
    facts: DataFrame, as_of: datetime | None, limits: ActivityLimits
) -> DataFrame:
    return filter_by_hour(facts, as_of).withColumns(
        {
            "hotspot_severity": classify_hotspot_severity(limits),
            "alert_severity": threshold_alert(limits)["severity"],
        }
    )


def _get_top_by_activity(df: DataFrame, severity: str | None, limit: int) -> DataFrame:
    if severity is not None:
        df = df.filter(F.col("severity") == severity.strip().upper())
    return get_top_n(_rename_service_columns(df), _activity_desc_order(), limit)
