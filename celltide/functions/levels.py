"""Thresholds and expressions for classifying activity, anomaly scores and risk."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import (
    ColumnOrName,
    as_column,
    first_match,
    alias_columns,
)

# Alert and hotspot severities, most severe first.
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "INFO"]

# Percent deviation from the baseline at which activity is anomalous, and at which an anomaly is severe.
ANOMALY_THRESHOLD = 50
SEVERE_ANOMALY = 100

# Minimum probability (inclusive) for each level, used for risk requests.
REQUEST_RISK_LEVELS = {"CRITICAL": 0.75, "HIGH": 0.5, "MEDIUM": 0.25}

# Exclusive lower bound on the 0-100 score for each level, used for batch scoring.
BATCH_RISK_LEVELS = {"HIGH": 70, "MEDIUM": 30}


@dataclass(frozen=True)
class ActivityLimits:
    """Fixed thresholds for a cell's hourly activity."""

    critical: float = 2000
    high: float = 1000
    medium: float = 500
    alert_floor: float = 300
    surge_internet: float = 500
    surge_share: float = 0.85


DEFAULT_LIMITS = ActivityLimits()


def classify_hotspot_severity(limits: ActivityLimits = DEFAULT_LIMITS) -> Column:
    """Map `total_activity` to a severity level. The result is never null."""
    total = F.col("total_activity")
    thresholds = {
        "CRITICAL": limits.critical,
        "HIGH": limits.high,
        "MEDIUM": limits.medium,
    }
    return first_match(
        [(total >= threshold, severity) for severity, threshold in thresholds.items()],
        "LOW",
    )


def threshold_alert(limits: ActivityLimits = DEFAULT_LIMITS) -> Column:
    """Return a struct of `alert_type` and `severity` for an hourly row; null below `limits.alert_floor`."""

    def build_alert(alert_type: str, severity: str) -> Column:
        return F.struct(
            *alias_columns(alert_type=F.lit(alert_type), severity=F.lit(severity))
        )

    total = F.col("total_activity")
    is_surge = (F.col("internet_activity") >= limits.surge_internet) & (
        F.col("internet_share") > limits.surge_share
    )
    rules = [
        (total >= limits.critical, build_alert("HIGH_ACTIVITY", "CRITICAL")),
        (total >= limits.high, build_alert("HIGH_ACTIVITY", "HIGH")),
        (is_surge, build_alert("INTERNET_SURGE", "MEDIUM")),
        (total >= limits.medium, build_alert("ACTIVITY_SPIKE", "LOW")),
    ]
    return F.when(
        total >= limits.alert_floor,
        first_match(rules, build_alert("ELEVATED_ACTIVITY", "INFO")),
    )


def max_severity(*severities: ColumnOrName) -> Column:
    """Return the highest severity; null only if all inputs are null."""
    severity_cols = [as_column(severity) for severity in severities]
    return first_match(
        [(F.lit(level).isin(severity_cols), level) for level in SEVERITIES]
    )


def anomaly_direction(
    score: ColumnOrName, threshold: float = ANOMALY_THRESHOLD
) -> Column:
    """Return HIGH if score >= threshold, LOW if score <= -threshold, otherwise NORMAL (including for null)."""
    return first_match(
        [
            (as_column(score) >= threshold, "HIGH"),
            (as_column(score) <= -threshold, "LOW"),
        ],
        "NORMAL",
    )


def classify_anomaly_severity(score: ColumnOrName, direction: ColumnOrName) -> Column:
    """Map an anomaly score to a severity. A null score or direction is UNDETERMINED, never NORMAL."""
    rules = [
        (F.isnull(score) | F.isnull(direction), "UNDETERMINED"),
        (as_column(direction) == "NORMAL", "NORMAL"),
        (F.abs(score) >= SEVERE_ANOMALY, "HIGH"),
    ]
    return first_match(rules, "ATTENTION")


def request_risk_level(probability: ColumnOrName) -> Column:
    """Map a probability to one of four risk levels; null if the probability is null."""
    value = as_column(probability)
    rules = [
        (value >= threshold, level) for level, threshold in REQUEST_RISK_LEVELS.items()
    ]
    return first_match([*rules, (value.isNotNull(), "LOW")])


def batch_risk_level(score: ColumnOrName) -> Column:
    """Map a 0-100 score to one of three risk levels; null if the score is null."""
    value = as_column(score)
    rules = [
        (value > threshold, level) for level, threshold in BATCH_RISK_LEVELS.items()
    ]
    return first_match([*rules, (value.isNotNull(), "LOW")])
