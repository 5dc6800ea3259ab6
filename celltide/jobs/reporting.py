"""Job metrics reporting and data quality checks."""

import logging
from typing import Any

from pyspark.sql import DataFrame

from celltide.errors import DataQualityError
from celltide.operators.health import count_rows_and_duplicate_keys
from celltide.sources.lake import Table

Report = dict[str, Any]

_log = logging.getLogger("celltide")


def log_metrics(job_name: str, **metrics: Any) -> Report:
    """Log and return a job's metrics."""
    _log.info("%s: %s", job_name, metrics)
    return metrics


def collect_metrics(metrics_df: DataFrame) -> Report:
    """Collect a single-row aggregate as a dict."""
    return metrics_df.first().asDict()


def require(condition: bool, message: str) -> None:
    """Raise `DataQualityError` if the condition is false. Inside a release, this aborts the commit."""
    if not condition:
        raise DataQualityError(message)


def validate_keys_and_count(df: DataFrame, table: Table) -> int:
    """Return the row count of `df`, failing if it has duplicates on the table's key."""
    counts = count_rows_and_duplicate_keys(df, table.key).first()
    require(
        not counts.repeated_keys,
        f"{counts.repeated_keys} key(s) of {table.name} occur more than once",
    )
    return counts.rows
