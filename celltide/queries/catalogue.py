"""Registry of queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltide.queries import (
    alerts,
    anomalies,
    evidence,
    features,
    grid,
    landing,
    live,
    raw,
    reports,
    risk,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        landing,
        raw,
        warehouse,
        grid,
        reports,
        alerts,
        anomalies,
        features,
        risk,
        evidence,
        live,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
