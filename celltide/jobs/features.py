"""Jobs that maintain the warehouse's feature tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.times import timestamp_literal
from celltide.jobs.reporting import Report, log_metrics, require
from celltide.operators.features import (
    DAY_SPAN,
    current_profiles,
    day_features,
    training_table,
    count_invalid_values,
)
from celltide.operators.hourly import between, compute_date_digests
from celltide.operators.look_ahead import (
    compute_expected_day_features,
    audit_feature_leakage,
    compute_expected_six_hour_features,
)
from celltide.operators.series import get_recent_rows
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import DAY_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from celltide.sources.lake import Lake, rebalance_by_date


def refresh_feature_store(lake: Lake, facts: DataFrame) -> Report:
    """Overwrite the feature store with each cell's current profile. Skip the refresh if `facts` is empty."""
    if facts.isEmpty():
        return log_metrics("refresh_feature_store", refreshed=False)
    with lake.release() as release:
        release.replace(tables.FEATURE_STORE, current_profiles(facts))
    return log_metrics("refresh_feature_store", refreshed=True)


def update_day_features(lake: Lake, facts: DataFrame) -> Report:
    """Recompute and upsert the 24-row window features, starting from the earliest date with changed facts.

    For earlier dates, only the rows in each cell's lookback window are shuffled, and no files are rewritten.
    """
    table = tables.DAY_FEATURE_HISTORY
    with lake.release() as release:
        stored_digests = release.read(tables.DAY_FEATURE_INPUTS)
        changed_digests = materialize(
            compute_date_digests(
                facts, values=["total_activity", "internet_activity"]
            ).subtract(stored_digests)
        )
        if (
            start_date := changed_digests.agg(F.min("activity_date")).first()[0]
        ) is None:
            return log_metrics("update_day_features", updated_from=None)
        start_ts = timestamp_literal(datetime.combine(start_date, time()))
        input_facts = between(facts, start_ts)
        if release.paths(table):
            input_facts = input_facts.unionByName(
                get_recent_rows(
                    facts.filter(F.col("ts") < start_ts), 2 * DAY_SPAN - 1
                ).drop("age")
            )
        new_features = between(
            day_features(input_facts), start_ts, time="feature_timestamp"
        )
        stored_features = release.upsert(table, rebalance_by_date(table, new_features))
        metrics = _validate_features(
            stored_features, compute_expected_day_features(input_facts), DAY_FEATURES
        )
        release.replace(
            tables.DAY_FEATURE_INPUTS,
            stored_digests.join(changed_digests, "activity_date", "left_anti").union(
                changed_digests
            ),
        )
    return log_metrics("update_day_features", updated_from=start_date, **metrics)


def rebuild_training_features(lake: Lake, facts: DataFrame) -> Report:
    """Overwrite the risk model's training table of six-row window features."""
    with lake.release() as release:
        stored_features = release.replace(
            tables.TRAINING_FEATURES, training_table(facts)
        )
        metrics = _validate_features(
            stored_features,
            compute_expected_six_hour_features(facts),
            SIX_HOUR_FEATURES,
        )
    return log_metrics("rebuild_training_features", **metrics)


def _validate_features(
    stored_features: DataFrame, expected_features: DataFrame, feature_names: list[str]
) -> Report:
    """Fail if the features leak future data; otherwise report their null and infinite value counts."""
    audit, invalid_counts = run_concurrently(
        stored_features.sparkSession,
        lambda: audit_feature_leakage(stored_features, expected_features).first(),
        count_invalid_values(stored_features, feature_names).collect,
    )
    require(
        not audit.leaking_rows,
        f"{audit.leaking_rows} feature row(s) depend on later facts",
    )
    return {
        "rows_checked_for_look_ahead": audit.checked_rows,
        "null_values": {row.feature_name: row.null_count for row in invalid_counts},
        "infinite_values": {
            row.feature_name: row.infinite_count for row in invalid_counts
        },
    }
