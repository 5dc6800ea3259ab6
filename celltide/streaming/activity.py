"""Aggregate streaming raw records by cell and hour, and derive alerts and anomaly flags."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.levels import ActivityLimits
from celltide.operators.anomalies import hour_baselines, with_score_against_baseline
from celltide.operators.hotspots import alerting_rows
from celltide.operators.hourly import (
    merge_hourly_increments,
    collect_distinct_dates,
    with_rounded_totals,
    with_derived_columns,
)
from celltide.operators.sifting import sift
from celltide.plans.overlap import run_concurrently
from celltide.schemas import CELL_HOUR_KEY
from celltide.sources import tables
from celltide.sources.lake import Lake, Release
from celltide.streaming.runner import publish_batches


def start_activity_stream(
    lake: Lake,
    records: DataFrame,
    alert_limits: ActivityLimits | None = None,
    history: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts one row per cell and hour from raw records, however late they arrive.

    Running sums are kept in the stored table rather than Spark's state store, which would have to grow without bound
    or drop late records. Each micro-batch writes only the cell-hours that it changes.

    If `alert_limits` is given, alerts are raised and updated as the sums grow. If `history` is given, every hour is
    also scored against baselines that are computed from it on the first start and remain fixed afterwards.
    """
    view_transforms = {}
    if alert_limits is not None:
        view_transforms[tables.LIVE_ALERTS] = partial(
            alerting_rows, limits=alert_limits
        )
    if history is not None:
        view_transforms[tables.LIVE_SCORES] = partial(
            _score_against_baselines, baselines=_load_fixed_baselines(lake, history)
        )

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        validated = sift(batch_df)
        hourly, _ = run_concurrently(
            lake.spark,
            lambda: release.revise(
                tables.LIVE_HOURLY, _compute_running_sums(release, validated.sums())
            ),
            lambda: release.append(tables.QUARANTINED_LIVE, validated.refused()),
        )
        for table, transform in view_transforms.items():
            release.revise(table, transform(with_rounded_totals(hourly)))

    return publish_batches(lake, "live_activity", records, apply_batch, interval)


def _compute_running_sums(release: Release, increments: DataFrame) -> DataFrame:
    """Return the updated running sums for the cell-hours in `increments`."""
    if not release.paths(tables.LIVE_HOURLY):
        return with_derived_columns(increments)
    existing_sums = release.read(
        tables.LIVE_HOURLY, collect_distinct_dates(increments)
    ).join(increments, CELL_HOUR_KEY, "left_semi")
    return merge_hourly_increments(existing_sums, increments, ["record_count"])


def _load_fixed_baselines(lake: Lake, history: DataFrame) -> DataFrame:
    if lake.snapshot().paths(tables.LIVE_BASELINES):
        return lake.read(tables.LIVE_BASELINES)
    medians = hour_baselines(history).withColumnRenamed(
        "median_baseline", "baseline_value"
    )
    return lake.replace(tables.LIVE_BASELINES, medians)


def _score_against_baselines(hourly: DataFrame, baselines: DataFrame) -> DataFrame:
    joined_df = hourly.join(baselines, ["grid_id", "hour_of_day"], "left")
    return with_score_against_baseline(joined_df).withColumnRenamed(
        "total_activity", "current_value"
    )
