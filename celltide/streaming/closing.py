"""Publish finalized, append-only hourly totals for consumers that cannot handle updates."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.times import hours_between, timestamp_literal
from celltide.operators.hourly import merge_hourly_increments, with_derived_columns
from celltide.operators.sifting import sift
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.sources import tables
from celltide.sources.lake import Lake, Release
from celltide.streaming.runner import publish_batches

# The high-water mark only advances across a longer event-time gap once enough records have arrived beyond it.
MAX_GAP_HOURS = 6

_FIRST_OPEN_HOUR_KEY = "first_open_hour"
_MIN_EPOCH_HOUR = -(2**31)


def start_closed_hours_stream(
    lake: Lake, records: DataFrame, lateness_hours: int = 2, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each cell-hour once, when event time has advanced `lateness_hours` past its end.

    Every record is counted in exactly one table: closed hours, open hours, late hours (records that arrived after
    their hour closed), or quarantine. Spark's built-in watermark would silently drop late records, and a single
    future-dated record would advance it.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        validated = sift(batch_df)
        first_open_hour = release.marks.get(_FIRST_OPEN_HOUR_KEY, _MIN_EPOCH_HOUR)
        sums = validated.sums()
        is_late = _epoch_hour() < first_open_hour
        on_time_sums = materialize(
            merge_hourly_increments(
                release.read(tables.OPEN_HOURS), sums.filter(~is_late), ["record_count"]
            )
        )
        if records_per_hour := dict(
            on_time_sums.groupBy(_epoch_hour()).sum("record_count").collect()
        ):
            first_open_hour = max(
                first_open_hour,
                compute_high_water_mark(records_per_hour, lateness_hours)
                - lateness_hours,
            )
        is_closed, release.marks[_FIRST_OPEN_HOUR_KEY] = (
            _epoch_hour() < first_open_hour,
            first_open_hour,
        )
        run_concurrently(
            lake.spark,
            lambda: release.append(tables.CLOSED_HOURS, on_time_sums.filter(is_closed)),
            lambda: release.replace(tables.OPEN_HOURS, on_time_sums.filter(~is_closed)),
            lambda: release.append(
                tables.LATE_HOURS, with_derived_columns(sums.filter(is_late))
            ),
            lambda: release.append(tables.QUARANTINED_CLOSING, validated.refused()),
        )

    return publish_batches(lake, "closed_hours", records, apply_batch, interval)


def compute_high_water_mark(
    records_per_hour: Mapping[int, int], lateness_hours: int
) -> int:
    """Return the feed's event-time high-water mark as an epoch hour.

    The mark crosses a gap longer than `MAX_GAP_HOURS` only when the records after the gap outnumber those in the hours
    still open before it. Until then they stay in the open hours, so an outlier timestamp cannot close any hour, while
    a feed that resumes after an outage still advances the mark.
    """
    hours = sorted(records_per_hour)
    remaining_count = sum(records_per_hour.values())
    for hour, next_hour in zip(hours, hours[1:]):
        remaining_count -= records_per_hour[hour]
        open_count = sum(
            records_per_hour.get(hour - offset, 0)
            for offset in range(lateness_hours + 1)
        )
        if next_hour - hour > MAX_GAP_HOURS and remaining_count <= open_count:
            return hour
    return hours[-1]


def _epoch_hour() -> Column:
    return hours_between(timestamp_literal(datetime(1970, 1, 1)), "ts").cast("bigint")
