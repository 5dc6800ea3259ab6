"""Daily load job from the landing zone to the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.functions.times import utc_now
from celltide.jobs.intake import (
    record_ingestion,
    ingest_deliveries,
    find_unloaded_deliveries,
)
from celltide.jobs.reporting import Report, validate_keys_and_count, collect_metrics
from celltide.jobs.warehouse import ensure_grid_dimension, upsert_facts
from celltide.operators.grid import with_geometry
from celltide.operators.hourly import (
    merge_hourly_increments,
    collect_distinct_dates,
    with_rounded_totals,
)
from celltide.operators.sifting import NULL_COUNT_COLUMNS, ValidatedAggregates
from celltide.plans.overlap import run_concurrently
from celltide.schemas import CELL_HOUR_KEY, DELIVERY_KEY
from celltide.sources import tables
from celltide.sources.inputs import create_small_df
from celltide.sources.lake import Lake, Release, Snapshot
from celltide.sources.landing import (
    LandingZone,
    collect_drop_dates,
    filter_by_drop_dates,
)

RUN_COUNTS = [
    "detected_files",
    "valid_files",
    "rejected_files",
    "loaded_files",
    "raw_rows",
    "nulls_handled",
    "quarantined_rows",
    "published_rows",
]


def run_daily_load(
    lake: Lake,
    landing: LandingZone,
    grid_features: DataFrame | None = None,
    dates_per_run: int = 1,
) -> DataFrame:
    """Validate new deliveries, load the accepted ones into the hourly tables and warehouse, and return the run records.

    By default, each pending drop date gets its own run, oldest first. To speed up a backfill, a run can batch
    `dates_per_run` dates; its single record uses the last as its `drop_date` and lists all of them in `drop_dates`.

    A run commits its tables, loaded-file entries and run record atomically. A failed run leaves only its audit entries
    and a FAILED record, and the next run loads and counts its deliveries. `grid_features` is used only while the grid
    dimension is empty. Without either, no cell is mapped, so a run populates the hourly tables but not the warehouse.
    """
    started_at = utc_now()
    days = [started_at.date()]
    run_records = [create_small_df(lake.spark, [], tables.RUN_HISTORY.columns)]
    try:
        snapshot = lake.snapshot()
        last_success_times = _get_last_success_times(snapshot)
        due_dates = landing.due_dates(
            snapshot, last_success_times
        ) | _get_pending_dates(snapshot, landing, last_success_times)
        for days in batched(sorted(due_dates), dates_per_run):
            run_records.append(
                _run_load(
                    lake, landing, grid_features, days, last_success_times, started_at
                )
            )
            started_at = utc_now()
    except Exception as error:
        with lake.release() as release:
            _record_run(release, days, {}, started_at, error)
        raise
    return reduce(DataFrame.unionByName, run_records)


def _run_load(
    lake: Lake,
    landing: LandingZone,
    grid_features: DataFrame | None,
    days: Sequence[date],
    last_success_times: Mapping[date, datetime],
    started_at: datetime,
) -> DataFrame:
    with lake.release() as release:
        aggregates, grid_dimension = run_concurrently(
            lake.spark,
            lambda: ingest_deliveries(lake, landing, tables.LOADED_FILES, days),
            lambda: ensure_grid_dimension(release, grid_features),
        )
        validation_counts, load_counts, published_rows, *_ = run_concurrently(
            lake.spark,
            lambda: _get_validation_counts(
                filter_by_drop_dates(
                    _get_unrecorded_audit_entries(lake.snapshot(), last_success_times),
                    days,
                )
            ),
            lambda: _get_load_counts(aggregates),
            lambda: aggregates.sums().select(CELL_HOUR_KEY).distinct().count(),
            lambda: record_ingestion(
                release, aggregates, tables.LOADED_FILES, tables.QUARANTINED_LINES
            ),
            lambda: _publish_hourly_increments(
                release, aggregates.sums(), grid_dimension
            ),
        )
        return _record_run(
            release,
            days,
            validation_counts | load_counts | {"published_rows": published_rows},
            started_at,
        )


def _get_last_success_times(snapshot: Snapshot) -> dict[date, datetime]:
    """Return the end time of the latest successful run for each drop date."""
    if not snapshot.paths(tables.RUN_HISTORY):
        return {}
    successful_runs = (
        snapshot.read(tables.RUN_HISTORY)
        .filter("status = 'SUCCESS'")
        .withColumn("day", F.explode("drop_dates"))
    )
    return dict(successful_runs.groupBy("day").agg(F.max("ended_at")).collect())


def _get_unrecorded_audit_entries(
    snapshot: Snapshot, last_success_times: Mapping[date, datetime]
) -> DataFrame:
    """Return the audit entries not yet counted by a successful run."""
    watermarks = [
        {"drop_date": day, "ended_at": ended_at}
        for day, ended_at in last_success_times.items()
    ]
    return (
        snapshot.read(tables.INGESTION_LOG)
        .join(
            create_small_df(
                snapshot.spark, watermarks, "drop_date date, ended_at timestamp_ntz"
            ),
            "drop_date",
            "left",
        )
        .filter(F.isnull("ended_at") | (F.col("processed_at") > F.col("ended_at")))
    )


def _get_pending_dates(
    snapshot: Snapshot,
    landing: LandingZone,
    last_success_times: Mapping[date, datetime],
) -> set[date]:
    """Return the drop dates of validated deliveries that still need to be counted or loaded."""
    if (
        unloaded := find_unloaded_deliveries(snapshot, landing, tables.LOADED_FILES)
    ) is None:
        return set()
    unrecorded = _get_unrecorded_audit_entries(snapshot, last_success_times)
    return set(
        collect_drop_dates(
            unloaded.select("drop_date").unionByName(unrecorded.select("drop_date"))
        )
    )


def _publish_hourly_increments(
    release: Release, increments: DataFrame, grid_dimension: DataFrame
) -> None:
    """Merge the increments with any existing rows in their date partitions and propagate the new totals downstream."""
    is_first_load = not release.paths(tables.HOURLY)
    existing = release.read(
        tables.HOURLY, [] if is_first_load else collect_distinct_dates(increments)
    )
    hourly = release.replace_dates(
        tables.HOURLY, merge_hourly_increments(existing, increments)
    )
    changed = (
        hourly
        if is_first_load
        else hourly.join(
            increments.select(CELL_HOUR_KEY).distinct(), CELL_HOUR_KEY, "left_semi"
        )
    )
    run_concurrently(
        release.spark,
        lambda: validate_keys_and_count(
            release.replace_dates(
                tables.ENRICHED_HOURLY, with_geometry(hourly, grid_dimension)
            ),
            tables.ENRICHED_HOURLY,
        ),
        lambda: upsert_facts(
            release,
            with_rounded_totals(changed.join(grid_dimension, "grid_id", "left_semi")),
        ),
    )


def _get_validation_counts(audit_entries: DataFrame) -> Report:
    is_valid = F.col("status") == "VALID"
    counts = alias_columns(
        detected_files=F.count("*"),
        valid_files=F.count_if(is_valid),
        rejected_files=F.count_if(~is_valid),
    )
    return collect_metrics(audit_entries.agg(*counts))


def _get_load_counts(aggregates: ValidatedAggregates) -> Report:
    counts = alias_columns(
        loaded_files=F.count("*"),
        raw_rows=F.sum("raw_rows"),
        nulls_handled=F.sum(sum(map(F.col, NULL_COUNT_COLUMNS))),
        quarantined_rows=F.sum("quarantined_rows"),
    )
    return collect_metrics(aggregates.counts(*DELIVERY_KEY).agg(*counts))


def _record_run(
    release: Release,
    days: Sequence[date],
    counts: Report,
    started_at: datetime,
    error: Exception | None = None,
) -> DataFrame:
    ended_at = utc_now()
    record = {
        "drop_date": days[-1],
        "drop_dates": list(days),
        **{name: counts.get(name) or 0 for name in RUN_COUNTS},
        "status": "SUCCESS" if error is None else "FAILED",
        "started_at": started_at,
        "ended_at": ended_at,
        "duration_seconds": (ended_at - started_at).total_seconds(),
        "error": None if error is None else f"{type(error).__name__}: {error}",
    }
    return release.append(
        tables.RUN_HISTORY,
        create_small_df(release.spark, [record], tables.RUN_HISTORY.columns),
    )
