"""Jobs that rebuild and repair the processed and analytics zones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import NoInputError
from celltide.functions.times import timestamp_literal, utc_now
from celltide.jobs.reporting import (
    Report,
    validate_keys_and_count,
    collect_metrics,
    log_metrics,
    require,
)
from celltide.operators.cleaning import get_rejected_rows
from celltide.operators.deliveries import as_raw_activity
from celltide.operators.grid import (
    cell_geometry,
    compute_geometry_coverage,
    with_geometry,
)
from celltide.operators.health import find_orphan_keys
from celltide.operators.hourly import aggregate_hourly_activity, with_derived_columns
from celltide.operators.sifting import sift
from celltide.operators.staging import validate_staged_dates
from celltide.plans.overlap import run_concurrently
from celltide.schemas import RAW_COLUMNS, require_columns
from celltide.sources import tables
from celltide.sources.lake import Lake
from celltide.sources.raw_files import list_activity_files, read_activity_csv


def read_raw_zone(lake: Lake) -> DataFrame:
    """Read all rows in the raw zone, from both the CSV files and the raw lines table.

    Fails if any accepted deliveries are still pending the daily load, because that load would duplicate their rows in
    any table rebuilt from this result.
    """
    snapshot = lake.snapshot()
    raw_dir = lake.zones["raw"]
    files_df = list_activity_files(lake.spark, raw_dir)
    lines_df = snapshot.read(tables.RAW_LINES)
    file_names_df = files_df.select("file_name").unionByName(
        lines_df.select("file_name")
    )
    num_pending = find_orphan_keys(
        file_names_df, snapshot.read(tables.LOADED_FILES), "file_name"
    ).count()
    require(
        not num_pending,
        f"{num_pending} file(s) in {raw_dir} are not loaded yet; run the daily load first",
    )
    if not snapshot.paths(tables.RAW_LINES):
        return read_activity_csv(lake.spark, raw_dir)
    raw_df = as_raw_activity(lines_df)
    return (
        raw_df
        if files_df.isEmpty()
        else raw_df.unionByName(read_activity_csv(lake.spark, raw_dir))
    )


def quarantine_raw(lake: Lake, raw_df: DataFrame) -> Report:
    """Overwrite the quarantine table with one record per rejected raw row, including its source file and reason."""
    quarantined_df = lake.replace(
        tables.QUARANTINED_RAW, get_rejected_rows(raw_df).withColumn("copies", F.lit(1))
    )
    return log_metrics("quarantine_raw", quarantined_rows=quarantined_df.count())


def rebuild_zones(
    lake: Lake,
    raw_df: DataFrame,
    grid_features_df: DataFrame,
    must_shrink: bool = False,
) -> Report:
    """Rebuild the enriched table, the analytics table and its CSV export from the full raw zone.

    If `must_shrink` is set, fail unless aggregating across countries reduces the row count. This detects input that
    was already aggregated.
    """
    require_columns(raw_df.columns, RAW_COLUMNS, "The raw data")
    if raw_df.isEmpty():
        raise NoInputError(
            "The raw zone holds no rows, so there is nothing to rebuild from"
        )
    sift_result = sift(raw_df)
    hourly_df = with_derived_columns(sift_result.sums())
    enriched_df = with_geometry(hourly_df, cell_geometry(grid_features_df))
    with lake.release() as release:
        enriched_count, coverage, cleaning_metrics, *_ = run_concurrently(
            lake.spark,
            lambda: validate_keys_and_count(
                release.replace(tables.ENRICHED_HOURLY, enriched_df),
                tables.ENRICHED_HOURLY,
            ),
            lambda: collect_metrics(
                compute_geometry_coverage(hourly_df, grid_features_df)
            ),
            lambda: collect_metrics(sift_result.counts()),
            lambda: release.replace(tables.HOURLY, hourly_df),
            lambda: release.replace(tables.HOURLY_CSV, hourly_df),
            lambda: release.replace(tables.QUARANTINED_RAW, sift_result.refused()),
        )
        row_reduction = (
            cleaning_metrics["raw_rows"]
            - cleaning_metrics["quarantined_rows"]
            - enriched_count
        )
        require(
            enriched_count == coverage["grain_rows"],
            "Attaching geometry changed the number of rows",
        )
        require(
            row_reduction > 0 or not must_shrink,
            "Summing out countries did not reduce the number of rows",
        )
    return log_metrics(
        "rebuild_zones", **cleaning_metrics, row_reduction=row_reduction, **coverage
    )


def adopt_hourly(lake: Lake, hourly_df: DataFrame) -> None:
    """Initialize the analytics table from externally built hourly rows."""
    lake.replace(tables.HOURLY, _with_hour_of_day(hourly_df))


def reprocess_dates(
    lake: Lake, raw_df: DataFrame, dimension_df: DataFrame | None = None
) -> Report:
    """Fully overwrite each date partition that has valid rows in `raw_df`, leaving other partitions untouched.

    If the grid `dimension_df` is given, overwrite those dates in the enriched table as well as the analytics table.
    """
    with lake.release() as release:
        hourly_df = release.replace_dates(
            tables.HOURLY, aggregate_hourly_activity(raw_df)
        )
        if dimension_df is not None:
            release.replace_dates(
                tables.ENRICHED_HOURLY, with_geometry(hourly_df, dimension_df)
            )
    return log_metrics("reprocess_dates", dates=release.changed_dates(tables.HOURLY))


def publish_staged(lake: Lake, staged_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Publish the staged dates that pass validation to the analytics table, and log and return the check results.

    Dates that fail validation keep their previously published data.
    """
    with lake.release() as release:
        checks_df = validate_staged_dates(staged_df, cells_df).withColumn(
            "checked_at", timestamp_literal(utc_now())
        )
        results_df = release.append(tables.PUBLICATION_CHECKS, checks_df)
        if valid_dates := [
            date.fromisoformat(row.load_date)
            for row in results_df.filter("passed").collect()
        ]:
            release.replace_dates(
                tables.HOURLY,
                _with_hour_of_day(staged_df.filter(F.to_date("ts").isin(valid_dates))),
            )
    return results_df.drop("checked_at")


def _with_hour_of_day(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("hour_of_day", F.hour("ts"))
