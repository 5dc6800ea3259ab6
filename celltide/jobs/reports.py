"""Reports, exports and audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.jobs.reporting import Report, log_metrics, require
from celltide.operators.briefs import build_cell_briefs
from celltide.operators.cleaning import find_invalid_files
from celltide.operators.evidence import explain_cells, review_signals
from celltide.operators.health import reconcile_copies
from celltide.operators.staging import repeated_keys
from celltide.operators.summaries import (
    daily_hotspots,
    daily_summary,
    compute_dashboard_kpis,
    compute_validated_daily_usage,
    sum_totals,
)
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import kept_on_disk, materialize
from celltide.schemas import CELL_HOUR_KEY, FACT_MEASURES, RAW_COLUMNS, require_columns
from celltide.sources import tables
from celltide.sources.files import get_folder_size_bytes
from celltide.sources.inputs import create_small_df
from celltide.sources.lake import Lake, Release, Table, rebalance_by_date


def export_usage(lake: Lake, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export usage per date and per cell as CSV. Files with any invalid row are excluded and recorded with the reason."""
    require_columns(raw.columns, RAW_COLUMNS, "The raw data")
    with lake.release() as release:
        rejected_files = release.replace(tables.REFUSED_FILES, find_invalid_files(raw))
        usage = materialize(compute_validated_daily_usage(raw, rejected_files))
        daily_usage, cell_usage = run_concurrently(
            lake.spark,
            lambda: release.replace(
                tables.DAILY_USAGE_CSV, sum_totals(usage, "activity_date")
            ),
            lambda: release.replace(
                tables.GRID_USAGE_CSV, sum_totals(usage, "grid_id")
            ),
        )
    return daily_usage, cell_usage


def publish_daily_summary(lake: Lake, facts: DataFrame) -> DataFrame:
    """Overwrite the table of daily metrics per cell."""
    return lake.replace(tables.DAILY_SUMMARY, daily_summary(facts))


def publish_daily_hotspots(lake: Lake, facts: DataFrame) -> DataFrame:
    """Overwrite the table of the busiest cells per date."""
    return lake.replace(tables.DAILY_HOTSPOTS, daily_hotspots(facts))


def publish_dashboard(lake: Lake, facts: DataFrame) -> DataFrame:
    """Overwrite the dashboard KPIs, stored as one row in a single CSV file."""
    return lake.replace(tables.DASHBOARD_CSV, compute_dashboard_kpis(facts))


def publish_explanations(
    lake: Lake, cell_states: DataFrame, grid_dimension: DataFrame
) -> DataFrame:
    """Overwrite the per-cell explanations, including features and coordinates."""
    return lake.replace(tables.EXPLANATIONS, explain_cells(cell_states, grid_dimension))


def publish_signal_reviews(lake: Lake, cell_states: DataFrame) -> DataFrame:
    """Overwrite the per-cell signal reviews, including conflicts between signals."""
    return lake.replace(tables.SIGNAL_REVIEWS, review_signals(cell_states))


def publish_briefs(
    lake: Lake,
    cell_states: DataFrame,
    facts: DataFrame,
    grid_dimension: DataFrame,
    ingestion_log: DataFrame,
) -> DataFrame:
    """Overwrite the per-cell briefs, including evidence and follow-up checks."""
    return lake.replace(
        tables.BRIEFS,
        build_cell_briefs(cell_states, facts, grid_dimension, ingestion_log),
    )


def audit_staged_keys(lake: Lake, staged: DataFrame) -> Report:
    """Store the duplicate (cell, timestamp) keys in the staged data, and report PASS if there are none."""
    duplicate_count, rows_checked = run_concurrently(
        lake.spark,
        lambda: lake.replace(tables.REPEATED_KEYS, repeated_keys(staged)).count(),
        staged.count,
    )
    result = "FAIL" if duplicate_count else "PASS"
    return log_metrics(
        "audit_staged_keys",
        result=result,
        rows_checked=rows_checked,
        repeated_keys=duplicate_count,
    )


def export_and_verify(lake: Lake, facts: DataFrame) -> DataFrame:
    """Export the facts as Parquet and CSV, read both back, and commit only if they match the source.

    Returns the reconciliation results and storage size per format and date. The facts are read, clustered and sorted
    once, then reused for both exports and the reconciliation.
    """
    facts = facts.select(*CELL_HOUR_KEY, *FACT_MEASURES)
    clustered_facts = rebalance_by_date(tables.FACTS_PARQUET, facts).select(
        facts.columns
    )
    with kept_on_disk(
        clustered_facts.sortWithinPartitions(F.to_date("ts"), *CELL_HOUR_KEY)
    ) as facts, lake.release() as release:
        parquet_df, csv_df = run_concurrently(
            lake.spark,
            lambda: _export(release, tables.FACTS_PARQUET, facts),
            lambda: _export(release, tables.FACTS_CSV, facts),
        )
        partition_sizes = [
            {
                "storage_format": table.file_format,
                "activity_date": day,
                "stored_bytes": get_folder_size_bytes(lake.spark, path),
            }
            for table in (tables.FACTS_PARQUET, tables.FACTS_CSV)
            for day in release.dates(table)
            for path in release.paths(table, [day])
        ]
        reconciliation = reconcile_copies(
            facts, {"parquet": parquet_df, "csv": csv_df}
        ).join(
            create_small_df(
                lake.spark,
                partition_sizes,
                "storage_format string, activity_date date, stored_bytes bigint",
            ),
            ["storage_format", "activity_date"],
            "left",
        )
        audit = release.replace(tables.EXPORT_CHECKS, reconciliation)
        require(
            audit.filter("duplicate_keys + changed_rows > 0").isEmpty(),
            "An export differs from the facts",
        )
    return audit


def _export(release: Release, table: Table, facts: DataFrame) -> DataFrame:
    """Write date-clustered facts and validate the output schema: column names and, for Parquet, data types."""
    exported_df = release.replace(table, facts, dates_together=True)
    if paths := release.paths(table):
        read_back_df = release.spark.read.load(paths, table.file_format, header=True)
        schema_matches = (
            read_back_df.dtypes == facts.dtypes
            if table.file_format == "parquet"
            else read_back_df.columns == facts.columns
        )
        require(
            schema_matches,
            f"The columns of {table.name} differ from those of the facts",
        )
    return exported_df
