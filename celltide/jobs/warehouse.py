"""Jobs that load the warehouse's star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import is_true
from celltide.functions.times import hour_start, time_key
from celltide.jobs.reporting import (
    Report,
    validate_keys_and_count,
    collect_metrics,
    log_metrics,
    require,
)
from celltide.operators.grid import grid_dimension
from celltide.operators.health import find_orphan_keys
from celltide.operators.hourly import (
    time_dimension,
    with_rounded_totals,
    with_derived_columns,
)
from celltide.operators.sifting import sift
from celltide.operators.staging import get_latest_per_cell_hour, with_reject_reason
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import CELL_HOUR_KEY
from celltide.sources import tables
from celltide.sources.lake import Lake, Release, Table


def ensure_grid_dimension(
    release: Release, grid_features: DataFrame | None
) -> DataFrame:
    """Return the grid dimension, first populating it from `grid_features` if it is empty."""
    existing = release.read(tables.GRID_DIMENSION)
    if grid_features is None or not existing.isEmpty():
        return existing
    return release.replace(tables.GRID_DIMENSION, grid_dimension(grid_features))


def load_grid(lake: Lake, grid_features: DataFrame | None) -> DataFrame:
    """Load and return the grid dimension. The grid is static, so a populated dimension is left unchanged."""
    with lake.release() as release:
        return ensure_grid_dimension(release, grid_features)


def upsert_facts(release: Release, hourly: DataFrame) -> DataFrame:
    """Upsert hourly rows into the fact table, append new hours to the time dimension, and return the rows as stored."""
    upserted = release.upsert(tables.FACTS, _with_time_key(hourly))
    new_hours = time_dimension(upserted).join(
        release.read(tables.TIME_DIMENSION), "time_key", "left_anti"
    )
    release.append(tables.TIME_DIMENSION, new_hours)
    return upserted


def adopt_facts(
    lake: Lake,
    facts: DataFrame,
    grid_features: DataFrame | None = None,
    check_grain: bool = False,
    dates_together: bool = False,
) -> None:
    """Bootstrap the warehouse from grid features and externally loaded facts, leaving the fact values unchanged.

    Downstream jobs assume one row per cell and whole hour. Set `check_grain` unless the source guarantees that grain.
    Set `dates_together` to skip the shuffle when the source files are already clustered by date.
    """
    with lake.release() as release:
        if check_grain:
            has_valid_key = F.isnotnull("grid_id") & is_true(
                F.col("ts") == hour_start("ts")
            )
            require(
                facts.filter(~has_valid_key).isEmpty(),
                "Some facts have no cell or no whole hour",
            )
            validate_keys_and_count(facts, tables.FACTS)
        run_concurrently(
            lake.spark,
            lambda: _replace_facts(release, facts, dates_together),
            lambda: ensure_grid_dimension(release, grid_features),
        )


def load_raw(lake: Lake, raw: DataFrame) -> Report:
    """Clean and aggregate raw rows, then upsert those of mapped cells into the fact table, replacing rows by key."""
    aggregates = sift(raw)
    with lake.release() as release:
        hourly = with_derived_columns(aggregates.sums()).join(
            release.read(tables.GRID_DIMENSION), "grid_id", "left_semi"
        )
        loaded_rows, cleaning_metrics, _ = run_concurrently(
            lake.spark,
            lambda: upsert_facts(release, with_rounded_totals(hourly)).count(),
            lambda: collect_metrics(aggregates.counts()),
            lambda: _quarantine(release, tables.QUARANTINED_RAW, aggregates.refused()),
        )
    return log_metrics("load_raw", **cleaning_metrics, loaded_rows=loaded_rows)


def upsert_staged(lake: Lake, staged: DataFrame) -> DataFrame:
    """Upsert the latest valid staged row for each cell and hour into the fact table.

    Returns all facts with their `change_kind`: INSERTED, UPDATED or KEPT. Only changed date partitions are compared.
    """
    with lake.release() as release:
        latest_valid, rejected = _validate_staged(release, staged)
        upserted, _ = run_concurrently(
            lake.spark,
            lambda: upsert_facts(release, latest_valid),
            lambda: _quarantine(release, tables.QUARANTINED_STAGED, rejected),
        )
    changed_dates = release.changed_dates(tables.FACTS)
    existing = release.base.read(tables.FACTS, changed_dates).select(
        *CELL_HOUR_KEY, F.lit("UPDATED").alias("change_kind")
    )
    changes = (
        upserted.select(CELL_HOUR_KEY)
        .join(existing, CELL_HOUR_KEY, "left")
        .fillna({"change_kind": "INSERTED"})
    )
    return (
        release.read(tables.FACTS, changed_dates)
        .join(changes, CELL_HOUR_KEY, "left")
        .unionByName(
            release.read(tables.FACTS).filter(
                ~F.col("activity_date").isin(changed_dates)
            ),
            allowMissingColumns=True,
        )
        .fillna({"change_kind": "KEPT"})
    )


def reload_staged(lake: Lake, staged: DataFrame) -> Report:
    """Atomically overwrite the facts and time dimension from staged rows if row count and foreign key checks pass."""
    with lake.release() as release:
        latest_valid, rejected = _validate_staged(release, staged)
        facts, expected_count, _ = run_concurrently(
            lake.spark,
            lambda: _replace_facts(release, latest_valid),
            latest_valid.count,
            lambda: _quarantine(release, tables.QUARANTINED_STAGED, rejected),
        )
        stored_count, grid_keys_valid, time_keys_valid = run_concurrently(
            lake.spark,
            lambda: validate_keys_and_count(facts, tables.FACTS),
            find_orphan_keys(
                facts, release.read(tables.GRID_DIMENSION), "grid_id"
            ).isEmpty,
            find_orphan_keys(
                facts, release.read(tables.TIME_DIMENSION), "time_key"
            ).isEmpty,
        )
        require(
            stored_count == expected_count,
            f"Expected {expected_count} facts but stored {stored_count}",
        )
        require(
            grid_keys_valid and time_keys_valid,
            "Some facts have no cell or no hour in the dimensions",
        )
    return log_metrics("reload_staged", fact_rows=stored_count)


def _with_time_key(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("time_key", time_key("ts"))


def _replace_facts(
    release: Release, hourly: DataFrame, dates_together: bool = False
) -> DataFrame:
    facts = release.replace(tables.FACTS, _with_time_key(hourly), dates_together)
    release.replace(tables.TIME_DIMENSION, time_dimension(facts))
    return facts


def _validate_staged(
    release: Release, staged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    validated = materialize(
        with_reject_reason(
            staged, release.read(tables.GRID_DIMENSION).select("grid_id")
        )
    )
    return get_latest_per_cell_hour(
        validated.filter(F.isnull("reject_reason"))
    ), validated.filter(F.isnotnull("reject_reason"))


def _quarantine(release: Release, table: Table, rejected: DataFrame) -> None:
    """Append rejected rows that are not already quarantined, so reloading the same input is idempotent."""
    existing = release.read(table)
    join_conditions = [
        rejected[name].eqNullSafe(existing[name]) for name in existing.columns
    ]
    release.append(table, rejected.join(existing, join_conditions, "left_anti"))
