"""Validation of hourly rows in the staging directory. Only `stage_seq` is assumed to be valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import any_of, first_match, alias_columns
from celltide.functions.measures import any_negative, nan_as_null
from celltide.functions.times import hour_start
from celltide.operators.grid import find_unmapped_cells, with_is_mapped
from celltide.operators.profiling import HOURS_PER_DAY
from celltide.schemas import CELL_HOUR_KEY, FACT_MEASURES, MEASURES

VIOLATION_COUNT_COLUMNS = [
    "duplicate_keys",
    "null_key_rows",
    "negative_rows",
    "bad_share_rows",
    "unmapped_rows",
]


def with_reject_reason(staged_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `reject_reason`: the first warehouse validation rule that a staged row fails, or null if it is valid."""
    rules = [
        (F.isnull("grid_id"), "MISSING_CELL"),
        (F.isnull("ts"), "MISSING_TIME"),
        (~F.col("is_mapped"), "UNMAPPED_CELL"),
        (
            any_of(nan_as_null(name).isNull() for name in FACT_MEASURES),
            "MISSING_MEASURE",
        ),
        (any_negative(FACT_MEASURES), "NEGATIVE_ACTIVITY"),
    ]
    flagged_df = with_is_mapped(
        staged_df, find_unmapped_cells(staged_df, cells), "stage_seq"
    )
    return flagged_df.withColumn("reject_reason", first_match(rules)).drop("is_mapped")


def get_latest_per_cell_hour(staged_df: DataFrame) -> DataFrame:
    """Return the latest staged measures per cell and hour. Partial aggregation deduplicates before the shuffle."""
    return staged_df.groupBy("grid_id", hour_start("ts").alias("ts")).agg(
        *[F.max_by(name, "stage_seq").alias(name) for name in FACT_MEASURES]
    )


def repeated_keys(staged_df: DataFrame) -> DataFrame:
    """Return duplicate (cell, timestamp) keys. One variant indicates a rerun; several indicate conflicting values."""
    return (
        staged_df.dropna(subset=CELL_HOUR_KEY)
        .groupBy(*CELL_HOUR_KEY, *[nan_as_null(name) for name in FACT_MEASURES])
        .agg(
            *alias_columns(
                copies=F.count("*"),
                first_seq=F.min("stage_seq"),
                last_seq=F.max("stage_seq"),
            )
        )
        .groupBy(CELL_HOUR_KEY)
        .agg(
            *alias_columns(
                copies=F.sum("copies"),
                variants=F.count("*"),
                first_seq=F.min("first_seq"),
                last_seq=F.max("last_seq"),
            )
        )
        .filter("copies > 1")
    )


def validate_staged_dates(
    staged_df: DataFrame, cells: DataFrame, volume_tolerance_pct: int = 20
) -> DataFrame:
    """Check whether each staged date can be published: no violations, and about 24 rows for each of the `cells`."""
    rows_per_key = F.col("rows")
    has_key = F.isnotnull("grid_id") & F.isnotnull("ts")
    cell_day_counts = (
        staged_df.groupBy(CELL_HOUR_KEY)
        .agg(
            *alias_columns(
                rows=F.count("*"),
                negative=F.count_if(any_negative(MEASURES)),
                bad_share=F.count_if(~nan_as_null("internet_share").between(0, 1)),
            )
        )
        .groupBy(
            F.coalesce(F.to_date("ts").cast("string"), F.lit("unknown")).alias(
                "load_date"
            ),
            "grid_id",
        )
        .agg(
            *alias_columns(
                row_count=F.sum(rows_per_key),
                duplicate_keys=F.count_if(has_key & (rows_per_key > 1)),
                null_key_rows=F.sum(F.when(has_key, 0).otherwise(rows_per_key)),
                negative_rows=F.sum("negative"),
                bad_share_rows=F.sum("bad_share"),
            )
        )
    )
    is_unmapped = F.isnotnull("grid_id") & F.isnull("mapped")
    row_count = F.col("row_count")
    expected_rows = F.col("expected_rows")
    return (
        cell_day_counts.join(
            cells.select("grid_id", F.lit(True).alias("mapped")), "grid_id", "left"
        )
        .withColumn("unmapped_rows", F.when(is_unmapped, row_count).otherwise(0))
        .groupBy("load_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ["row_count", *VIOLATION_COUNT_COLUMNS]
            ]
        )
        .withColumn("expected_rows", HOURS_PER_DAY * cells.agg(F.count("*")).scalar())
        .withColumn(
            "volume_ok",
            100 * F.abs(row_count - expected_rows)
            <= volume_tolerance_pct * expected_rows,
        )
        .withColumn(
            "passed", F.col("volume_ok") & (F.greatest(*VIOLATION_COUNT_COLUMNS) == 0)
        )
    )
