"""Ingestion health and the data quality checks that jobs run before publishing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, first_match, is_true, alias_columns
from celltide.functions.measures import MEASURE_DECIMALS, any_negative, service_totals
from celltide.schemas import CELL_HOUR_KEY, FACT_MEASURES, FEATURE_KEY


def check_ingestion_health(ingestion_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one status row: UNHEALTHY if `facts` is empty, DEGRADED if any file was ever rejected, else HEALTHY."""
    is_rejected = F.col("status") != "VALID"
    fact_stats = facts.agg(
        F.struct(*alias_columns(rows=F.count("*"), latest=F.max("ts")))
    ).scalar()
    metrics = ingestion_log.agg(
        *alias_columns(
            valid_ingestions=F.count_if(~is_rejected),
            invalid_ingestions=F.count_if(is_rejected),
            rejected_files=F.count_distinct(F.when(is_rejected, F.col("filename"))),
            last_processed_at=F.max("processed_at"),
        )
    ).withColumns({"fact_rows": fact_stats["rows"], "latest_ts": fact_stats["latest"]})
    status_rules = [
        (F.col("fact_rows") == 0, "UNHEALTHY"),
        (F.col("invalid_ingestions") > 0, "DEGRADED"),
    ]
    return metrics.select(
        first_match(status_rules, "HEALTHY").alias("status"), *metrics.columns
    )


def count_rows_and_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with the total row count (`rows`) and the number of duplicate keys (`repeated_keys`)."""
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            *alias_columns(
                rows=count_or_zero(F.sum("count")),
                repeated_keys=F.count_if(F.col("count") > 1),
            )
        )
    )


def find_orphan_keys(
    df: DataFrame, dimension: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the distinct foreign key values that are missing from `dimension`."""
    return df.select(foreign_key).distinct().join(dimension, foreign_key, "left_anti")


def check_fact_integrity(
    facts: DataFrame, cells: DataFrame, highest_cell: int | None = None
) -> DataFrame:
    """Count violations of each warehouse rule per date. Valid cell IDs range from 1 to `highest_cell`, if given."""
    grid_id = F.col("grid_id")
    total_diffs = [
        F.abs(F.col(name) - total) for name, total in service_totals().items()
    ]
    rules = {
        "out_of_range_rows": (grid_id < 1) | is_true(grid_id > F.lit(highest_cell)),
        "negative_rows": any_negative(FACT_MEASURES),
        "bad_share_rows": ~F.col("internet_share").between(0, 1),
        "inconsistent_total_rows": F.greatest(*total_diffs) > 10**-MEASURE_DECIMALS,
    }
    violation_columns = ["unmapped_rows", *rules]
    return (
        facts.groupBy(F.to_date("ts").alias("activity_date"), "grid_id")
        .agg(
            F.count("*").alias("fact_rows"),
            *[F.count_if(violated).alias(name) for name, violated in rules.items()],
        )
        .join(cells.select("grid_id", F.lit(True).alias("mapped")), "grid_id", "left")
        .withColumn(
            "unmapped_rows", F.when(F.col("mapped"), 0).otherwise(F.col("fact_rows"))
        )
        .groupBy("activity_date")
        .agg(*[F.sum(name).alias(name) for name in ["fact_rows", *violation_columns]])
        .withColumn("passed", F.greatest(*violation_columns) == 0)
    )


def check_score_coverage(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Count, in one row, scores by direction and `faulty_keys` lacking exactly one fact and one score with a reason."""
    combined = facts.select(
        "grid_id", *alias_columns(feature_timestamp="ts", is_fact=F.lit(True))
    ).unionByName(
        scores.select(
            *FEATURE_KEY,
            "direction",
            *alias_columns(is_fact=F.lit(False), explained=F.length("reason") > 0),
        ),
        allowMissingColumns=True,
    )
    directions = {
        f"{name.lower()}_scores": F.col("direction") == name
        for name in ("HIGH", "LOW", "NORMAL")
    }
    is_valid = (
        (F.count("*") == 2)
        & (F.count_if("is_fact") == 1)
        & (F.count_if("explained") == 1)
    )
    return (
        combined.groupBy(FEATURE_KEY)
        .agg(
            is_valid.alias("sound"),
            *[F.count_if(matches).alias(name) for name, matches in directions.items()],
        )
        .agg(
            F.count_if(~F.col("sound")).alias("faulty_keys"),
            *[count_or_zero(F.sum(name)).alias(name) for name in directions],
        )
    )


def reconcile_copies(facts: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Report each copy's totals, duplicate keys and missing or changed fact rows, per `storage_format` and date.

    The facts and all copies are unioned and compared in a single shuffle on `grid_id`.
    """
    columns = [*CELL_HOUR_KEY, *FACT_MEASURES]
    combined = facts.select(*columns, F.lit(None).cast("string").alias("origin"))
    for name, copy in copies.items():
        combined = combined.unionByName(
            copy.select(*columns, F.lit(name).alias("origin"))
        )

    def count_copy_rows(name: str) -> Column:
        return F.struct(
            *alias_columns(
                storage_format=F.lit(name),
                times_read=F.count_if(F.col("origin") == name),
            )
        )

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    times_read = F.col("times_read")
    return (
        combined.repartition("grid_id")
        .groupBy(columns)
        .agg(
            *alias_columns(
                in_source=F.count_if(F.isnull("origin")),
                readings=F.array(*map(count_copy_rows, copies)),
            )
        )
        .select(*CELL_HOUR_KEY, "total_activity", "in_source", F.inline("readings"))
        .groupBy("storage_format", *CELL_HOUR_KEY)
        .agg(
            *alias_columns(
                rows_read=F.sum(times_read),
                total_activity=F.sum(times_read * F.col("total_activity")),
                changed_rows=F.sum(
                    F.when(times_read == 0, F.col("in_source")).otherwise(0)
                ),
            )
        )
        .groupBy("storage_format", F.to_date("ts").alias("activity_date"))
        .agg(
            *sum_columns("rows_read"),
            F.count_distinct(F.when(F.col("rows_read") > 0, F.col("grid_id"))).alias(
                "cell_count"
            ),
            *sum_columns("total_activity"),
            F.count_if(F.col("rows_read") > 1).alias("duplicate_keys"),
            *sum_columns("changed_rows"),
        )
    )
