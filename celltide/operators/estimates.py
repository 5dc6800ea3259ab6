"""Low-cost estimates for planning, using sketches that merge across tasks to avoid shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, alias_columns
from celltide.functions.times import hour_start

CHARACTERS_PER_TOKEN = 4
EXTRACT_MEASURES = ["total_activity", "internet_share", "total_sms", "total_calls"]


def _date_rollup_key(day: Column) -> Column:
    return F.explode(F.array(day.cast("string"), F.lit("all")))


def activity_percentiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate hourly activity percentiles per date and overall, with a relative rank error within 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "total_activity", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        facts.withColumn("scope_name", _date_rollup_key(F.to_date("ts")))
        .groupBy("scope_name")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                estimates=F.map_from_arrays(F.lit(list(percentiles)), estimates),
            )
        )
        .select(
            "scope_name", "row_count", F.explode("estimates").alias("pct", "estimate")
        )
        .select("scope_name", "pct", "row_count", "estimate")
    )


def estimate_distinct_counts(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct cells, countries and cell-hours per date and overall; 14 bits give a standard error under 1%.

    Overall counts merge the daily HyperLogLog sketches instead of rescanning the input.
    """
    cell_hour = F.when(
        F.isnotnull("cellid"), F.xxhash64("cellid", hour_start("datetime"))
    )
    hll_cols = {
        "approx_cells": "cellid",
        "approx_countries": "countrycode",
        "approx_cell_hours": cell_hour,
    }
    return (
        raw.filter(F.isnotnull("datetime"))
        .select(*alias_columns(day=F.to_date("datetime"), **hll_cols))
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            *[F.hll_sketch_agg(name, sketch_bits).alias(name) for name in hll_cols],
        )
        .withColumn("scope_name", _date_rollup_key(F.col("day")))
        .groupBy("scope_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hll_cols
            ],
        )
    )


def estimate_extract_size(facts: DataFrame) -> DataFrame:
    """Estimate the character and token counts of all facts as one compact JSON array, without building the array."""
    row_json = F.to_json(
        F.struct(
            "grid_id", F.col("ts").cast("string").alias("timestamp"), *EXTRACT_MEASURES
        )
    )
    # Spark serializes whole numbers as "7.0", not "7", so subtract 2 for each. Add 1 for the trailing comma or bracket.
    whole_number_count = sum(
        (F.col(name) == F.rint(name)).cast("int") for name in EXTRACT_MEASURES
    )
    subtotals = (
        facts.select(
            "grid_id",
            "ts",
            (F.length(row_json) - 2 * whole_number_count + 1).alias("characters"),
        )
        .groupingSets([["grid_id"], ["ts"]], "grid_id", "ts")
        .agg(*alias_columns(rows=F.count("*"), characters=F.sum("characters")))
    )

    def sum_hourly_subtotals(name: str) -> Column:
        return count_or_zero(F.sum(F.when(F.isnotnull("ts"), F.col(name))))

    character_count = F.greatest(
        sum_hourly_subtotals("characters") + 1, F.lit(len("[]"))
    )
    return subtotals.agg(
        *alias_columns(
            row_count=sum_hourly_subtotals("rows"),
            grid_count=F.count("grid_id"),
            hour_count=F.count("ts"),
            estimated_characters=character_count,
            estimated_tokens=F.ceil(character_count / CHARACTERS_PER_TOKEN),
        )
    )
