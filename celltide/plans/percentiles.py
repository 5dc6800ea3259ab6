"""Exact percentiles of groups that are too large for one task.

Spark's `percentile` collects every distinct value of a group in one task, although the result only depends on the two
values around one rank. This module uses a histogram to find the buckets that contain the target ranks, and keeps only
their values for the next pass. Once every remaining bucket is small, it is sorted to select the values at those ranks.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, any_of, as_column, alias_columns
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize

VALUES_PER_TASK = 100_000
NUM_BUCKETS = 16_384


def compute_exact_percentiles(
    df: DataFrame,
    value_col: ColumnOrName,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with a linearly interpolated column per entry of `percentiles` (each from 0 to 1).

    Non-finite values and null grouping keys are ignored. `df` is scanned up to three times, so it should be
    materialized.
    """
    by = list(by)
    values = df.select(*by, as_column(value_col).cast("double").alias("value")).dropna()
    values = values.filter(F.abs("value") <= sys.float_info.max)

    # A range is a contiguous run of a group's sorted values, identified by its zero-based offset `start`.
    ranges = values.groupBy(by).agg(
        *alias_columns(lower=F.min("value"), upper=F.max("value"), size=F.count("*"))
    )
    if _get_max_splittable_size(ranges) <= values_per_task:
        percentile_df = values.groupBy(by).agg(
            F.percentile("value", list(percentiles.values())).alias("found")
        )
        return percentile_df.select(
            *by, *[F.col("found")[i].alias(name) for i, name in enumerate(percentiles)]
        )

    ranges = materialize(
        ranges.withColumns({"start": F.lit(0).cast("bigint"), "total": F.col("size")})
    )
    values = values.withColumns({"start": F.lit(0).cast("bigint"), "copies": F.lit(1)})
    ranks = {
        name: (F.col("total") - 1) * fraction for name, fraction in percentiles.items()
    }
    while True:
        ranges, values = _refine_buckets(ranges, values, by, list(ranks.values()))
        if _get_max_splittable_size(ranges) <= values_per_task:
            return _interpolate_percentiles(
                values.join(ranges, [*by, "start"]), by, ranks
            )


def _get_max_splittable_size(ranges: DataFrame) -> int:
    """Return the size of the largest range with more than one distinct value."""
    return (
        ranges.filter(F.col("lower") < F.col("upper")).agg(F.max("size")).first()[0]
        or 0
    )


def _contains_rank(first_rank: Column, size: Column, rank: Column) -> Column:
    return (first_rank <= rank) & (rank < first_rank + size)


def _refine_buckets(
    ranges: DataFrame, values: DataFrame, by: list[str], ranks: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split each range into buckets. Return those containing a target rank as the new ranges, with their values."""
    range_key = [*by, "start"]
    bucket_key = [*by, "start", "bucket"]
    bucketed_df = lookup_join(values, ranges, range_key, "value").withColumn(
        "bucket",
        F.coalesce(F.width_bucket("value", "lower", "upper", NUM_BUCKETS), F.lit(0)),
    )
    first_rank = (
        F.col("start")
        + F.sum("size").over(W.partitionBy(range_key).orderBy("bucket"))
        - F.col("size")
    )
    rank_filters = [
        _contains_rank(F.col("first"), F.col("size"), round_fn(rank))
        for rank in ranks
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets = materialize(
        bucketed_df.groupBy(*bucket_key, "total")
        .agg(
            *alias_columns(
                lower=F.min("value"), upper=F.max("value"), size=F.sum("copies")
            )
        )
        .withColumn("first", first_rank)
        .filter(any_of(rank_filters))
    )
    target_values = (
        lookup_join(
            bucketed_df,
            target_buckets.select(*bucket_key, "first"),
            bucket_key,
            "value",
        )
        .groupBy(*by, F.col("first").alias("start"), "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return target_buckets.drop("start", "bucket").withColumnRenamed(
        "first", "start"
    ), materialize(target_values)


def _interpolate_percentiles(
    values: DataFrame, by: list[str], ranks: Mapping[str, Column]
) -> DataFrame:
    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                _contains_rank(F.col("first"), F.col("copies"), rank), F.col("value")
            )
        )

    def interpolate(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    first_rank = (
        F.col("start")
        + F.sum("copies").over(W.partitionBy(*by, "start").orderBy("value"))
        - F.col("copies")
    )
    return (
        values.withColumn("first", first_rank)
        .groupBy(by)
        .agg(*[interpolate(ranks[name]).alias(name) for name in ranks])
    )
