"""Ranking helpers. Sort columns must define a total order (no ties), so ranks are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column, alias_columns
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in a single task, so use it only on small, report-sized results."""
    return W.partitionBy()


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top `limit` rows, numbered from 1 in `rank_no`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(
        "rank_no", F.row_number().over(global_window().orderBy(*order_by))
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_no`.

    For small limits, Spark's window group limit optimisation prunes each task's rows before the shuffle, so large
    groups are cheap. For limits at or above its threshold, the groups are ranked across range partitions.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank_no", F.row_number().over(W.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = rank_large_groups(df, by, order_by)
    return ranked_df.filter(F.col("rank_no") <= limit)


def rank_large_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slices: int | None = None,
) -> DataFrame:
    """Number all rows of each non-null group from 1 in `rank_no`, without shuffling a whole group into one task.

    The rows are range-partitioned, sorted and materialized, which keeps the partitions stable. A row's rank is then
    its position within its partition plus the group's row count in preceding partitions.
    """
    by = list(by)
    sort_cols = [*by, *order_by]
    partitioned_df = (
        df.repartitionByRange(slices, *sort_cols)
        if slices
        else df.repartitionByRange(*sort_cols)
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_rows = F.sum("_rows").over(W.partitionBy(*by).orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        indexed_df.groupBy(*by, "_slice")
        .agg(*alias_columns(_rows=F.count("*"), _first_place=F.min("_place")))
        .select(
            *by, "_slice", (preceding_rows - F.col("_first_place") + 1).alias("_offset")
        )
    )
    return lookup_join(indexed_df, offsets, [*by, "_slice"], "_place").select(
        *df.columns, (F.col("_place") + F.col("_offset")).cast("int").alias("rank_no")
    )


def argmax(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Return an aggregate expression for the non-null numeric key with the largest value. Ties go to the lowest key."""
    candidate = F.when(
        F.isnotnull(key), F.struct(*alias_columns(shortfall=-as_column(value), key=key))
    )
    return F.min(F.when(F.isnotnull(value), candidate))["key"]
