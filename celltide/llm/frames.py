"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.functions.basics import ColumnOrName, as_column
from celltide.plans.scratch import materialize, create_scratch_folder, scratch_scope

# A word is a run of characters other than ASCII whitespace, matching how `bytes.split` splits UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]"

# Parquet settings for rows of a megabyte or more: check the size after every row, and keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def require_positive(**parameters: float) -> None:
    """Raise `ConfigError` naming the first parameter that is not positive."""
    for name, value in parameters.items():
        if not value > 0:
            raise ConfigError(f"{name} must be positive, not {value}")


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all long values."""
    return F.call_function(
        "div", as_column(dividend).cast("long"), F.lit(divisor).cast("long")
    )


def with_row_key(documents_df: DataFrame) -> DataFrame:
    """Add a unique `key`, and nest each document in a `row` struct to avoid name collisions with working columns.

    Operators work on narrow rows and use this join key to reattach the text. It is `doc_id` if that column is unique
    and non-null. Otherwise a surrogate key is generated and materialized so that it is stable across task retries.
    """
    nested_df = documents_df.select(F.struct("*").alias("row"))
    if (
        documents_df.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .isEmpty()
    ):
        return nested_df.withColumn("key", F.col("row.doc_id").cast("long"))
    return materialize(nested_df.withColumn("key", F.monotonically_increasing_id()))


def select_keyed_texts(keyed_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the task inputs from `with_row_key` output: `key`, `doc_id`, `extra_cols` and `text` as UTF-8 bytes."""
    doc_id = F.col("row.doc_id").cast("long")
    text = F.col("row.text").cast("binary")
    return keyed_df.select(
        "key", doc_id.alias("doc_id"), *extra_cols, text.alias("text")
    )


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `weight` (1 per row by default) within each group of `keys`.

    `order_by` must define a total order. To avoid shuffling a whole group into one task, rows are range-partitioned,
    materialized and summed per partition. Only a partition's first group can carry over a sum from earlier partitions,
    so the broadcast holds at most one row per shuffle partition.
    """
    weighted_df = df.withColumn(
        "_weight", F.lit(1) if weight is None else as_column(weight)
    )
    sliced_df = materialize(
        weighted_df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *keys)
    carry_sum = F.sum("_weight").over(W.partitionBy(*keys).orderBy("_slice")) - F.col(
        "_weight"
    )
    carry_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(join_key.alias("_part"), carry_sum.alias("_carried"))
        .filter(F.col("_carried") > 0)
    )
    running_window = (
        W.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    offset = (
        F.coalesce("_carried", F.lit(0))
        + F.sum("_weight").over(running_window)
        - F.col("_weight")
    )
    joined_df = sliced_df.join(
        F.broadcast(carry_df), join_key == F.col("_part"), "left"
    )
    return joined_df.select(*df.columns, offset.alias("offset"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate tables."""
    path = create_scratch_folder(spark, "result").path
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def write_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows that each hold a whole shard to a new Parquet folder, and return a DataFrame that reads from it."""
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
