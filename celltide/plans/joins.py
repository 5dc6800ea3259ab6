"""Joins that handle skewed keys on the left side."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from celltide.sources.inputs import create_small_df

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 10_000
HOT_KEY_SLOTS = 10_000

LeftJoinType = Literal["inner", "left", "left_semi", "left_anti"]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: LeftJoinType = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Equi-join with salting to distribute each hot key of `df` across tasks. The result equals a plain join's.

    The keys are counted first. Rows with a hot key are then salted with a hash of `salt_by`, which is deterministic
    across task retries, and only the lookup rows for hot keys are replicated. The broadcast list of hot keys has at
    most `HOT_KEY_SLOTS` entries; a key beyond that limit has under 1 / `HOT_KEY_SLOTS` of the rows and is not salted.
    If each key's `count` is already available, pass it as `counted`.
    """
    join_keys = list(join_keys)
    counted = df.groupBy(join_keys).count() if counted is None else counted
    hot_key_counts = counted.select(*join_keys, F.col("count").alias("_rows")).filter(
        F.col("_rows") > rows_per_salt
    )
    hot_key_rows = (
        hot_key_counts.orderBy(F.desc("_rows")).limit(HOT_KEY_SLOTS).collect()
    )
    if not hot_key_rows:
        return df.join(lookup_df, join_keys, how)

    spark = df.sparkSession
    top_key_counts = create_small_df(
        spark, [row.asDict() for row in hot_key_rows], hot_key_counts.schema.toDDL()
    )
    hot_keys = F.broadcast(
        top_key_counts.select(F.struct(*join_keys).alias("_heavy_key"), "_rows")
    )
    # Struct comparison treats null fields as equal, so skewed null keys are salted like any other hot key.
    is_hot_key = F.struct(*join_keys) == F.col("_heavy_key")
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt), F.lit(max_salts)
    )
    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(hot_keys, is_hot_key, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys, is_hot_key, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: LeftJoinType = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Use a broadcast join if the lookup's estimated size is within `broadcast_bytes`, and a salted join otherwise.

    `lookup_df` is scanned twice, so it should be materialized.
    """
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size: eight bytes per field, plus the size of variable-length fields as strings."""
    row_size = F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_size)).first()[0] or 0
