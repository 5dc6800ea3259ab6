"""Proportional stratified interleaving into equal-sized shards that preserve the corpus's source distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.frames import with_row_key, int_div, require_positive, with_offsets
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize


def interleave_into_shards(
    documents: DataFrame,
    shards: int,
    strata_cols: Sequence[str] = ("source",),
    seed: int = 0,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position within the shard) columns, replacing them if they already exist.

    Each stratum is ordered by a seeded hash of `doc_id`, and row r of n gets the fractional rank (r + phase) / n. The
    phase varies by stratum so that small strata don't cluster at the midpoint. Sorting by fractional rank spreads every
    stratum evenly, and the result is split into ranges whose sizes differ by at most one row. Every shard, and every
    contiguous range of slots within it, therefore follows the overall distribution.

    Null is treated as its own stratum. Rows with duplicate or null ids keep their input order and each get a slot. With
    fewer rows than shards, some shards are empty. Text doesn't affect the assignment and is shuffled only once, in the
    final join.
    """
    require_positive(shards=shards)
    keyed_rows = with_row_key(documents)
    hashed = keyed_rows.select(
        "key",
        F.to_json(
            F.struct(*(F.col("row")[name].alias(name) for name in strata_cols))
        ).alias("stratum"),
        F.xxhash64(F.lit(seed), "row.doc_id").alias("draw"),
    )
    stratum_counts = materialize(
        hashed.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    )
    total_rows = stratum_counts.agg(F.sum("stratum_rows")).first()[0] or 1

    ranked = lookup_join(
        with_offsets(hashed, ["stratum"], ["draw", "key"]),
        stratum_counts,
        ["stratum"],
        "key",
    )
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 32) / 2.0**32
    fractional_ranks = ranked.select(
        "key", ((F.col("offset") + phase) / F.col("stratum_rows")).alias("fraction")
    )

    shard = int_div(F.col("offset") * shards, total_rows)
    slot = F.col("offset") - int_div(shard * total_rows + shards - 1, shards)
    global_offsets = with_offsets(fractional_ranks, [], ["fraction", "key"]).select(
        "key", "offset"
    )
    sharded_row = (
        F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return (
        keyed_rows.join(global_offsets, "key")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. A shard may span many tasks; its file names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
