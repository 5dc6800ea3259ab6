"""Shared utilities for vector indexes: validation, deduplication and sharded search.

Vectors are rows with `vec_id` and `embedding`. A row is dropped if its id or vector is null, or if a component is
null or not finite. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are treated as
zero-padded.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import flatten_lists, from_blob, concat_ranges, to_blob
from celltide.llm.frames import int_div
from celltide.llm.tasks import ship_library
from celltide.plans.joins import lookup_join
from celltide.plans.ranking import get_top_n_per_group
from celltide.plans.scratch import materialize

QUERIES_PER_BLOCK = 2048
POINT_COLUMNS = "vectors binary, copies binary, vec_ids binary"


class Hits(NamedTuple):
    """Search results as parallel arrays: the query's index within its block, the match, and the score."""

    query: np.ndarray
    found: np.ndarray
    score: np.ndarray

    def best(self, limit: int) -> "Hits":
        """Return the top `limit` hits per query, sorted by query, descending score and then `found` to break ties."""
        order = np.lexsort((self.found, -self.score, self.query))
        sorted_queries = self.query[order]
        order = order[
            np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries)
            < limit
        ]
        return Hits(*(values[order] for values in self))


class Points(NamedTuple):
    """A shard's distinct vectors. Point p represents `copies[p]` rows, whose ids are contiguous in `vec_ids`."""

    vectors: np.ndarray
    copies: np.ndarray
    vec_ids: np.ndarray

    @classmethod
    def of(cls, vec_ids: np.ndarray, vectors: np.ndarray) -> "Points":
        """Deduplicate vectors into points. The result does not depend on row order."""
        distinct, point_indices, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            distinct, counts, vec_ids[np.lexsort((vec_ids, point_indices.ravel()))]
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset in `vec_ids` of each point's first id, which is also its smallest."""
        return self.copies.cumsum() - self.copies

    def reordered(self, order: np.ndarray) -> "Points":
        """Return the points permuted by `order`."""
        counts = self.copies[order]
        return Points(
            self.vectors[order],
            counts,
            self.vec_ids[concat_ranges(self.starts[order], counts)],
        )

    def best_rows(self, hits: Hits, query_ids: np.ndarray, limit: int) -> pa.Table:
        """Expand point hits into each query's top rows (`query_id`, `vec_id`, `score`), excluding self-matches."""
        counts = np.minimum(self.copies[hits.found], limit + 1)
        query = np.repeat(hits.query, counts)
        vec_ids = self.vec_ids[concat_ranges(self.starts[hits.found], counts)]
        not_self = vec_ids != query_ids[query]
        top_hits = Hits(
            query[not_self], vec_ids[not_self], np.repeat(hits.score, counts)[not_self]
        ).best(limit)
        return pa.table(
            {
                "query_id": query_ids[top_hits.query],
                "vec_id": top_hits.found,
                "score": top_hits.score,
            }
        )

    def stored(self, storage_dtype: type) -> dict[str, bytes]:
        """Serialize to `POINT_COLUMNS` values, downcasting the vectors to `storage_dtype` if that is lossless."""
        with np.errstate(over="ignore"):
            downcast = self.vectors.astype(storage_dtype)
        points = (
            self._replace(vectors=downcast)
            if np.array_equal(downcast, self.vectors)
            else self
        )
        return {name: to_blob(values) for name, values in points._asdict().items()}

    @classmethod
    def restored(cls, shard: dict, dtype: type) -> "Points":
        """Deserialize the output of `stored`, casting the vectors to `dtype`."""
        vectors, counts, vec_ids = (from_blob(shard[name]) for name in cls._fields)
        return cls(vectors.astype(dtype), counts, vec_ids)


def filter_valid_vectors(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the valid vectors that satisfy `condition`, deduplicated by id."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_rows = rows.filter(F.isnotnull("vec_id") & is_finite & condition)
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension, which is at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 1


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, kind: type
) -> np.ndarray:
    """Convert a vector column to a zero-padded matrix with one row per vector and at least `width` columns."""
    values, lengths = flatten_lists(list_array)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), kind)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def search_shards(
    shards: DataFrame,
    routed_queries: DataFrame,
    search_fn: Callable[[dict, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply `search_fn` to each shard row and each block of queries routed to that shard.

    `routed_queries` has one row per `query_id` and `shard`. A shard is replicated once per `QUERIES_PER_BLOCK` queries,
    so task input stays bounded even when queries are skewed toward one shard.
    """
    ship_library(shards.sparkSession)
    last_block = int_div(F.count("*") - 1, QUERIES_PER_BLOCK).alias("last_block")
    shard_loads = materialize(
        routed_queries.groupBy("shard")
        .agg(last_block)
        .join(shards.select("shard"), "shard")
    )
    query_block = F.pmod(F.xxhash64("query_id"), F.col("last_block") + 1)
    salted_queries = lookup_join(
        routed_queries, shard_loads, ["shard"], "query_id"
    ).withColumn("block", query_block)
    block_ids = F.explode(F.sequence(F.lit(0), F.col("last_block"))).alias("block")
    blocks = shard_loads.select(F.col("shard").alias("shard"), block_ids)
    replicated_shards = lookup_join(shards, blocks, ["shard"], "shard")
    return (
        replicated_shards.groupBy("shard", "block")
        .cogroup(salted_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, queries: search_fn(shard.to_pylist()[0], queries),
            f"query_id long, vec_id long, score {score_type}",
        )
    )


def merge_top_k(hits: DataFrame, limit: int) -> DataFrame:
    """Merge per-shard results into `query_id`, 1-based `rank`, `vec_id` and `score`, breaking ties by smallest id."""
    top_hits = get_top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], limit
    )
    return top_hits.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )
