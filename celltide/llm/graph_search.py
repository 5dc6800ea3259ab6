"""Approximate nearest neighbour search by cosine similarity, merging results from one small-world graph per shard.

See the `vectors` module for which rows are valid. Zero vectors are also excluded, as their cosine is undefined.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.arrays import from_blob, to_blob
from celltide.llm.frames import require_positive, write_large_rows
from celltide.llm.small_world import build_layers, search_layers
from celltide.llm.tasks import ship_library
from celltide.llm.vectors import (
    POINT_COLUMNS,
    Hits,
    Points,
    as_matrix,
    count_and_width,
    merge_top_k,
    search_shards,
    filter_valid_vectors,
)
from celltide.plans.scratch import materialize, create_scratch_folder

QUERIES_PER_BATCH = 256

FindPoints = Callable[[np.ndarray, list[np.ndarray], np.ndarray], Hits]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index with one row per shard, holding its points and a flat adjacency array per layer."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        path: str | None = None,
        shard_rows: int = 8192,
        degree: int = 16,
        breadth: int = 64,
        seed: int = 0,
    ) -> "GraphIndex":
        """Index all valid vectors, writing to a new folder at `path` (a scratch folder by default).

        Rows are hash-partitioned by id into shards of about `shard_rows`, which spreads duplicate vectors across
        shards. Within a shard, duplicates share one node so they cannot displace other neighbours in the graph.
        """
        require_positive(shard_rows=shard_rows, breadth=breadth)
        if degree < 2:
            raise ConfigError(f"degree must be at least 2, not {degree}")
        spark = embeddings_df.sparkSession
        vectors_df = materialize(_filter_nonzero_vectors(embeddings_df))
        count, dim = count_and_width(vectors_df)

        def build_shard(rows: pa.Table) -> pa.Table:
            points = Points.of(
                rows["vec_id"].to_numpy(), as_matrix(rows["embedding"], dim, np.float64)
            )
            points = points.reordered(
                np.random.default_rng(seed).permutation(len(points.vectors))
            )
            layers = [
                to_blob(layer)
                for layer in build_layers(_normalize(points.vectors), degree, breadth)
            ]
            return pa.Table.from_pylist(
                [
                    {
                        "shard": rows["shard"][0],
                        **points.stored(np.float32),
                        "layers": layers,
                    }
                ]
            )

        ship_library(spark)
        shard_id = F.pmod(
            F.xxhash64(F.lit(seed), "vec_id"), F.lit(max(1, -(-count // shard_rows)))
        )
        index_df = (
            vectors_df.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(
                build_shard, f"shard long, {POINT_COLUMNS}, layers array<binary>"
            )
        )
        return cls(
            write_large_rows(
                index_df, path or create_scratch_folder(spark, "graphs").path
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "GraphIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.parquet(path))

    def nearest(
        self, queries_df: DataFrame, limit: int, breadth: int = 192
    ) -> DataFrame:
        """Return each valid query's `limit` approximate nearest neighbours as `query_id`, `rank`, `vec_id`, `score`.

        The score is the double-precision cosine similarity of the original vectors. Self-matches are excluded and ties
        go to the smaller id. A larger `breadth` (beam width) improves recall at the cost of search time.
        """
        require_positive(limit=limit, breadth=breadth)
        beam = max(breadth, limit + 1)
        return self._search(
            queries_df,
            limit,
            lambda vecs, layers, queries: search_layers(vecs, layers, queries, beam),
        )

    def recall(self, queries_df: DataFrame, limit: int, breadth: int = 192) -> float:
        """Return the recall of `nearest`, using a brute-force search of all shards as ground truth."""

        def brute_force_search(
            unit_vectors: np.ndarray, _: list[np.ndarray], queries: np.ndarray
        ) -> Hits:
            scores = queries @ unit_vectors.T
            k = min(limit + 1, len(unit_vectors))
            query, point = np.nonzero(
                scores >= np.partition(scores, -k, axis=1)[:, -k, None] - 1e-12
            )
            return Hits(query, point, scores[query, point])

        ann_df = materialize(self.nearest(queries_df, limit, breadth)).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined_df = self._search(queries_df, limit, brute_force_search).join(
            ann_df, ["query_id", "vec_id"], "left"
        )
        num_hits, num_expected = joined_df.agg(F.count("hit"), F.count("*")).first()
        return num_hits / num_expected if num_expected else 1.0

    def _search(
        self, queries_df: DataFrame, limit: int, find_candidates: FindPoints
    ) -> DataFrame:
        def search(shard: dict, batch: pa.Table) -> pa.Table:
            points = Points.restored(shard, np.float64)
            layers = list(map(from_blob, shard["layers"]))
            unit_vectors = _normalize(points.vectors)
            dim = points.vectors.shape[1]
            results = []
            for chunk in batch.combine_chunks().to_batches(QUERIES_PER_BATCH):
                queries = as_matrix(chunk["embedding"], dim, np.float64)
                hits = find_candidates(
                    unit_vectors, layers, _normalize(queries)[:, :dim]
                )
                rescored = hits._replace(
                    score=_cosine_similarities(
                        queries[hits.query], points.vectors[hits.found]
                    )
                )
                results.append(
                    points.best_rows(rescored, chunk["query_id"].to_numpy(), limit)
                )
            return pa.concat_tables(results)

        max_shard_id = self.shards.agg(F.max("shard")).first()[0] or 0
        shard_ids = F.explode(F.sequence(F.lit(0), F.lit(max_shard_id).cast("long")))
        valid_df = materialize(
            _filter_nonzero_vectors(queries_df).withColumnRenamed("vec_id", "query_id")
        )
        return merge_top_k(
            search_shards(
                self.shards, valid_df.withColumn("shard", shard_ids), search, "double"
            ),
            limit,
        )


def _filter_nonzero_vectors(embeddings_df: DataFrame) -> DataFrame:
    return filter_valid_vectors(embeddings_df, F.exists("embedding", lambda x: x != 0))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squared norm in range while preserving cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    queries = _rescale(queries)
    vectors = _rescale(vectors)
    dot_products = (queries[:, : vectors.shape[1]] * vectors).sum(axis=1)
    return dot_products / (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1)
    )
