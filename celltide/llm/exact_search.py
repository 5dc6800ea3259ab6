"""Exact top-k search by integer inner product, using a pivot-distance index (based on iDistance, Jagadish et al.).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are sorted by distance and
split into shards of thin annuli. A score of at least s requires |q - x|^2 <= |q|^2 + |x|^2 - 2s, and by the triangle
inequality |q - x| is at least the difference between their distances to the pivot. The scores found so far therefore
define a search radius, and annuli outside it are pruned without being read. How well the vectors cluster affects the
amount of pruning, but not the result.

See the `vectors` module for which rows are valid. Vectors with a norm of 2^31 or more are also excluded, so that every
score fits in a long.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm.arrays import from_blob, to_blob
from celltide.llm.frames import (
    int_div,
    require_positive,
    with_offsets,
    write_large_rows,
)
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
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize, create_scratch_folder
from celltide.sources.inputs import create_small_df

MAX_PIVOTS = 1024
ROWS_PER_STEP = 1024
NO_FLOOR = -(2**62)
# Relative tolerance that pads the search radius by far more than any floating-point rounding error.
ROUNDING_ALLOWANCE = 1e-6


def quantize_embeddings(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding`, mapping each component x to floor(scale * x), or null if it can't fit a long."""

    def quantize(value):
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and a table with one row per shard, holding its distance-sorted points and their radius and norm bounds."""

    pivots: np.ndarray
    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        path: str | None = None,
        rows_per_pivot: int = 2048,
        shard_rows: int = 4096,
        sample_rows: int = 16_384,
    ) -> "PivotIndex":
        """Index all valid integer vectors, writing to a new folder at `path` (a scratch folder by default).

        Fits up to `MAX_PIVOTS` pivots with k-means on up to `sample_rows` rows, sampled by id hash. A skewed pivot is
        split into more shards of `shard_rows` rows, even if its vectors are identical.
        """
        require_positive(
            rows_per_pivot=rows_per_pivot,
            shard_rows=shard_rows,
            sample_rows=sample_rows,
        )
        spark = embeddings_df.sparkSession
        vectors_df = materialize(_filter_scorable_vectors(embeddings_df))
        count, dim = count_and_width(vectors_df)
        sample = (
            vectors_df.orderBy(F.xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["embedding"]
        )
        pivots = _fit_pivots(
            as_matrix(sample, dim, np.float64),
            min(-(-count // rows_per_pivot), MAX_PIVOTS),
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            points = Points.of(
                rows["vec_id"].to_numpy(), as_matrix(rows["embedding"], dim, np.int64)
            )
            radii = np.linalg.norm(
                points.vectors - pivots[rows["pivot"][0].as_py()], axis=1
            )
            bounds = {
                "inner": radii.min(),
                "outer": radii.max(),
                "longest": _norms(points.vectors).max(),
            }
            encoded = points.reordered(np.argsort(radii, kind="stable")).stored(np.int8)
            return pa.Table.from_pylist(
                [
                    {
                        "shard": rows["shard"][0],
                        "pivot": rows["pivot"][0],
                        **bounds,
                        **encoded,
                    }
                ]
            )

        ranked_df = with_offsets(
            _with_nearest_pivot(vectors_df, pivots), ["pivot"], ["distance", "vec_id"]
        )
        schema = f"shard long, pivot long, inner double, outer double, longest double, {POINT_COLUMNS}"
        shard_id = int_div("offset", shard_rows) * len(pivots) + F.col("pivot")
        index_df = (
            ranked_df.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(build_shard, schema)
        )
        path = path or create_scratch_folder(spark, "annuli").path
        shards_df = write_large_rows(index_df, f"{path}/shards")
        create_small_df(
            spark, [{"pivots": to_blob(pivots)}], "pivots binary"
        ).write.parquet(f"{path}/pivots")
        return cls(pivots, shards_df)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PivotIndex":
        """Load an existing index from `path`."""
        return cls(
            from_blob(spark.read.parquet(f"{path}/pivots").first().pivots),
            spark.read.parquet(f"{path}/shards"),
        )

    def top(
        self, queries_df: DataFrame, limit: int, annulus_rows: int = 256
    ) -> DataFrame:
        """Return each valid query's top `limit` matches by inner product as `query_id`, `rank`, `vec_id`, `score`.

        Self-matches are excluded and ties go to the smaller id. Each query first searches its home shard, the one its
        own key falls into. The `limit`-th score there is a lower bound that sets the search radius, and only the other
        shards within that radius are then probed.
        """
        require_positive(limit=limit, annulus_rows=annulus_rows)
        pivots = self.pivots

        def search(shard: dict, batch: pa.Table) -> pa.Table:
            return _search_annuli(
                Points.restored(shard, np.int64),
                pivots[shard["pivot"]],
                batch,
                limit,
                annulus_rows,
            )

        valid_df = materialize(
            _filter_scorable_vectors(queries_df).withColumnRenamed("vec_id", "query_id")
        )
        bounds_df = self.shards.select(
            *(F.col(name).alias(name) for name in ("pivot", "shard", "inner", "outer"))
        )
        radial_gap = F.greatest(
            F.col("inner") - F.col("distance"), F.col("distance") - F.col("outer")
        )
        routed_df = materialize(
            lookup_join(
                _with_nearest_pivot(valid_df, pivots).drop("embedding"),
                bounds_df,
                ["pivot"],
                "query_id",
            )
            .groupBy("query_id")
            .agg(F.min_by("shard", F.struct(radial_gap, "shard")).alias("shard"))
            .join(valid_df, "query_id")
        )
        hits_df = materialize(
            search_shards(
                self.shards,
                routed_df.withColumn("floor", F.lit(NO_FLOOR)),
                search,
                "long",
            )
        )

        thresholds_df = hits_df.groupBy("query_id").agg(
            F.when(F.count("*") >= limit, F.min("score")).alias("floor")
        )
        bounded_queries_df = materialize(
            routed_df.withColumnRenamed("shard", "home")
            .join(thresholds_df, "query_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(NO_FLOOR)))
        )
        probes_df = (
            lookup_join(
                self._pivots_in_reach(bounded_queries_df),
                bounds_df,
                ["pivot"],
                "query_id",
            )
            .filter((radial_gap <= F.col("reach")) & (F.col("shard") != F.col("home")))
            .select("query_id", "embedding", "floor", "shard")
        )
        return merge_top_k(
            hits_df.unionByName(search_shards(self.shards, probes_df, search, "long")),
            limit,
        )

    def _pivots_in_reach(self, queries_df: DataFrame) -> DataFrame:
        """Return one row per query and `pivot` whose bounding ball overlaps the query's search radius.

        `distance` is the query's distance to the pivot, and `reach` is its search radius for that pivot.
        """
        pivots = self.pivots
        outer_radii = np.full(len(pivots), -np.inf)
        max_norms = np.zeros(len(pivots))
        for pivot, *bounds in (
            self.shards.groupBy("pivot").max("outer", "longest").collect()
        ):
            outer_radii[pivot], max_norms[pivot] = bounds

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, queries in _iter_batch_slices(
                batches, pivots, max(1, 16 * ROWS_PER_STEP // len(pivots))
            ):
                dists = _distances(queries, pivots)
                radii = _search_radius(
                    _norms(queries)[:, None],
                    max_norms,
                    chunk["floor"].to_numpy()[:, None],
                    dists,
                )
                query, pivot = np.nonzero(dists - outer_radii <= radii)
                routes = {
                    "pivot": pivot,
                    "distance": dists[query, pivot],
                    "reach": radii[query, pivot],
                }
                yield _append_columns(chunk.take(query), routes)

        return queries_df.mapInArrow(
            route,
            f"{queries_df.schema.toDDL()}, pivot long, distance double, reach double",
        )


def _filter_scorable_vectors(embeddings_df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    return filter_valid_vectors(embeddings_df, squared_norm < 2.0**62)


def _fit_pivots(sample: np.ndarray, count: int, num_iterations: int = 8) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:count], axis=0)
    for _ in range(num_iterations):
        chunks = np.array_split(sample, -(-len(sample) // ROWS_PER_STEP))
        labels = np.concatenate(
            [_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.array(
            [sample[labels == pivot].mean(axis=0) for pivot in np.unique(labels)]
        )
    return pivots


def _with_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_batch_slices(batches, pivots, ROWS_PER_STEP):
            dists = _distances(matrix, pivots)
            yield _append_columns(
                chunk, {"pivot": dists.argmin(axis=1), "distance": dists.min(axis=1)}
            )

    ship_library(vectors.sparkSession)
    return vectors.mapInArrow(
        assign_pivots, f"{vectors.schema.toDDL()}, pivot long, distance double"
    )


def _search_annuli(
    points: Points, pivot: np.ndarray, batch: pa.Table, limit: int, annulus_rows: int
) -> pa.Table:
    """Scan a shard's annuli nearest-first for each query, stopping at the first one outside its search radius."""
    queries = as_matrix(batch["embedding"], len(pivot), np.int64)[:, : len(pivot)]
    threshold = batch["floor"].to_numpy().copy()
    norms = _norms(queries)
    dists = _norms(queries - pivot)
    radii = _norms(points.vectors - pivot)
    max_norm = _norms(points.vectors).max()
    starts = np.arange(0, len(radii), annulus_rows)
    inner_radii = np.minimum.reduceat(radii, starts)
    outer_radii = np.maximum.reduceat(radii, starts)
    gaps = np.maximum(inner_radii - dists[:, None], dists[:, None] - outer_radii)
    # float64 multiplication is much faster than int64, and is exact as long as no sum can exceed 2^53.
    dtype = np.float64 if norms.max() * max_norm < 2.0**52 else np.int64
    queries = queries.astype(dtype)
    vectors = points.vectors.astype(dtype)
    id_order = np.argsort(points.vec_ids[points.starts])
    id_rank = np.argsort(id_order)

    top_hits = Hits(*np.empty((3, 0), np.int64))
    for annuli in gaps.argsort(axis=1).T:
        active = np.flatnonzero(
            gaps[np.arange(len(gaps)), annuli]
            <= _search_radius(norms, max_norm, threshold, dists)
        )
        if not len(active):
            break
        candidates = [top_hits]
        for annulus in np.unique(annuli[active]):
            group = active[annuli[active] == annulus]
            start = starts[annulus]
            scores = (queries[group] @ vectors[start : start + annulus_rows].T).astype(
                np.int64
            )
            # Keep `limit` + 1 points, since one may be a self-match.
            if scores.shape[1] > limit:
                threshold[group] = np.maximum(
                    threshold[group],
                    np.partition(scores, -limit - 1, axis=1)[:, -limit - 1],
                )
            query, point = np.nonzero(scores >= threshold[group, None])
            candidates.append(
                Hits(group[query], id_rank[start + point], scores[query, point])
            )
        top_hits = Hits(*map(np.concatenate, zip(*candidates))).best(limit + 1)
        cutoff_idx = (
            np.flatnonzero(top_hits.query[limit:] == top_hits.query[:-limit]) + limit
        )
        np.maximum.at(threshold, top_hits.query[cutoff_idx], top_hits.score[cutoff_idx])
    return points.best_rows(
        top_hits._replace(found=id_order[top_hits.found]),
        batch["query_id"].to_numpy(),
        limit,
    )


def _search_radius(
    length: np.ndarray, longest: np.ndarray, threshold: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Return the maximum distance from a query at which a vector with norm <= `longest` can score `threshold`."""
    tolerance = ROUNDING_ALLOWANCE * (length + longest + distance)
    return np.sqrt(np.maximum(length**2 + longest**2 - 2.0 * threshold, 0)) + tolerance


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_dists = (
        _norms(vectors)[:, None] ** 2 + _norms(pivots) ** 2 - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def _iter_batch_slices(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    dim = pivots.shape[1]
    for batch in batches:
        for start in range(0, len(batch), rows):
            chunk = batch.slice(start, rows)
            yield chunk, as_matrix(chunk["embedding"], dim, np.float64)[:, :dim]


def _append_columns(
    batch: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
