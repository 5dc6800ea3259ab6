"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.tasks import ship_library
from celltide.plans.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    Each round hooks every node to its smallest neighbour and contracts the resulting trees, which at least halves the
    node count every two rounds. Once at most `edges_per_task` edges remain, they are solved in a single task.
    """
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges_df = materialize(edges_df.filter(F.col("a") != F.col("b")).select(*endpoints))
    if edges_df.count() <= edges_per_task:
        ship_library(edges_df.sparkSession)
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _find_local_components, "node long, root long"
            )
        )
    roots_df = _compress_paths(
        materialize(
            edges_df.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        )
    )
    contracted_df = replace_with_roots(
        replace_with_roots(edges_df, "a", roots_df), "b", roots_df
    ).distinct()
    return compose_roots(
        roots_df, find_connected_components(contracted_df, edges_per_task)
    )


def replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root."""
    lookup_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )


def compose_roots(roots_df: DataFrame, merged_roots_df: DataFrame) -> DataFrame:
    """Update a node-to-root mapping after some of its components have been merged."""
    return materialize(
        replace_with_roots(roots_df, "root", merged_roots_df).unionByName(
            merged_roots_df
        )
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    while not parents_df.join(
        parents_df.select(F.col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents_df = materialize(replace_with_roots(parents_df, "root", parents_df))
    return parents_df


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
