"""Connected components of a narrow layered graph, such as one whose layers are the rows of the grid."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.lattice import floor_div
from celltide.plans.scratch import materialize

LAYERS_PER_BAND = 1024


def iter_contractions(
    edges: DataFrame, by: Sequence[str], layers_per_band: int = LAYERS_PER_BAND
) -> Iterator[DataFrame]:
    """Yield `node` to `root` mappings that, applied in order, label every node with the lowest ID in its component.

    An edge connects node `near` in layer `layer` to node `far` in the next layer, and each layer is assumed to have
    few edges. Each iteration processes bands of layers independently, so the number of edges per task is bounded
    regardless of component size. The bands then become the next iteration's layers, so a billion layers take three
    iterations.
    """
    if layers_per_band < 4:
        raise ValueError("A band needs at least four layers")

    def get_band(layer):
        return floor_div(layer + layers_per_band // 2, layers_per_band)

    edges = materialize(edges)
    while not edges.isEmpty():
        banded_edges = edges.withColumn("band", get_band(F.col("layer")))
        crosses_band = F.col("band") != get_band(F.col("layer") + 1)
        root_mapping = materialize(
            _find_band_components(banded_edges.filter(~crosses_band), list(by))
        )
        yield root_mapping
        edges = banded_edges.filter(crosses_band).select(
            *by, F.col("band").alias("layer"), "near", "far"
        )
        if not edges.isEmpty():
            edges = materialize(
                rename(rename(edges, "near", root_mapping, by), "far", root_mapping, by)
            )


def rename(
    df: DataFrame, node_col: str, root_mapping: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace the node IDs in `node_col` with their roots, leaving unmapped IDs unchanged."""
    joined_df = df.join(
        root_mapping.withColumnRenamed("node", node_col), [*by, node_col], "left"
    )
    return joined_df.withColumn(node_col, F.coalesce("root", node_col)).drop("root")


def _find_band_components(edges: DataFrame, by: list[str]) -> DataFrame:
    def union_find(band: pa.Table) -> pa.Table:
        """Merge each edge's higher root into the lower and compress paths, until its endpoints share a root."""
        nodes, endpoints = np.unique(
            np.concatenate([band["near"].to_numpy(), band["far"].to_numpy()]),
            return_inverse=True,
        )
        src, dst = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        is_non_root = root != np.arange(len(nodes))
        group_values = {
            name: pa.repeat(band[name][0], is_non_root.sum()) for name in by
        }
        return pa.table(
            {
                "node": nodes[is_non_root],
                "root": nodes[root[is_non_root]],
                **group_values,
            }
        )

    schema = edges.select(
        F.col("near").alias("node"), F.col("far").alias("root"), *by
    ).schema
    return edges.groupBy(*by, "band").applyInArrow(union_find, schema)
