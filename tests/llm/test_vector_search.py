"""Tests comparing the graph and pivot vector indexes with brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltide.llm import exact_search, vectors
from celltide.llm.exact_search import PivotIndex, quantize_embeddings
from celltide.llm.graph_search import GraphIndex
from celltide.llm.small_world import NO_NODE, build_layers, search_layers
from tests.builders import values
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import create_embeddings_df

INVALID_EMBEDDINGS = [
    (None, [1, 1]),
    (900, None),
    (901, [1, None]),
    (902, [math.nan, 1]),
    (903, [1, -math.inf]),
]


def brute_force_top_k(vector_by_id, query_ids, k, score_fn):
    result = []
    for query_id in query_ids:
        candidates = [
            (-score_fn(vector_by_id[query_id], vector), vec_id)
            for vec_id, vector in vector_by_id.items()
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(result)


def product(one, other):
    return sum(x * y for x, y in zip(one, other))


def cosine(one, other):
    return product(one, other) / (
        math.sqrt(product(one, one)) * math.sqrt(product(other, other))
    )


def generate_clustered_vectors(count, dim, clusters=0, seed=0):
    rng = np.random.default_rng(seed)
    centres = (
        12 * rng.normal(size=(clusters, dim))[np.arange(count) % clusters]
        if clusters
        else 0
    )
    return (centres + rng.normal(size=(count, dim))).astype(np.float32)


@pytest.mark.parametrize("clusters", [0, 40])
def test_graph_search_has_high_recall_on_full_shard(clusters):
    points = generate_clustered_vectors(8192 + 200, 64, clusters)
    unit_vectors, queries = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [8192]
    )
    layers = build_layers(unit_vectors, 16, 64)
    assert [layer.shape for layer in layers] == [
        (8192, 32),
        (512, 16),
        (32, 16),
        (2, 16),
    ]
    actual = (
        search_layers(unit_vectors, layers, queries, 192).best(5).found.reshape(-1, 5)
    )
    expected = np.argsort(-queries @ unit_vectors.T, axis=1)[:, :5]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected, strict=True)
            ]
        )
        / 5
        > 0.97
    )


@pytest.mark.parametrize("count", [1, 2, 3, 9, 700])
def test_neighbour_lists_have_no_gaps_self_loops_or_duplicates(count):
    points = generate_clustered_vectors(count, 8, clusters=3)
    for layer in build_layers(
        points / np.linalg.norm(points, axis=1, keepdims=True), 4, 12
    ):
        for node, slots in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in slots if neighbour != NO_NODE]
            assert slots[: len(neighbours)] == neighbours
            assert (
                len(set(neighbours) - {node})
                == len(neighbours)
                >= min(1, len(layer) - 1)
            )
            assert all(neighbour < len(layer) for neighbour in neighbours)


def test_graph_search_has_high_recall_with_many_near_duplicates():
    points = generate_clustered_vectors(3000 + 200, 64)
    points[::3] = points[0] + 0.01 * points[::3]
    unit_vectors, queries = np.split(
        points.astype(float) / np.linalg.norm(points, axis=1, keepdims=True), [3000]
    )
    actual = (
        search_layers(unit_vectors, build_layers(unit_vectors, 16, 64), queries, 192)
        .best(5)
        .found.reshape(-1, 5)
    )
    expected = np.argsort(-queries @ unit_vectors.T, axis=1)[:, :5]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected, strict=True)
            ]
        )
        / 5
        > 0.97
    )


def test_persisted_shards_are_searched_in_blocks_and_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 25)
    points = generate_clustered_vectors(3000, 24).tolist()
    points[::3] = [points[0]] * 1000
    embeddings = create_embeddings_df(spark, enumerate(points))
    GraphIndex.build(embeddings, str(tmp_path / "index"), shard_rows=1000)
    index = GraphIndex.open(spark, str(tmp_path / "index"))
    queries = embeddings.filter("vec_id % 50 = 0")
    nearest = index.nearest(queries, 5, breadth=24)
    assert not any(
        join in get_physical_plan(nearest) for join in ("Cartesian", "NestedLoop")
    )
    actual = values(nearest, "*")
    expected = brute_force_top_k(dict(enumerate(points)), range(0, 3000, 50), 5, cosine)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(cosine(points[query_id], points[vec_id]), abs=1e-15)
        for query_id, _, vec_id, score in actual
    )
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert index.recall(queries, 5, breadth=24) == recall >= 0.9


def test_graph_index_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1, 0], 2: [0, 2], 3: [0, 1], 4: [-1, 0], 5: [3], 6: [0, 0, 5]}
    pairs = [
        *valid_vectors.items(),
        (3, [0, 1]),
        (3, [7, 7]),
        (7, [0, -0.0]),
        (8, []),
        *INVALID_EMBEDDINGS,
    ]
    embeddings = create_embeddings_df(spark, pairs)
    actual = GraphIndex.build(embeddings, shard_rows=2).nearest(embeddings, 9)
    assert_same_rows(
        actual.collect(), brute_force_top_k(valid_vectors, valid_vectors, 9, cosine)
    )


@pytest.mark.parametrize("clusters", [0, 11])
def test_top_inner_products_are_exact_with_ties_duplicates_and_varying_norms(
    spark, tmp_path, monkeypatch, clusters
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 25)
    points = (
        generate_clustered_vectors(1200, 6, clusters)
        * np.linspace(0.2, 2, 1200, dtype=np.float32)[:, None]
    )
    points[::3] = points[600]
    quantized = quantize_embeddings(
        create_embeddings_df(spark, enumerate(points.tolist())), 2
    )
    PivotIndex.build(
        quantized,
        str(tmp_path / "index"),
        rows_per_pivot=200,
        shard_rows=150,
        sample_rows=300,
    )
    index = PivotIndex.open(spark, str(tmp_path / "index"))
    floored = np.floor(2 * points).astype(int).tolist()
    expected = brute_force_top_k(
        dict(enumerate(floored)), range(0, 1200, 20), 20, product
    )
    assert (
        values(index.top(quantized.filter("vec_id % 20 = 0"), 20, annulus_rows=16), "*")
        == expected
    )


def test_pivot_index_prunes_distant_clusters(spark, monkeypatch):
    visit_counts = []

    def search_shards_spy(shards, visits, *args):
        visit_counts.append(visits.count())
        return vectors.search_shards(shards, visits, *args)

    monkeypatch.setattr(exact_search, "search_shards", search_shards_spy)
    points = generate_clustered_vectors(900, 16, clusters=9)
    quantized = quantize_embeddings(
        create_embeddings_df(
            spark,
            enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist()),
        ),
        64,
    )
    index = PivotIndex.build(quantized, rows_per_pivot=30)
    assert index.top(quantized.filter("vec_id % 20 = 0"), 5).count() == 45 * 5
    assert sum(visit_counts) < 0.3 * 45 * index.shards.count()


def test_pivot_index_handles_edge_case_vectors(spark):
    large = 2**30 + 1
    valid_vectors = {
        1: [1, 0],
        2: [0, 0],
        3: [-4, 1],
        4: [],
        5: [3],
        6: [large, 1, 2],
        7: [large, 0],
        8: [large, -large],
    }
    pairs = [
        *valid_vectors.items(),
        (3, [-4, 1]),
        (3, [7, 7]),
        (9, [1e300, 0]),
        (10, [2.0**31]),
        *INVALID_EMBEDDINGS,
    ]
    quantized = quantize_embeddings(
        create_embeddings_df(spark, pairs, "double"), 1
    ).withColumn("pivot", F.lit("mine"))
    actual = PivotIndex.build(quantized, rows_per_pivot=3).top(quantized, 20)
    assert values(actual, "*") == brute_force_top_k(
        valid_vectors, valid_vectors, 20, product
    )


@pytest.mark.parametrize("pairs", [[], [(0, [1, 2])]], ids=["no rows", "one row"])
def test_search_returns_no_rows_without_candidates(spark, pairs):
    embeddings = create_embeddings_df(spark, pairs, "long")
    assert GraphIndex.build(embeddings).nearest(embeddings, 5).collect() == []
    assert PivotIndex.build(embeddings).top(embeddings, 5).collect() == []
