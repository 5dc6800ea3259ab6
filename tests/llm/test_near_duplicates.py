"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from celltide.llm import near_duplicates
from celltide.llm.components import find_connected_components
from celltide.llm.minhash import TensoredMinHash
from celltide.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from celltide.plans.scratch import kept_on_disk
from celltide.sources.inputs import create_small_df
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicates(rows):
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in split_words(row["text"])]
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if words
            else set()
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j])
    ]
    result = Counter()
    for index, component in reference_connected_components(
        range(len(rows)), edges
    ).items():
        min_doc_id = min(
            {rows[member]["doc_id"] for member in component} - {None}, default=None
        )
        result[
            rows[index]["doc_id"],
            len(shingle_sets[index]),
            min_doc_id,
            min_doc_id == rows[index]["doc_id"],
        ] += 1
    return result


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(["this", "that"])
    return " ".join(words)


def test_clusters_chains_boilerplate_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 6000)
    rng = random.Random(3)
    texts = [
        *(
            apply_random_edits(generate_text("family", 120), rng.randint(1, 5), rng)
            for _ in range(200)
        ),
        *(numbered_words("chain", start, start + 100) for start in range(0, 400, 10)),
        *(
            f"{generate_text('boilerplate', 80)} {generate_text(i, 5 + i)}"
            for i in range(60)
        ),
        *[generate_text("copied", 50)] * 100,
        *(
            numbered_words(f"tie{tag}-", 0, stop)
            for tag in range(30)
            for stop in (79, 104)
        ),
        *(
            numbered_words(f"miss{tag}-", 0, stop)
            for tag in range(30)
            for stop in (78, 104)
        ),
        *["Few Words", "few\n words", "few words more", "ÄRGER", "ärger"],
    ]
    rng.shuffle(texts)
    rows = [document_row(doc_id, text) for doc_id, text in enumerate(texts)]
    assert Counter(
        map(
            tuple,
            find_near_duplicate_groups(create_documents_df(spark, rows)).collect(),
        )
    ) == brute_force_near_duplicates(rows)


def test_leader_comparison_resolves_edited_copies_even_if_first_is_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *_: pytest.fail("The copies were compared in pairs"),
    )
    rng = random.Random(5)
    original = numbered_words("word", 0, 300)
    rows = [
        document_row(doc_id, apply_random_edits(original, 6 - doc_id % 6, rng))
        for doc_id in range(900)
    ]
    assert (
        values(
            find_near_duplicate_groups(create_documents_df(spark, rows)), "component_id"
        )
        == [(0,)] * 900
    )


def test_leader_comparison_resolves_isolated_pairs_among_edge_cases_even_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "_hopeful_nodes",
        lambda *_: pytest.fail("A pair was looked at twice"),
    )
    texts = [
        numbered_words(f"pair{tag}-", 0, stop)
        for tag in range(20)
        for stop in (70 + tag, 104)
    ]
    rows = [
        document_row(doc_id, text) for doc_id, text in enumerate([*texts, None, ""])
    ]
    rows += [
        rows[0],
        document_row(None, texts[3]),
        document_row(5, texts[-1]),
        document_row(None, None),
    ]
    assert Counter(
        map(
            tuple,
            find_near_duplicate_groups(create_documents_df(spark, rows)).collect(),
        )
    ) == brute_force_near_duplicates(rows)


def test_leader_stays_in_bucket_if_member_was_checked_against_different_leader(spark):
    def pairs_df(*pairs):
        return create_small_df(
            spark,
            [{"leader": leader, "node": node} for leader, node in pairs],
            "leader long, node long",
        )

    members = near_duplicates._drop_checked_leaders(
        pairs_df((1, 2), (1, 3), (4, 3), (4, 5)), pairs_df((1, 2), (1, 3), (4, 5))
    )
    assert values(members, "leader", "node") == [(1, 2), (1, 3), (4, 3), (4, 4), (4, 5)]


def test_shingle_sets_are_joined_without_shuffle_and_then_unpersisted(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    shingle_sets = spark.range(50).selectExpr("id AS node", "array(id) AS shingles")
    with kept_on_disk(
        near_duplicates._partition_by_node(shingle_sets)
    ) as persisted_sets:
        plan = get_physical_plan(
            spark.range(9).selectExpr("id * 2 AS node").join(persisted_sets, "node")
        )
    shuffled_for_join = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )
    assert ["shingles" in columns for columns in shuffled_for_join] == [False]
    assert not persisted_sets.storageLevel.useDisk


@pytest.mark.parametrize("families", [50, 400])
def test_tiles_per_node_do_not_grow_with_cluster_count(spark, monkeypatch, families):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 6000)
    chains = [
        {"leader": leader, "node": node, "component": node, "outsider": node != leader}
        for leader in range(4 * families)
        for node in (leader, leader + families)
    ]
    unresolved_buckets = create_small_df(
        spark, chains, "leader long, node long, component long, outsider boolean"
    )
    nodes = spark.range(5 * families).selectExpr(
        "id AS node", "id AS component", "50L AS size"
    )
    assert (
        near_duplicates._tiles(unresolved_buckets, nodes).count() < 1.2 * nodes.count()
    )


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_group(spark):
    rows = [
        *edge_case_documents(),
        document_row(90, generate_text("nameless", 15)),
        document_row(91, generate_text("long", 30_000)[900:]),
    ]
    documents = create_documents_df(spark, rows)
    assert Counter(
        map(tuple, find_near_duplicate_groups(documents).collect())
    ) == brute_force_near_duplicates(rows)
    dropped_rows = Counter(documents.collect()) - Counter(
        drop_near_duplicates(documents).collect()
    )
    assert Counter(row.doc_id for row in dropped_rows.elements()) == {
        27: 2,
        None: 1,
        91: 1,
    }


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_lsh_collision_rate_matches_theoretical_probability():
    minhash, collisions = TensoredMinHash(), []
    for tag in range(1500):
        left, right = (
            minhash.shingles(numbered_words(f"{tag}-", start, start + 74).encode())
            for start in (0, 30)
        )
        collisions.append(
            np.count_nonzero(minhash.halves(left) == minhash.halves(right)) > 1
        )
    assert np.mean(collisions) == pytest.approx(1 - minhash.miss_chance(0.4), abs=0.04)
    assert minhash.miss_chance(0.75) < 1 / 27_000


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_components_are_the_same_with_and_without_contraction(spark, links_per_task):
    nodes = random.Random(4).sample(range(-100, 100), 200)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[-1], node) for node in nodes[150:]),
        (nodes[0], nodes[1]),
    ]
    roots = find_connected_components(
        create_small_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"),
        links_per_task,
    )
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(nodes, edges).items()
        if node != min(component)
    ]
    assert values(roots, "node", "root") == sorted(expected)
