"""Near-duplicate detection using tensored MinHash LSH and exact verification on the full shingle sets.

The result is equivalent to verifying every pair that collides in an LSH table, without enumerating a bucket's pairs:

1. Collapse documents with identical shingle sets into one node.
2. Build table keys only from half keys shared with another node, so most nodes are in no table.
3. Compare each node with one bucket leader. This resolves isolated pairs, whether or not they match, and groups of
   true duplicates of any size in linear time.
4. In buckets that still contain multiple components, prune nodes that share too few shingles with all other components
   combined, such as those that only have boilerplate in common.
5. Verify the remaining nodes in tiles of bounded size, comparing nodes outside a bucket's largest component with the
   whole bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import flatten_lists, concat_ranges
from celltide.llm.components import (
    find_connected_components,
    compose_roots,
    replace_with_roots,
)
from celltide.llm.frames import (
    with_row_key,
    select_keyed_texts,
    int_div,
    materialize_result,
    with_offsets,
)
from celltide.llm.minhash import TensoredMinHash
from celltide.llm.tasks import map_partitions
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import kept_on_disk, materialize

BLOCK_SHINGLES = 1 << 17
NODE_OVERHEAD = 64
FOLLOWERS_PER_SALT = 100


def find_near_duplicate_groups(
    documents: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept`.

    Null texts and texts with no words never match. Rows are compared by text only, so duplicate rows belong to the same
    group and get the same result. `component_id` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(with_row_key(documents), method).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Deduplicate documents, keeping the first row with the smallest id in each group. All columns are preserved."""
    rows = with_row_key(documents)
    grouped = _assign_duplicate_groups(rows, method)
    keys_to_keep = (
        grouped.filter("kept").groupBy("component").agg(F.min("key").alias("key"))
    )
    keys_to_drop = materialize(
        grouped.select("key").join(keys_to_keep, "key", "left_anti")
    )
    return lookup_join(rows, keys_to_drop, ["key"], "key", "left_anti").select("row.*")


def _assign_duplicate_groups(rows: DataFrame, method: TensoredMinHash) -> DataFrame:
    texts = select_keyed_texts(rows)

    def compute_groups() -> DataFrame:
        signatures = materialize(_compute_signatures(texts, method))
        nodes = materialize(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint", "halves")
            .agg(F.min("key").alias("node"), F.min("doc_id").alias("doc_id"))
        )
        buckets = _build_lsh_buckets(nodes)
        candidate_keys = materialize(
            buckets.select(F.col("node").alias("key")).distinct()
        )
        with kept_on_disk(
            _partition_by_node(_build_shingle_sets(texts, candidate_keys, method))
        ) as shingle_sets:
            roots = _find_duplicate_components(buckets, shingle_sets, method)
        labelled = materialize(
            replace_with_roots(
                nodes.select("fingerprint", "doc_id", F.col("node").alias("component")),
                "component",
                roots,
            )
        )
        component_ids = materialize(
            labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        fingerprints = signatures.select("key", "doc_id", "n_shingles", "fingerprint")
        non_empty_docs = fingerprints.join(
            labelled.drop("doc_id").join(component_ids, "component"), "fingerprint"
        )
        empty_docs = fingerprints.filter(F.col("n_shingles") == 0).withColumns(
            {"component": F.col("key"), "component_id": F.col("doc_id")}
        )
        is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return (
            non_empty_docs.unionByName(empty_docs)
            .drop("fingerprint")
            .withColumn("kept", is_representative)
        )

    return materialize_result(rows.sparkSession, compute_groups)


def _compute_signatures(texts: DataFrame, method: TensoredMinHash) -> DataFrame:
    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_id, text in rows:
            if len(shingles := method.shingles(text)):
                yield key, doc_id, len(shingles), xxhash.xxh3_128_digest(
                    shingles
                ), method.halves(shingles)
            else:
                yield key, doc_id, 0, None, None

    return map_partitions(
        texts,
        hash_partition,
        "key long, doc_id long, n_shingles long, fingerprint binary, halves array<long>",
    )


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return LSH bucket memberships: each (`leader`, `node`) pair and the number of `tables` it occurs in.

    A bucket's leader is the member with the most frequent half keys. Among edited copies of a text, this is the one
    closest to the original, so it matches the most other members. Buckets from different tables that share a leader are
    merged. Lookup tables are materialized before joining so that adaptive query execution can split skewed joins.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_key_counts = materialize(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    tie_break = F.shiftrightunsigned(F.xxhash64("node"), 32) / 2.0**32
    shared_keys = (
        half_keys.join(shared_key_counts, "half")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            (F.sum("count") + tie_break).alias("commonness"),
        )
    )
    # Co-locate similar nodes so that their table entries are combined map-side before the shuffle.
    entries = (
        materialize(
            shared_keys.filter(F.size("halves") > 1).orderBy(
                F.array_min("halves"), "node"
            )
        )
        .select("*", F.posexplode("halves").alias("position", "first"))
        .withColumn(
            "second",
            F.explode(F.slice("halves", F.col("position") + 2, F.size("halves"))),
        )
        .select("node", "commonness", F.xxhash64("first", "second").alias("table_key"))
    )
    buckets = entries.groupBy("table_key").agg(
        F.max_by("node", "commonness").alias("leader"), F.count("*").alias("n")
    )
    leaders = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    return materialize(
        entries.join(leaders, "table_key")
        .groupBy("leader", "node")
        .agg(F.count("*").alias("tables"))
    )


def _find_duplicate_components(
    buckets: DataFrame, shingle_sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return the connected component root of every node with a verified match."""
    followers = buckets.filter(F.col("leader") != F.col("node"))
    most_frequent_leader = F.min_by("leader", F.struct(-F.col("tables"), "leader"))
    leader_pairs = materialize(
        followers.groupBy("node").agg(most_frequent_leader.alias("leader"))
    )
    roots = find_connected_components(
        _verify_leader_links(leader_pairs, shingle_sets, method)
    )
    members = _drop_checked_leaders(followers, leader_pairs).withColumn(
        "component", F.col("node")
    )
    unresolved = _filter_multi_component_buckets(
        materialize(replace_with_roots(members, "component", roots))
    )
    if unresolved.isEmpty():
        return roots
    candidates = _hopeful_nodes(
        unresolved.select("node", "component").distinct().join(shingle_sets, "node"),
        method,
    )
    candidate_buckets = _filter_multi_component_buckets(
        unresolved.join(candidates.select("node"), "node")
    )
    if candidate_buckets.isEmpty():
        return roots
    tiles = (
        _tiles(candidate_buckets, candidates)
        .join(candidates, "node")
        .join(shingle_sets, "node")
    )
    edges = tiles.groupBy("outsider_block", "member_block").applyInArrow(
        lambda tile: _verify_tile_links(tile, method), "a long, b long"
    )
    return compose_roots(roots, find_connected_components(edges))


def _build_shingle_sets(
    texts: DataFrame, candidate_keys: DataFrame, method: TensoredMinHash
) -> DataFrame:
    def shingle_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            shingles = method.shingles(text)
            yield key, shingles, method.halves(shingles)

    candidate_texts = lookup_join(
        texts, candidate_keys, ["key"], "key", "left_semi"
    ).select("key", "text")
    return map_partitions(
        candidate_texts,
        shingle_partition,
        "node long, shingles array<long>, halves array<long>",
    )


def _partition_by_node(shingle_sets: DataFrame) -> DataFrame:
    """Partition and sort the sets by `node` so joins need not shuffle or sort them. Coalescing would undo this."""
    n_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return shingle_sets.repartition(n_partitions, "node").sortWithinPartitions("node")


def _verify_leader_links(
    leader_pairs: DataFrame, shingle_sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return the leader-node edges that meet the similarity threshold.

    The join is salted to spread leaders with many followers across tasks.
    """
    edges = leader_pairs.select(F.col("leader").alias("a"), F.col("node").alias("b"))
    salt_counts = materialize(
        edges.groupBy("a").agg(F.ceil(F.count("*") / FOLLOWERS_PER_SALT).alias("salts"))
    )
    follower_salt = F.pmod(F.xxhash64("b"), "salts")
    leader_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    leaders = salt_counts.join(
        shingle_sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")),
        "a",
    )
    pairs = (
        edges.join(salt_counts, "a")
        .select("a", "b", follower_salt.alias("salt"))
        .join(
            shingle_sets.select(
                F.col("node").alias("b"), F.col("shingles").alias("of_b")
            ),
            "b",
        )
        .join(leaders.select("a", "of_a", leader_salts.alias("salt")), ["a", "salt"])
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    )
    return pairs.filter(method.similar(*sizes)).select("a", "b")


def _drop_checked_leaders(followers: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Return bucket members, excluding leaders already compared with all their followers, which cannot gain an edge."""
    members = followers.select("leader", "node")
    pending_leaders = (
        members.join(checked_pairs, ["leader", "node"], "left_anti")
        .select("leader")
        .distinct()
    )
    return members.unionByName(pending_leaders.withColumn("node", F.col("leader")))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets. `outsider` flags nodes outside their bucket's largest component."""
    mixed_buckets = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    is_outsider = (F.col("component") != F.col("largest")).alias("outsider")
    return materialize(
        members.join(materialize(mixed_buckets), "leader").select(
            "leader", "node", "component", is_outsider
        )
    )


def _hopeful_nodes(nodes: DataFrame, method: TensoredMinHash) -> DataFrame:
    """Return nodes that share enough shingles (`n_shared`) with other components for a new match to be possible."""
    node_sets = materialize(
        nodes.select(
            "node",
            "component",
            F.size("shingles").cast("long").alias("size"),
            "shingles",
        )
    )
    shingles = node_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    # The shared shingles are distinct and each occurs in at least two nodes, so building a hash table from them is
    # cheaper than sorting all shingles for a sort-merge join.
    shared_shingles = materialize(
        shingle_flags.filter("crosses").select("shingle")
    ).hint("shuffle_hash")
    return materialize(
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("n_shared"))
        .join(node_sets.drop("shingles"), "node")
        .filter(method.similar(F.col("n_shared"), F.col("size"), F.col("n_shared")))
    )


def _tiles(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split nodes into blocks and replicate each node to the tiles (block pairs) needed for its bucket comparisons.

    Overlapping buckets form a `family` whose nodes are kept contiguous, so the number of tiles per node does not grow
    with the corpus.
    """
    families = find_connected_components(
        buckets.select(F.col("leader").alias("a"), F.col("node").alias("b"))
    )
    primary_buckets = (
        buckets.groupBy("node").agg(F.min("leader").alias("home")).join(nodes, "node")
    )
    primary_buckets = replace_with_roots(
        primary_buckets.withColumn("family", F.col("node")), "family", families
    )
    offsets = with_offsets(
        primary_buckets,
        [],
        ["family", "home", "component", "node"],
        F.col("size") + NODE_OVERHEAD,
    )
    members = materialize(
        buckets.join(
            offsets.select(
                "node", int_div("offset", BLOCK_SHINGLES).alias("member_block")
            ),
            "node",
        )
    )
    outsiders = members.filter("outsider").withColumnRenamed(
        "member_block", "outsider_block"
    )
    probes = outsiders.join(
        materialize(members.select("leader", "member_block").distinct()), "leader"
    )
    targets = members.join(
        materialize(outsiders.select("leader", "outsider_block").distinct()), "leader"
    )
    return (
        probes.withColumn("asks", F.lit(True))
        .unionByName(targets.withColumn("asks", F.lit(False)))
        .groupBy("outsider_block", "member_block", "node")
        .agg(F.bool_or("asks").alias("asks"), F.bool_or(~F.col("asks")).alias("asked"))
    )


def _verify_tile_links(tile: pa.Table, method: TensoredMinHash) -> pa.Table:
    """Verify a tile's cross-component candidate pairs and return only the edges needed to merge matching components."""
    component, n_shared, is_probe, is_target = (
        tile[name].to_numpy() for name in ("component", "n_shared", "asks", "asked")
    )
    half_keys = flatten_lists(tile["halves"])[0].reshape(len(tile), -1)
    shingles, sizes = flatten_lists(tile["shingles"])
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    starts = sizes.cumsum() - sizes
    in_probe = np.zeros(len(unique_shingles), bool)
    component, edges = component.copy(), []
    for node in np.flatnonzero(is_probe):
        could_match = method.similar(
            np.minimum(n_shared, n_shared[node]), sizes, sizes[node]
        )
        candidates = np.flatnonzero(
            is_target & could_match & (component != component[node])
        )
        candidates = candidates[
            (half_keys[candidates] == half_keys[node]).sum(axis=1) > 1
        ]
        if not len(candidates):
            continue
        probe_shingles = shingles[starts[node] : starts[node] + sizes[node]]
        lengths = sizes[candidates]
        in_probe[probe_shingles] = True
        hits = in_probe[shingles[concat_ranges(starts[candidates], lengths)]]
        in_probe[probe_shingles] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths.cumsum() - lengths, dtype=np.int64
        )
        matched_components = np.unique(
            component[
                candidates[method.similar(intersection_sizes, lengths, sizes[node])]
            ]
        )
        edges += [{"a": component[node], "b": other} for other in matched_components]
        component[np.isin(component, matched_components)] = component[node]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
