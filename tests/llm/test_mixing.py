"""Tests for source mixing: exact word-count targets, the epoch cap, and block contents that match reported usage."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.mixing import (
    mix_sources,
    permute_index,
    assign_cyclic_weights,
    sample_shard_counts,
    with_targets,
)
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    edge_case_documents,
    split_words,
)

# Each word encodes its document ID and position so that it can be traced through the mix.
POSITION_TAGGED_DOCUMENTS = [
    document_row(
        doc_id,
        "\n ".join(f"{doc_id}:{pos}" for pos in range(3 + 11 * doc_id % 70)),
        "aabc"[doc_id % 4],
    )
    for doc_id in range(60)
]


def test_excess_from_capped_sources_is_redistributed_within_epoch_cap(spark):
    rows = [
        ("a", 1000, 3.0),
        ("b", 10, 3.0),
        ("c", 280, 2.0),
        (None, 0, 1.0),
        ("unweighed", 10, 0.0),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = dict(
        with_targets(sources, share=1.5, max_epochs=2)
        .select("source", "target")
        .collect()
    )
    assert targets == {"a": 1370, "b": 20, "c": 560, None: 0, "unweighed": 0}
    assert values(with_targets(sources, share=9, max_epochs=2), "target") == [
        (0,),
        (0,),
        (20,),
        (560,),
        (2000,),
    ]
    with pytest.raises(ConfigError, match="negative"):
        with_targets(
            sources.withColumn("weight", -F.col("weight")), share=1, max_epochs=2
        )


def test_shard_counts_have_sampling_variance_and_exact_totals():
    counts = np.array(
        list(sample_shard_counts([60_000, 0, 39_997, 3], [1000] * 100, seed=1))
    )
    assert counts.sum(axis=0).tolist() == [60_000, 0, 39_997, 3]
    assert set(counts.sum(axis=1)) == {1000}
    assert counts[:, 0].std() == pytest.approx((1000 * 0.6 * 0.4) ** 0.5, rel=0.3)


def test_permute_index_is_bijective_for_any_size(spark):
    indices = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("index")
    )
    permutations = defaultdict(list)
    for size, _, permuted in values(
        indices, "id", "index", permute_index(F.col("index"), F.col("id"), F.lit(7))
    ):
        permutations[size].append(permuted)
    assert all(
        sorted(permutation) == list(range(size))
        for size, permutation in permutations.items()
    )
    assert abs(np.corrcoef(permutations[69], range(69))[0, 1]) < 0.4


def test_blocks_usage_and_documents_are_consistent(spark):
    def build_mix(rows):
        return mix_sources(
            create_documents_df(spark, rows),
            {"a": 1, "b": 1.3, "c": 9},
            1.2,
            block_words=16,
            shards=4,
        )

    mix = build_mix(POSITION_TAGGED_DOCUMENTS)
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()
    word_counts = Counter(
        word
        for block in blocks
        for passage in block.passages
        for word in split_words(passage.text)
    )
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in split_words(row.text)
    )
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert all(row.taken == words_per_doc[row.doc_id] for row in usage)
    for source in "abc":
        source_blocks = [block for block in blocks if block.source == source]
        assert sum(block.n_words for block in source_blocks) == round(
            next(row.target for row in usage if row.source == source)
        )
        assert sum(block.n_words != 16 for block in source_blocks) <= 2
    for shard, count in Counter(block.shard for block in blocks).items():
        assert sorted(block.slot for block in blocks if block.shard == shard) == list(
            range(count)
        )
    assert sorted(
        build_mix(POSITION_TAGGED_DOCUMENTS[::-1]).usage().collect()
    ) == sorted(usage)


def test_skewed_high_cardinality_sources_meet_targets_and_fill_each_slot_once(spark):
    documents = spark.range(160_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
    )
    mix = mix_sources(
        documents,
        assign_cyclic_weights(documents, (3, 1, 2)),
        share=1.5,
        block_words=4,
        shards=5,
    )
    sources = (
        mix.usage()
        .groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    )
    sources = sources.toPandas()
    assert len(sources) == 106_667
    assert (sources["taken"] == sources["target"].round()).all()
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    shards = (
        mix.spans.where("place = 0")
        .groupBy("shard")
        .agg(F.count("*"), F.count_distinct("slot"), F.max("slot"))
    )
    _, block_counts, distinct_slots, max_slots = np.array(shards.collect()).T
    assert block_counts.tolist() == distinct_slots.tolist() == (max_slots + 1).tolist()
    assert len(block_counts) == 5 and np.ptp(block_counts) <= 1


def test_block_to_slot_join_is_not_broadcast(spark):
    plan = get_physical_plan(
        mix_sources(
            create_documents_df(spark, POSITION_TAGGED_DOCUMENTS), {"a": 1}
        ).spans
    )
    assert set(re.findall(r"(\w+Join)\nLeft keys \[2\]: \[name#\d+, block#", plan)) == {
        "SortMergeJoin"
    }


def test_edge_case_documents_are_counted_and_mixed(spark):
    rows = edge_case_documents()
    documents = create_documents_df(spark, rows)
    weights = assign_cyclic_weights(documents, (3, 1, 2))
    expected = {"Z": 3, "a": 1, "b": 2, "c": 3, None: 1}
    assert dict(weights.collect()) == expected
    mix = mix_sources(documents, weights, share=1.5)
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    for source in expected:
        source_usage = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_usage) == round(source_usage[0].target)
    assert all(row.taken <= 2 * row.size for row in usage)

    sampled_documents = mix.documents()
    assert sampled_documents.dtypes == documents.dtypes
    assert all(
        row.n_chars == len(row.text) and row.key == "mine"
        for row in sampled_documents.collect()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [document_row(1, None), document_row(2, " ")]],
    ids=["no rows", "no words"],
)
def test_empty_corpus_produces_empty_mix(spark, rows):
    mix = mix_sources(create_documents_df(spark, rows), {"a": 1})
    assert values(mix.usage(), "target", "taken") == [(0, 0)] * len(rows)
    assert mix.documents().collect() == []
