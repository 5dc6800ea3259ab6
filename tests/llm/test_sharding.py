"""Tests for stratified sharding: each row appears once, shards are balanced and source proportions are preserved."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from celltide.errors import ConfigError
from celltide.llm.frames import with_offsets
from celltide.llm.sharding import interleave_into_shards, write_shards
from celltide.sources.inputs import create_small_df
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import document_row, create_documents_df, edge_case_documents

SOURCES = ["hot"] * 500 + ["b"] * 200 + [None] * 80 + ["rare"] * 23
ROWS = [document_row(doc_id, "text", source) for doc_id, source in enumerate(SOURCES)]


@pytest.fixture(autouse=True)
def several_slices(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_offsets_accumulate_across_partitions(spark):
    rows = [
        {"group": source, "place": position, "weight": position % 5}
        for position, source in enumerate(SOURCES)
    ]
    weighted = create_small_df(spark, rows, "group string, place int, weight int")
    actual = with_offsets(weighted, ["group"], ["place"], "weight")
    expected = []
    for source in set(SOURCES):
        group_rows = [row for row in rows if row["group"] == source]
        expected += zip(
            (row["place"] for row in group_rows),
            accumulate((row["weight"] for row in group_rows), initial=0),
        )
    assert values(actual, "place", "offset") == sorted(expected)


def test_source_proportions_are_preserved_per_shard_and_window(spark, tmp_path):
    sharded = interleave_into_shards(create_documents_df(spark, ROWS), 8)
    assert not any(
        operator in get_physical_plan(sharded)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(8):
        part_files = sorted(
            Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet")
        )
        rows = [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert [row["slot"] for row in rows] in (list(range(100)), list(range(101)))
        for window in (rows, rows[:40], rows[55:]):
            source_counts = Counter(row["source"] for row in window)
            for source, count in Counter(SOURCES).items():
                assert abs(source_counts[source] - count * len(window) / len(ROWS)) < 2


def test_assignments_depend_on_seed_not_input_order(spark):
    def get_assignments(rows, seed):
        return values(
            interleave_into_shards(create_documents_df(spark, rows), 3, seed=seed),
            "doc_id",
            "shard",
            "slot",
        )

    assert (
        get_assignments(ROWS, 1)
        == get_assignments(ROWS[::-1], 1)
        != get_assignments(ROWS, 2)
    )


def test_edge_case_rows_are_assigned_slots_with_columns_preserved(spark):
    documents = create_documents_df(spark, edge_case_documents())
    rows = interleave_into_shards(
        documents.withColumn("slot", documents.lang), 40
    ).collect()
    assert Counter(
        tuple(row[name] for name in documents.columns) for row in rows
    ) == Counter(documents.collect())
    assert {row.slot for row in rows} == {0}
    assert len({row.shard for row in rows}) == len(rows)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert interleave_into_shards(create_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ConfigError, match="shards"):
        interleave_into_shards(create_documents_df(spark, []), 0)
