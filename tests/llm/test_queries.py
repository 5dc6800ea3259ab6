"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from celltide.llm import queries
from celltide.plans.scratch import materialize
from tests.builders import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries.NEAR_DUPLICATES_SQL,
        sample_dir,
    )


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_inner_products(spark, sample_dir),
        queries.TOP_INNER_PRODUCTS_SQL,
        sample_dir,
    )


def test_shards_preserve_full_texts(spark, sample_dir, texts):
    actual = values(
        queries.stratified_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
    )
    assert actual == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )


def test_token_files_match_reference_tokenizer(spark, sample_dir, texts):
    expected, start = [], 0
    for doc_id in sorted(texts):
        token_ids = [*reference_token_ids("word_bpe_49k.json", texts[doc_id]), 1]
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert values(queries.compressed_tokens(spark, sample_dir), "*") == expected


def test_packed_sequences_match_reference_tokenizer(spark, sample_dir, texts):
    token_ids = {
        doc_id: [*reference_token_ids("byte_bpe_50k.json", text), 0]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == checksum(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.source_mix,
        queries.word_piece_counts,
        queries.license_scan,
    ],
)
def test_query_returns_one_row_per_document(spark, sample_dir, texts, query):
    assert sorted(row.doc_id for row in query(spark, sample_dir).collect()) == sorted(
        texts
    )


def test_every_fiftieth_vector_gets_five_neighbours(spark, sample_dir):
    vec_ids = pq.read_table(f"{sample_dir}/embeddings.parquet")["vec_id"].to_pylist()
    expected = sorted(
        (vec_id, rank) for vec_id in vec_ids if vec_id % 50 == 0 for rank in range(1, 6)
    )
    assert (
        values(queries.nearest_neighbours(spark, sample_dir), "query_id", "rank")
        == expected
    )


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    junk = [
        document_row(doc_id, "BUY!! NOW!! $$$ " * doc_id) for doc_id in range(50, 60)
    ]
    documents = create_documents_df(
        spark,
        [
            *edge_case_documents(),
            *junk,
            document_row(70, f"{generate_text(11, 97)} more"),
        ],
    )
    labels = [(doc_id, int(doc_id < 50)) for doc_id in (*range(12), 23, *range(50, 55))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    filtered, deduplicated, mixed, packed = (result.collect() for result in results[1:])

    assert {*range(12), 23, 27, 70} <= {row.doc_id for row in filtered}
    assert {row.doc_id for row in filtered}.isdisjoint([20, 21, 22, *range(50, 60)])
    assert Counter(
        row.doc_id for row in (Counter(filtered) - Counter(deduplicated)).elements()
    ) == {27: 2, 70: 1}
    n_words = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=1)
    n_tokens = sum(
        len(reference_token_ids("byte_bpe_50k.json", row.text)) + 1 for row in mixed
    )
    assert sum(row.length for row in packed) == n_tokens


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
