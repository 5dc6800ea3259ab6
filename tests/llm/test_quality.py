"""Tests for the quality classifier: held-out accuracy and the effect of site priors on ambiguous texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltide.llm.quality import (
    filter_by_quality,
    score_quality,
    train_classifier,
    with_site,
)
from celltide.llm.queries import SITE_LEVELS, read_corpus_table
from celltide.llm.text_classifier import TextClassifier, extract_text_features
from celltide.sources.inputs import create_small_df
from tests.builders import values
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)

GOOD = generate_text(1, 80)
JUNK = "BUY!! NOW!! $$$ " * 30
UNCLEAR = "12 34 | 56"


@pytest.fixture(scope="module")
def classifier():
    """Return a classifier trained with `UNCLEAR` labelled positive and negative equally often."""
    features = np.array(
        [
            extract_text_features(text.encode())
            for text in (GOOD, JUNK, UNCLEAR, UNCLEAR)
        ]
        * 20
    )
    return TextClassifier.fit(features, np.array([1.0, 0, 1, 0] * 20))


def create_labels_df(spark, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
        "doc_id long, quality int",
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    model = train_classifier(
        documents, labels.filter("doc_id % 2 = 0"), max_examples=150
    )
    held_out = labels.filter("doc_id % 2 = 1").select(
        "doc_id", F.col("quality").alias("label")
    )
    confusion_matrix = Counter(
        values(
            score_quality(documents, model, SITE_LEVELS).join(held_out, "doc_id"),
            "label",
            "kept",
        )
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(1, 8 * confusion_matrix[0, True])


def test_ambiguous_text_falls_back_to_path_then_host_then_global_prior(
    spark, classifier
):
    other_texts_by_site = {
        ("good", "news"): [GOOD] * 30,
        ("good", "blog"): [GOOD] * 30,
        ("good", "ads"): [JUNK] * 12,
        ("good", "new"): [],
        ("good", None): [],
        ("bad", "shop"): [JUNK] * 48,
        ("bad", "new"): [],
        ("sparse", "home"): [JUNK],
        ("unseen", "home"): [],
        (None, "news"): [],
    }
    rows = [
        document_row(doc_id, UNCLEAR, *site)
        for doc_id, site in enumerate(other_texts_by_site)
    ]
    rows += [
        document_row(100, text, *site)
        for site, texts in other_texts_by_site.items()
        for text in texts
    ]
    rows.append(document_row(200, GOOD, "bad", "shop"))
    scored = score_quality(
        create_documents_df(spark, rows), classifier, SITE_LEVELS
    ).collect()
    scored_by_id = {row.doc_id: row for row in scored}
    priors = {
        site: scored_by_id[doc_id].site_prior
        for doc_id, site in enumerate(other_texts_by_site)
    }

    global_prior = np.mean([row.text_quality for row in scored])
    assert (
        priors["unseen", "home"] == priors[None, "news"] == pytest.approx(global_prior)
    )
    assert (
        priors["good", "news"]
        > priors["good", "new"]
        == pytest.approx(priors["good", None])
    )
    assert (
        priors["good", "new"]
        > global_prior
        > priors["sparse", "home"]
        > priors["bad", "shop"]
    )
    assert [scored_by_id[doc_id].kept for doc_id in range(7)] == [
        True,
        True,
        False,
        True,
        True,
        False,
        False,
    ]
    assert scored_by_id[200].kept


def test_sites_within_sampling_noise_get_global_prior(spark, classifier):
    rows = [
        document_row(doc_id, JUNK if doc_id % 4 == 0 else GOOD, f"host {doc_id // 10}")
        for doc_id in range(100)
    ]
    scored = score_quality(
        create_documents_df(spark, rows), classifier, ["source"]
    ).collect()
    assert [row.site_prior for row in scored] == [
        pytest.approx(np.mean([row.text_quality for row in scored]))
    ] * 100


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/a/1?x=/y/",
        "http://m.example.org/page",
        "not a url",
        None,
    ]
    sites = (
        with_site(create_small_df(spark, [{"url": url} for url in urls], "url string"))
        .select("host", "path")
        .collect()
    )
    assert sites == [
        ("example.org", "en"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]


def test_edge_case_rows_and_labels_yield_one_prediction_per_row(spark):
    rows = [*edge_case_documents(), document_row(50, JUNK), document_row(51, JUNK * 2)]
    documents = create_documents_df(spark, rows)
    labels = [
        *((doc_id, 1) for doc_id in range(12)),
        (50, 0),
        (50, 0),
        (51, 0),
        (20, 1),
        (27, 1),
        (None, 0),
        (3, None),
    ]
    model = train_classifier(documents, create_labels_df(spark, labels))
    scored = score_quality(documents, model, SITE_LEVELS).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row["doc_id"] for row in rows
    )
    assert {
        (row.quality, row.kept) for row in scored if row.doc_id in (20, 21, 22)
    } == {(0, False)}
    filtered = filter_by_quality(documents, model, SITE_LEVELS)
    filtered_id_counts = Counter(row.doc_id for row in filtered.collect())
    assert filtered.dtypes == documents.dtypes
    assert filtered_id_counts == Counter(row.doc_id for row in scored if row.kept)
    assert (filtered_id_counts[5], filtered_id_counts[27], filtered_id_counts[50]) == (
        1,
        3,
        0,
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_documents()], ids=["no rows", "odd rows"]
)
def test_filter_keeps_all_non_blank_texts_without_labels(spark, rows):
    documents = create_documents_df(spark, rows)
    filtered = filter_by_quality(
        documents, train_classifier(documents, create_labels_df(spark, [])), SITE_LEVELS
    )
    assert filtered.count() == sum(bool(split_words(row["text"])) for row in rows)
