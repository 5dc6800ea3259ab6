"""Build training sequences from raw documents: quality filtering, near-deduplication, source mixing and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder, and processes the full output of the
previous stage. All stages except the last preserve the columns of `docs`. See the operators in `celltide.llm` for how
edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from celltide.llm.near_duplicates import drop_near_duplicates
from celltide.llm.quality import filter_by_quality, train_classifier
from celltide.llm.queries import (
    SITE_LEVELS,
    read_corpus_table,
    build_training_mix,
    build_training_sequences,
)
from celltide.plans.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `labels`, then drop the documents it rejects and those with no words."""
    return filter_by_quality(
        docs,
        train_classifier(docs, read_corpus_table(spark, sf_dir, "labels")),
        SITE_LEVELS,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document keeps its ID and gets one row for each time it is sampled."""
    return build_training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of token IDs. A document sampled twice during mixing is packed twice."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
