"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.frames import with_row_key, select_keyed_texts, require_positive
from celltide.llm.tasks import map_partitions
from celltide.llm.text_classifier import TextClassifier, extract_text_features
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize

MAX_EXAMPLES = 20_000
# Bounds on the parent prior's pseudo-count, in documents. At the upper bound, a site's own documents are negligible.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e12
# Clamp site priors so that strong evidence from the text can always override them.
MAX_SITE_PRIOR = 0.99


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Fit the text classifier on at most `max_examples` labelled documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `quality` (0 or 1). For duplicate ids, labels are averaged and a single text is used.
    Null ids, null labels and texts without words are excluded.
    """
    require_positive(max_examples=max_examples)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    def featurize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, label, extract_text_features(text)) for doc_id, text, label in rows
        )

    schema = "doc_id long, label double, features array<double>"
    featurized = map_partitions(
        texts.join(F.broadcast(sampled_labels), "doc_id"), featurize_partition, schema
    ).dropna()
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return TextClassifier.fit(
        np.array(examples["features"].to_pylist()), examples["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    levels: Sequence[str] = ("host", "path"),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `text_quality`, `site_prior`, the combined `quality` score and `kept` for each input row.

    `levels` lists the site hierarchy columns from coarsest to finest; `with_site` derives them from a URL. The global
    prior is the mean `text_quality` of all documents. Each level's posterior is the site's leave-one-out mean, shrunk
    toward the parent level. Shrinkage is stronger when between-site variance is low or the site has few documents.
    The finest level's posterior is the `site_prior`, whose odds are multiplied by the text's likelihood ratio.

    A document with a null level inherits the parent level's prior. A text that is null or has no words has quality 0,
    is never kept and is excluded from site statistics. Duplicate rows all count. `threshold` is inclusive.
    """
    return _score_rows(with_row_key(documents), classifier, levels, threshold).drop(
        "key"
    )


def filter_by_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    levels: Sequence[str] = ("host", "path"),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their original columns."""
    keyed_rows = with_row_key(documents)
    rejected_keys = materialize(
        _score_rows(keyed_rows, classifier, levels, threshold)
        .filter(~F.col("kept"))
        .select("key")
    )
    return lookup_join(keyed_rows, rejected_keys, ["key"], "key", "left_anti").select(
        "row.*"
    )


def with_site(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add `host` (lowercased, without "www.") and `path` (the first directory). Both are null for a malformed URL."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url_col, F.lit("HOST"))), r"^www\.", ""
    )
    return pages.withColumns(
        {
            "host": host,
            "path": F.regexp_extract(
                F.try_parse_url(url_col, F.lit("PATH")), "^/([^/]*)/", 1
            ),
        }
    )


def _score_rows(
    keyed_rows: DataFrame,
    classifier: TextClassifier,
    levels: Sequence[str],
    threshold: float,
) -> DataFrame:
    text_scores = materialize(
        _compute_text_log_odds(keyed_rows, classifier, levels)
    ).withColumn("chance", _sigmoid(F.col("log_odds")))
    valid_scores = text_scores.filter(F.isnotnull("chance"))
    global_prior = valid_scores.agg(F.avg("chance")).first()[0] or 0.5

    scored, prior = text_scores, F.lit(global_prior)
    for depth in range(len(levels)):
        site = F.col("sites")[depth]
        parent = F.col("sites")[depth - 1] if depth else F.lit("corpus")
        site_stats = materialize(
            valid_scores.filter(F.isnotnull(site))
            .groupBy(site.alias("site"), parent.alias("parent"))
            .agg(
                F.count("*").alias("n"),
                F.avg("chance").alias("mean"),
                F.var_pop("chance").alias("variance"),
            )
        )
        strength = _estimate_prior_strength(site_stats)
        total = (F.col("n") * F.col("mean")).alias("total")
        with_prior = scored.withColumns({"site": site, "prior": prior}).drop(
            "n", "total"
        )
        scored = lookup_join(
            with_prior, site_stats.select("site", "n", total), ["site"], "key", "left"
        )
        posterior = (F.col("total") - F.col("chance") + strength * F.col("prior")) / (
            F.col("n") - 1 + strength
        )
        prior = F.coalesce(posterior, "prior")

    prior = F.greatest(F.lit(1 - MAX_SITE_PRIOR), F.least(F.lit(MAX_SITE_PRIOR), prior))
    prior_log_odds = F.log(F.col("site_prior") / (1 - F.col("site_prior")))
    quality = _sigmoid(F.col("log_odds") - classifier.base_log_odds + prior_log_odds)
    return scored.withColumn("site_prior", prior).select(
        "key",
        "doc_id",
        F.coalesce("chance", F.lit(0.0)).alias("text_quality"),
        "site_prior",
        F.coalesce(quality, F.lit(0.0)).alias("quality"),
        F.coalesce(quality >= threshold, F.lit(False)).alias("kept"),
    )


def _compute_text_log_odds(
    keyed_rows: DataFrame, classifier: TextClassifier, levels: Sequence[str]
) -> DataFrame:
    """Compute each row's text-only `log_odds` and `sites` (one hash per level, null from the first null level on)."""

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *id_fields, text in rows:
            features = extract_text_features(text)
            yield *id_fields, (
                None if features is None else classifier.log_odds(features)
            )

    site_keys, site_key = [], F.lit(0)
    for level in levels:
        site_key = F.when(
            F.isnotnull(site_key) & F.isnotnull(F.col("row")[level]),
            F.xxhash64(site_key, F.col("row")[level]),
        )
        site_keys.append(site_key)
    texts = select_keyed_texts(
        keyed_rows, F.array(*site_keys).cast("array<long>").alias("sites")
    )
    return map_partitions(
        texts,
        score_partition,
        "key long, doc_id long, sites array<long>, log_odds double",
    )


def _estimate_prior_strength(site_stats: DataFrame) -> float:
    """Estimate the parent prior's pseudo-count: within-site variance divided by the variance between sibling sites.

    Both variances are method-of-moments estimates from a nested ANOVA.
    """
    n, mean = F.col("n").cast("double"), F.col("mean")
    parent_stats = site_stats.groupBy("parent").agg(
        F.sum(n * F.col("variance")).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(n * mean * mean) - F.sum(n * mean) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("spread"),
    )
    sums = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns if name != "parent")
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return STRONGEST_PRIOR
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.spread
    return (
        min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if between_var > 0
        else STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
