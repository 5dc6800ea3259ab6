"""Model training: example selection, time-based splitting, labelling, fitting and evaluation."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.errors import DataQualityError
from celltide.functions.basics import ColumnOrName, first_match, alias_columns
from celltide.functions.measures import ratio_or_zero
from celltide.operators.hourly import collect_distinct_dates
from celltide.operators.models import RiskModel, sigmoid
from celltide.plans.percentiles import compute_exact_percentiles
from celltide.plans.scratch import materialize

TRAINING_DATES = 6
LABEL_PERCENTILE = 0.95

# Label threshold for the serving model: next-hour activity above this value counts as high.
SERVING_THRESHOLD = 1154.5988

# MLlib's optimiser stalls on features with variance below this, so their weights are initialised to 0.
_LEAST_STARTING_VARIANCE = 1e-4
# Convergence tolerance: stop when another Newton step would reduce the penalised loss by less than this fraction.
_LEAST_GAIN = 1e-7
_MOST_ITERATIONS = 100


def filter_complete_examples(
    features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the rows with no missing values in `feature_cols` or `next_total_activity`."""
    required = [*feature_cols, "next_total_activity"]
    return features.select(
        "grid_id", F.col("feature_timestamp").alias("ts"), *required
    ).dropna(subset=required)


def split_and_label(
    examples: DataFrame,
    threshold: float | None = None,
    training_dates: int | None = TRAINING_DATES,
    percentile: float = LABEL_PERCENTILE,
) -> DataFrame:
    """Split the examples by date and label them, adding `split_name`, `threshold` and `label`.

    The last date is the test set, the first `training_dates` dates are the training set, and any in between are
    unused. If `training_dates` is None, all dates but the last are used for training.
    The label is 1 if the next activity is strictly above the threshold. The threshold defaults to a percentile of the
    training examples only, to avoid test data leakage; without training examples, it and the label are null.
    """
    materialized_df = materialize(examples)
    dates = collect_distinct_dates(materialized_df)
    day = F.to_date("ts")
    split_rules = [
        (day.isin(dates[-1:]), "test"),
        (day.isin(dates[:-1][:training_dates]), "train"),
    ]
    split_df = materialized_df.withColumn(
        "split_name", first_match(split_rules, "unused")
    )
    if threshold is None:
        percentile_df = compute_exact_percentiles(
            split_df.filter("split_name = 'train'"),
            "next_total_activity",
            {"value": percentile},
        )
        threshold = percentile_df.agg(F.max("value")).first()[0]
    return split_df.withColumn("threshold", F.lit(threshold).cast("double")).withColumn(
        "label", (F.col("next_total_activity") > F.col("threshold")).cast("int")
    )


def compute_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return each split's time range, size and share of positive labels."""
    return labelled_df.groupBy("split_name").agg(
        *alias_columns(
            first_ts=F.min("ts"),
            last_ts=F.max("ts"),
            examples=F.count("*"),
            positives=F.count_if(F.col("label") == 1),
            positive_share=F.avg("label"),
            threshold=F.max("threshold"),
        )
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], l2_penalty: float = 1.0
) -> list[float]:
    """Fit an L2-regularised logistic regression and return its intercept and weights.

    The objective is the summed log loss plus `l2_penalty` times half the sum of squared weights. MLlib provides the
    initial weights. The gradient of the full objective, including every feature, is then evaluated over all examples,
    and Newton steps are applied until convergence. The first iteration is usually enough.
    """
    weights = _fit_initial_weights(train_df, feature_cols, l2_penalty)
    ridge = np.array([0.0] + [l2_penalty] * len(feature_cols))
    best_loss, step = np.inf, np.zeros(len(weights))
    for _ in range(_MOST_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            train_df, feature_cols, weights
        )
        loss = loss + ridge @ weights**2 / 2
        gradient = gradient + ridge * weights
        if loss > best_loss:
            step /= 2
            weights = weights + step
            continue
        best_loss = loss
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        weights = weights - step
        if gradient @ step / 2 <= _LEAST_GAIN * loss:
            return weights.tolist()
    raise DataQualityError(
        f"The fit did not converge within {_MOST_ITERATIONS} iterations"
    )


def _fit_initial_weights(
    train_df: DataFrame, feature_cols: Sequence[str], l2_penalty: float
) -> np.ndarray:
    """Fit initial weights with MLlib. It uses the mean loss, so the penalty is divided by the number of examples."""
    example_count, *variances = train_df.agg(
        F.count("*"), *map(F.var_pop, feature_cols)
    ).first()
    low_variance_cols = [
        name
        for name, variance in zip(feature_cols, variances, strict=True)
        if variance < _LEAST_STARTING_VARIANCE
    ]
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_vector")
    classifier = LogisticRegression(
        featuresCol="_vector",
        family="binomial",
        regParam=l2_penalty / example_count,
        standardization=False,
        maxIter=_MOST_ITERATIONS,
    )
    model = classifier.fit(
        assembler.transform(
            train_df.withColumns(dict.fromkeys(low_variance_cols, F.lit(0.0)))
        )
    )
    return np.array([model.intercept, *model.coefficients.toArray()])


def _compute_loss_and_derivatives(
    train_df: DataFrame, feature_cols: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms = [F.lit(1.0), *map(F.col, feature_cols)]
    log_odds = F.col("_log_odds")
    probability = F.col("_chance")
    row_idx, col_idx = np.triu_indices(len(terms))
    log_loss = (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - F.col("label") * log_odds
    )
    loss, *sums = (
        train_df.withColumn(
            "_log_odds",
            sum(term * weight for term, weight in zip(terms, weights.tolist())),
        )
        .withColumn("_chance", sigmoid(log_odds))
        .agg(
            F.sum(log_loss),
            *[F.sum((probability - F.col("label")) * term) for term in terms],
            *[
                F.sum(probability * (1 - probability) * terms[i] * terms[j])
                for i, j in zip(row_idx, col_idx)
            ],
        )
        .first()
    )
    hessian = np.empty((len(terms), len(terms)))
    hessian[row_idx, col_idx] = hessian[col_idx, row_idx] = sums[len(terms) :]
    return loss, np.array(sums[: len(terms)]), hessian


def compute_classification_metrics(
    rows: DataFrame, predicted: Column, actual: Column, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the confusion matrix, accuracy, precision, recall and base rate. Rates with a zero denominator are 0."""
    true_pos = F.count_if(predicted & actual)
    true_neg = F.count_if(~predicted & ~actual)
    return rows.groupBy(*by).agg(
        *alias_columns(
            true_pos=true_pos,
            false_pos=F.count_if(predicted & ~actual),
            true_neg=true_neg,
            false_neg=F.count_if(~predicted & actual),
            accuracy=ratio_or_zero(true_pos + true_neg, F.count("*")),
            precision_rate=ratio_or_zero(true_pos, F.count_if(predicted)),
            recall_rate=ratio_or_zero(true_pos, F.count_if(actual)),
            base_rate=ratio_or_zero(F.count_if(actual), F.count("*")),
        )
    )


def backtest_by_date(features: DataFrame, model: RiskModel) -> DataFrame:
    """Evaluate a saved model's next-hour predictions for each date."""
    actual = F.col("next_total_activity") > model.target_threshold
    examples = filter_complete_examples(features, model.features).withColumn(
        "predicted", model.fires()
    )
    return compute_classification_metrics(
        examples, F.col("predicted"), actual, [F.to_date("ts").alias("activity_date")]
    )
