"""Risk model training and scoring jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.jobs.reporting import (
    Report,
    validate_keys_and_count,
    collect_metrics,
    log_metrics,
    require,
)
from celltide.operators.features import day_features, training_table
from celltide.operators.models import (
    BATCH_MODEL,
    DAY_FEATURE_SET,
    SERVING_MODEL,
    SIX_HOUR_FEATURE_SET,
    RiskModel,
    get_next_version,
)
from celltide.operators.risk import (
    score_risk_requests,
    next_hour_forecasts,
    risk_scores,
)
from celltide.operators.training import (
    SERVING_THRESHOLD,
    TRAINING_DATES,
    compute_classification_metrics,
    filter_complete_examples,
    fit_logistic,
    split_and_label,
    compute_class_balance,
)
from celltide.plans.overlap import run_concurrently
from celltide.schemas import DAY_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from celltide.sources.lake import Lake, Release, Table

_FEATURE_SETS = {
    DAY_FEATURE_SET: (day_features, DAY_FEATURES),
    SIX_HOUR_FEATURE_SET: (training_table, SIX_HOUR_FEATURES),
}


def label_examples(
    examples: DataFrame,
    threshold: float | None = None,
    training_dates: int | None = TRAINING_DATES,
) -> tuple[DataFrame, Report]:
    """Split and label the examples, and return them with each split's time range and class balance."""
    labelled = split_and_label(examples, threshold, training_dates)
    split_stats = {
        row.split_name: row.asDict()
        for row in compute_class_balance(labelled).collect()
    }
    if "train" in split_stats:
        require(
            split_stats["train"]["last_ts"] < split_stats["test"]["first_ts"],
            "Training must end before testing starts",
        )
    return labelled, log_metrics("label_examples", **split_stats)


def train_batch_model(
    lake: Lake, facts: DataFrame, version: str = BATCH_MODEL
) -> Report:
    """Train on the six-row window features, labelling the training period's top 5% of hours as high activity."""
    with lake.release() as release:
        return train_model(release, facts, SIX_HOUR_FEATURE_SET, version)


def train_serving_model(
    lake: Lake, facts: DataFrame, version: str = SERVING_MODEL
) -> Report:
    """Train on the 24-row window features with the fixed high-activity threshold. Serving uses the same features."""
    with lake.release() as release:
        return train_model(release, facts, DAY_FEATURE_SET, version, SERVING_THRESHOLD)


def roll_out_model(lake: Lake, facts: DataFrame) -> Report:
    """Train a new serving model version, holding out the last date, and forecast the next hour for each cell.

    The model and its forecasts are committed atomically. Earlier model versions are unchanged.
    """
    with lake.release() as release:
        version = get_next_version(release.read(tables.MODEL_CATALOGUE))
        metrics = train_model(
            release,
            facts,
            DAY_FEATURE_SET,
            version,
            SERVING_THRESHOLD,
            training_dates=None,
        )
        if metrics["trained"]:
            model = RiskModel.load(release.read(tables.MODEL_CATALOGUE), version)
            release.replace(tables.RISK_FORECASTS, next_hour_forecasts(facts, model))
    return metrics


def train_model(
    release: Release,
    facts: DataFrame,
    feature_set: str,
    version: str,
    threshold: float | None = None,
    training_dates: int | None = TRAINING_DATES,
) -> Report:
    """Fit a model, save it in the catalogue, and store and evaluate its predictions for the test date.

    Nothing is saved unless the training set contains both classes.
    """
    build_features, feature_names = _FEATURE_SETS[feature_set]
    labelled, split_stats = label_examples(
        filter_complete_examples(build_features(facts), feature_names),
        threshold,
        training_dates,
    )
    train_stats = split_stats.get("train")
    if train_stats is None or train_stats["positives"] in (0, train_stats["examples"]):
        return log_metrics("train_model", model_version=version, trained=False)

    intercept, *weights = fit_logistic(
        labelled.filter("split_name = 'train'"), feature_names
    )
    fitted_model = RiskModel(
        version,
        "LogisticRegression",
        feature_names,
        weights,
        intercept,
        train_stats["threshold"],
        feature_set,
    )
    catalogue = _replace_version(
        release,
        tables.MODEL_CATALOGUE,
        version,
        fitted_model.as_catalogue_row(release.spark),
    )
    saved_model = RiskModel.load(catalogue, version)
    require(
        saved_model == fitted_model,
        f"The saved model {version} would predict differently from the fitted one",
    )
    predictions = labelled.filter("split_name = 'test'").withColumns(
        {
            "model_version": F.lit(version),
            "probability": saved_model.probability(),
            "predicted": saved_model.fires().cast("int"),
        }
    )
    metrics, _ = run_concurrently(
        release.spark,
        lambda: collect_metrics(
            compute_classification_metrics(
                predictions, F.col("predicted") == 1, F.col("label") == 1
            )
        ),
        lambda: _replace_version(
            release, tables.TEST_PREDICTIONS, version, predictions
        ),
    )
    return log_metrics(
        "train_model",
        model_version=version,
        trained=True,
        threshold=saved_model.target_threshold,
        **metrics,
    )


def import_models(lake: Lake, models: DataFrame) -> DataFrame:
    """Upsert models into the catalogue by version and return the updated catalogue."""
    with lake.release() as release:
        other_versions = release.read(tables.MODEL_CATALOGUE).join(
            models, "model_version", "left_anti"
        )
        return release.replace(
            tables.MODEL_CATALOGUE,
            other_versions.unionByName(models, allowMissingColumns=True),
        )


def score_risk_history(
    lake: Lake, facts: DataFrame, catalogue: DataFrame, version: str = BATCH_MODEL
) -> Report:
    """Score the full feature history with one saved model and overwrite the risk score table."""
    model = RiskModel.load(catalogue, version)
    features = (
        day_features(facts)
        if set(model.features) == set(DAY_FEATURES)
        else training_table(facts)
    )
    with lake.release() as release:
        stored_scores = release.replace(
            tables.RISK_SCORES, risk_scores(features, model)
        )
        scored_rows, is_single_version = run_concurrently(
            lake.spark,
            lambda: validate_keys_and_count(stored_scores, tables.RISK_SCORES),
            stored_scores.filter(F.col("model_version") != version).isEmpty,
        )
        require(is_single_version, "The risk table mixes model versions")
    return log_metrics(
        "score_risk_history", model_version=version, scored_rows=scored_rows
    )


def process_risk_requests(
    lake: Lake,
    requests: DataFrame,
    facts: DataFrame,
    cells: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Score a batch of risk requests, then store and return the responses."""
    return lake.replace(
        tables.RISK_ANSWERS, score_risk_requests(requests, facts, cells, catalogue)
    )


def _replace_version(
    release: Release, table: Table, version: str, df: DataFrame
) -> DataFrame:
    other_versions = release.read(table).filter(F.col("model_version") != version)
    return release.replace(
        table, other_versions.unionByName(df.select(other_versions.columns))
    )
