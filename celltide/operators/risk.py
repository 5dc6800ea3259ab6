"""Batch and on-request scoring of the risk of high activity in a cell's next hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.errors import UnknownModelError
from celltide.functions.basics import any_of, first_match, is_true, alias_columns
from celltide.functions.levels import batch_risk_level, request_risk_level
from celltide.functions.measures import nan_as_null, round_score
from celltide.functions.text import all_matches, number_text, concat_text
from celltide.operators.anomalies import with_anomaly_score
from celltide.operators.features import (
    latest_day_features,
    filter_requested_cells,
    with_day_features,
    with_point_in_time_profile,
)
from celltide.operators.grid import find_unmapped_cells, with_is_mapped
from celltide.operators.models import DAY_FEATURE_SET, SERVING_MODEL, RiskModel, sigmoid
from celltide.plans.as_of import count_as_of_keys
from celltide.plans.joins import lookup_join
from celltide.plans.ranking import get_top_n
from celltide.plans.scratch import materialize
from celltide.schemas import DAY_FEATURES, FEATURE_KEY

# Inclusive (min, max) bounds for feature overrides in a request; activity_growth is unbounded.
OVERRIDE_RANGES = {
    "avg_activity": (0, float("inf")),
    "active_hours": (0, 24),
    "peak_ratio": (0, float("inf")),
    "variability": (0, float("inf")),
    "internet_share": (0, 1),
}

ADVICE_BY_RISK_LEVEL = {
    "HIGH": "High activity is likely in the next hour; look at this cell now.",
    "MEDIUM": "High activity is possible in the next hour; keep this cell under watch.",
    "LOW": "High activity is unlikely in the next hour; routine monitoring is enough.",
}


def _with_risk_scores(features_df: DataFrame, model: RiskModel) -> DataFrame:
    if missing_cols := [
        name for name in model.features if name not in features_df.columns
    ]:
        raise UnknownModelError(
            f"Model {model.model_version} needs features that are not given: {', '.join(missing_cols)}"
        )
    return (
        features_df.dropna(subset=model.features)
        .withColumn("log_odds", model.log_odds())
        .withColumn("risk_score", 100 * sigmoid(F.col("log_odds")))
        .withColumn("risk_level", batch_risk_level("risk_score"))
    )


def risk_scores(features_df: DataFrame, model: RiskModel) -> DataFrame:
    """Compute a risk score from 0 to 100 and a risk level for each row that has all of the model's features."""
    return _with_risk_scores(features_df, model).select(
        *FEATURE_KEY,
        "risk_score",
        "risk_level",
        F.lit(model.model_version).alias("model_version"),
    )


def get_top_risks(
    features_df: DataFrame, model: RiskModel, limit: int = 20
) -> DataFrame:
    """Return the highest-risk cell-hours with advice, ranked by log-odds because scores saturate at 100."""
    advice = first_match(
        [
            (F.col("risk_level") == level, text)
            for level, text in ADVICE_BY_RISK_LEVEL.items()
        ]
    )
    ranked_df = get_top_n(
        _with_risk_scores(features_df, model),
        [round_score("log_odds").desc(), *FEATURE_KEY],
        limit,
    )
    return ranked_df.select(
        "rank_no", *FEATURE_KEY, "risk_score", "risk_level", advice.alias("reason")
    )


def next_hour_forecasts(facts: DataFrame, model: RiskModel) -> DataFrame:
    """Predict the next-hour probability from each cell's latest day features, skipping cells with missing features."""
    return (
        latest_day_features(facts)
        .dropna(subset=model.features)
        .select(
            "grid_id",
            *alias_columns(
                forecast_ts=F.timestamp_add("HOUR", F.lit(1), "ts"),
                risk_score=model.probability(),
            ),
        )
        .withColumns(
            {
                "risk_level": request_risk_level("risk_score"),
                "model_version": F.lit(model.model_version),
            }
        )
    )


def score_risk_requests(
    requests_df: DataFrame,
    facts: DataFrame,
    cells_df: DataFrame,
    catalogue_df: DataFrame,
) -> DataFrame:
    """Return one row per request, with either a probability and its explanation or an error `status`.

    Features are looked up as of the request time. Trained models use their training feature set, and imported models
    use the cell's profile. Feature values in a request override these. An invalid request does not affect the others.
    """
    as_of_keys_df = materialize(count_as_of_keys(requests_df))
    history_df = filter_requested_cells(facts, as_of_keys_df)
    passthrough_cols = ["anomaly_score", "direction"]
    models_df = _pivot_model_weights(catalogue_df)
    base_features = {name: F.col(f"past.{name}") for name in DAY_FEATURES}
    if (
        "feature_set" in catalogue_df.columns
        and not models_df.filter("takes_day_features").isEmpty()
    ):
        history_df = with_day_features(history_df).withColumn(
            "day", F.struct(*DAY_FEATURES)
        )
        passthrough_cols = [*passthrough_cols, "day"]
        for name, profile_value in base_features.items():
            base_features[name] = F.when(
                F.col("takes_day_features"), F.col(f"past.day.{name}")
            ).otherwise(profile_value)
    enriched_df = requests_df.withColumns(
        {
            "model_version": F.coalesce(
                F.nullif("model_version", F.lit("")), F.lit(SERVING_MODEL)
            ),
            **{name: nan_as_null(name) for name in DAY_FEATURES},
        }
    )
    enriched_df = with_point_in_time_profile(
        enriched_df,
        with_anomaly_score(history_df),
        passthrough_cols,
        "left",
        as_of_keys_df,
    )
    enriched_df = with_is_mapped(
        enriched_df, find_unmapped_cells(as_of_keys_df, cells_df), "request_id"
    )
    enriched_df = lookup_join(
        enriched_df, models_df, ["model_version"], "request_id", "left"
    )

    features = {name: F.coalesce(name, value) for name, value in base_features.items()}
    is_out_of_range = any_of(
        ~F.col(name).between(*bounds) for name, bounds in OVERRIDE_RANGES.items()
    )
    status_rules = [
        (F.isnull("grid_id") | is_out_of_range, "INVALID"),
        (~F.col("is_mapped"), "UNKNOWN_GRID"),
        (F.array_size("missing_features") > 0, "MISSING_FEATURES"),
        (F.isnull("fits_profile"), "UNKNOWN_MODEL"),
        (~F.col("fits_profile"), "WRONG_MODEL"),
    ]
    log_odds = sum(
        (F.col(f"{name}_weight") * value for name, value in features.items()),
        F.col("intercept"),
    )
    is_scorable = F.col("status") == "OK"
    explanation_cols = {
        "top_feature": F.col("heaviest_feature"),
        "top_weight": F.col("heaviest_weight"),
        "anomaly_score": F.col("past.anomaly_score"),
        "direction": F.col("past.direction"),
        "explanation": _build_explanation(),
    }
    return (
        enriched_df.withColumn(
            "missing_features",
            all_matches((value.isNull(), name) for name, value in features.items()),
        )
        .withColumn("status", first_match(status_rules, "OK"))
        .withColumn("risk_score", F.when(is_scorable, sigmoid(log_odds)))
        .select(
            "request_id",
            "grid_id",
            "model_version",
            "status",
            "risk_score",
            request_risk_level("risk_score").alias("risk_level"),
            "missing_features",
            *[
                F.when(is_scorable, value).alias(name)
                for name, value in explanation_cols.items()
            ],
        )
    )


def _pivot_model_weights(catalogue_df: DataFrame) -> DataFrame:
    """Pivot each model's coefficients to one column per profile feature, and add its top feature by absolute weight."""

    def get_weight(name: str) -> Column:
        return F.get(
            "coefficients", (F.array_position("features", name) - 1).cast("int")
        ).alias(f"{name}_weight")

    feature_set = (
        F.col("feature_set") if "feature_set" in catalogue_df.columns else F.lit(None)
    )
    abs_weights = F.transform("coefficients", F.abs)
    top_index = (F.array_position(abs_weights, F.array_max(abs_weights)) - 1).cast(
        "int"
    )
    return catalogue_df.select(
        "model_version",
        "intercept",
        *map(get_weight, DAY_FEATURES),
        (F.sort_array("features") == F.lit(sorted(DAY_FEATURES))).alias("fits_profile"),
        is_true(feature_set == DAY_FEATURE_SET).alias("takes_day_features"),
        F.get("features", top_index).alias("heaviest_feature"),
        F.get("coefficients", top_index).alias("heaviest_weight"),
    )


def _build_explanation() -> Column:
    model_text = concat_text(
        "Model ",
        F.col("model_version"),
        " gives ",
        F.col("heaviest_feature"),
        " the most weight (",
        number_text("heaviest_weight", 3),
        ").",
    )
    score_text = F.coalesce(
        concat_text(number_text("past.anomaly_score", 1), "% from its baseline"),
        F.lit("no score"),
    )
    anomaly_text = concat_text(
        "The cell's activity at ",
        F.col("past.ts"),
        " was ",
        F.col("past.direction"),
        " (",
        score_text,
        ").",
    )
    return F.concat_ws(" ", model_text, anomaly_text)
