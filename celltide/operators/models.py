"""Persisted risk models. Each model is one catalogue row, and scoring uses native column expressions."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.errors import UnknownModelError
from celltide.functions.basics import alias_columns
from celltide.schemas import CATALOGUE_DDL
from celltide.sources.inputs import create_small_df

# Default model versions for request scoring (profile features) and batch scoring (six-hour features).
SERVING_MODEL = "risk_v1"
BATCH_MODEL = "risk_v2"

# Training feature sets. Imported models declare none, so request scoring uses the profile features for them.
DAY_FEATURE_SET = "day"
SIX_HOUR_FEATURE_SET = "six_hour"


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression model predicting whether a cell's next-hour activity will exceed `target_threshold`."""

    model_version: str
    model_type: str
    features: list[str]
    coefficients: list[float]
    intercept: float
    target_threshold: float
    feature_set: str | None = None

    @classmethod
    def load(cls, catalogue_df: DataFrame, version: str) -> "RiskModel":
        """Load the given model version from the catalogue."""
        model_row = catalogue_df.filter(F.col("model_version") == version).first()
        if model_row is None:
            raise UnknownModelError(f"The model catalogue has no version {version!r}")
        return cls(**model_row.asDict())

    def as_catalogue_row(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with the catalogue schema."""
        return create_small_df(spark, [asdict(self)], CATALOGUE_DDL)

    def log_odds(self) -> Column:
        """Return the log-odds expression. Feature columns are resolved by their saved names, never by position."""
        terms = (
            weight * F.col(name)
            for name, weight in zip(self.features, self.coefficients, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of high activity in the next hour."""
        return sigmoid(self.log_odds())

    def fires(self) -> Column:
        """Return a boolean column that is true when the model predicts high activity."""
        return self.probability() > 0.5


def get_next_version(catalogue_df: DataFrame) -> str:
    """Return an unused version name by incrementing the catalogue's highest `risk_v` number."""
    version_number = F.regexp_extract(
        "model_version", r"\Arisk_v([0-9]+)\z", 1
    ).try_cast("bigint")
    return f"risk_v{(catalogue_df.agg(F.max(version_number)).first()[0] or 0) + 1}"


def rank_feature_weights(catalogue_df: DataFrame) -> DataFrame:
    """Rank each model's features by descending absolute coefficient and label the direction of their effect on risk."""
    rank_window = W.partitionBy("model_version").orderBy(
        F.abs("coefficient").desc(), "position"
    )
    return catalogue_df.select(
        "*", F.posexplode("coefficients").alias("position", "coefficient")
    ).select(
        "model_version",
        F.row_number().over(rank_window).alias("rank_no"),
        "model_type",
        F.get("features", "position").alias("feature_name"),
        "coefficient",
        F.when(F.col("coefficient") > 0, "Positive risk")
        .otherwise("Negative risk")
        .alias("direction"),
    )


def get_model_terms(catalogue_df: DataFrame) -> DataFrame:
    """Return one row per model term: the intercept as term 0, then the coefficients in feature order."""
    terms = F.concat(F.array("intercept"), "coefficients")
    return catalogue_df.select(
        "model_version", F.posexplode(terms).alias("term_no", "coefficient")
    ).select("*", *alias_columns(raises_risk=F.col("coefficient") > 0))
