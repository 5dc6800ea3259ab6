"""Look-ahead leakage checks for stored features.

Each feature is recomputed using only `lag`, which cannot read future rows, and compared with every stored row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import any_of, is_true, alias_columns
from celltide.operators.features import DAY_SPAN, SHORT_SPAN
from celltide.operators.series import cell_time_window
from celltide.schemas import FEATURE_KEY

# Relative tolerance for floating-point differences caused by summation order.
TOLERANCE = 1e-9


def compute_expected_day_features(facts: DataFrame) -> DataFrame:
    """Compute the expected 24-row rolling features for each fact row."""
    mean = F.col("mean")
    previous_mean = F.col("earlier_mean")
    share = F.try_divide("internet_activity", "total_activity")
    return _compute_expected_features(
        facts,
        DAY_SPAN,
        activity_growth=F.try_divide(mean - previous_mean, previous_mean),
        internet_share=share,
    )


def compute_expected_six_hour_features(facts: DataFrame) -> DataFrame:
    """Compute the expected six-row rolling features for each fact row."""
    avg_share = sum(_build_lag_columns("internet_share", SHORT_SPAN)) / SHORT_SPAN
    growth = F.col("mean") - F.col("earlier_mean")
    return _compute_expected_features(
        facts, SHORT_SPAN, activity_growth=growth, internet_share_avg=avg_share
    )


def audit_feature_leakage(features_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row with the `checked_rows` and `leaking_rows` counts. Any feature mismatch counts as leakage."""
    feature_names = expected_df.drop(*FEATURE_KEY).columns

    def is_mismatch(name: str) -> Column:
        actual = F.col(name)
        expected = F.col("expected")[name]
        tolerance = TOLERANCE * (
            1 + F.abs(expected) + F.coalesce("expected.avg_activity", F.lit(0.0))
        )
        return (actual.isNull() != expected.isNull()) | is_true(
            F.abs(actual - expected) > tolerance
        )

    expected_struct_df = expected_df.select(
        *FEATURE_KEY, F.struct(*feature_names).alias("expected")
    )
    return features_df.join(expected_struct_df, FEATURE_KEY, "left").agg(
        *alias_columns(
            checked_rows=F.count("*"),
            leaking_rows=F.count_if(any_of(map(is_mismatch, feature_names))),
        )
    )


def _build_lag_columns(col_name: str, window_size: int) -> list[Column]:
    return [
        F.col(col_name),
        *(
            F.lag(col_name, offset).over(cell_time_window())
            for offset in range(1, window_size)
        ),
    ]


def _compute_expected_features(
    facts: DataFrame, window_size: int, **extra_features: Column
) -> DataFrame:
    """Recompute rolling features from lagged values. A cell's first rows have null lags and therefore null features."""

    def rolling_sum(transform) -> Column:
        return F.aggregate("run", F.lit(0.0), lambda acc, x: acc + transform(x))

    mean = F.col("mean")
    return (
        facts.withColumn(
            "run", F.array(*_build_lag_columns("total_activity", window_size))
        )
        .withColumn("mean", rolling_sum(lambda x: x) / window_size)
        .withColumn("earlier_mean", F.lag(mean, window_size).over(cell_time_window()))
        .select(
            "grid_id",
            *alias_columns(
                feature_timestamp="ts",
                avg_activity=mean,
                active_hours=rolling_sum(lambda x: (x > 0).cast("int")),
                peak_ratio=F.try_divide(F.array_max("run"), mean),
                variability=F.sqrt(
                    rolling_sum(lambda x: (x - mean) * (x - mean)) / (window_size - 1)
                ),
                **extra_features,
            ),
        )
    )
