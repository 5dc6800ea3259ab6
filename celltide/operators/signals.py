"""Comparison of three signals on the test day: the risk model, the anomaly score and the day-median rule.

The model predicts the next hour, so it is compared with the rule's flag one hour later. The anomaly score is taken
from the hour in which the prediction is made.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import first_match, alias_columns
from celltide.functions.measures import percent
from celltide.functions.times import hours_between
from celltide.operators.anomalies import with_anomaly_score
from celltide.operators.features import with_six_hour_features
from celltide.operators.models import RiskModel
from celltide.operators.rule_alerts import with_day_median_flag
from celltide.operators.series import repartition_by_cell, cell_time_window
from celltide.plans.ranking import global_window

SIGNALS = ["model", "anomaly", "rule"]
FLAG_COLUMNS = [f"{signal}_flag" for signal in SIGNALS]


def compute_signal_flags(facts: DataFrame, model: RiskModel) -> DataFrame:
    """Return the model's examples with all three flags, and whether the cell's next row is exactly one hour later.

    All signals use windows partitioned by cell, so they share a single shuffle and need no joins.
    """
    cell_window = cell_time_window()
    return (
        with_six_hour_features(
            with_day_median_flag(with_anomaly_score(repartition_by_cell(facts)))
        )
        .withColumns(
            {
                "rule_flag": F.lead("above_day_median").over(cell_window),
                "has_next_hour": hours_between("ts", F.lead("ts").over(cell_window))
                == 1,
            }
        )
        .filter("has_history")
        .dropna(subset=[*model.features, "next_total_activity"])
        .withColumn("model_flag", model.fires())
        .select(
            "grid_id",
            "ts",
            "activity_date",
            "has_next_hour",
            *FLAG_COLUMNS,
            "anomaly_score",
        )
    )


def compare_model_to_rule(signals: DataFrame) -> DataFrame:
    """Count the examples where the model and the rule agree, and those flagged by only one of them."""
    model_flag = F.col("model_flag")
    comparison = first_match(
        [(model_flag == F.col("rule_flag"), "AGREE"), (model_flag, "ML_ONLY")],
        "RULE_ONLY",
    )
    return _count_test_day_examples(
        signals.withColumn("comparison", comparison), ["comparison"]
    ).drop("mean_score")


def count_signal_combinations(signals: DataFrame) -> DataFrame:
    """Return the count, percentage and mean anomaly score for each combination of the three flags."""
    return _count_test_day_examples(signals, FLAG_COLUMNS)


def compute_pairwise_crosstabs(signals: DataFrame) -> DataFrame:
    """Return the 2x2 contingency table for each pair of signals, in long format."""
    pairs = [
        F.struct(
            *alias_columns(
                first_signal=F.lit(first),
                second_signal=F.lit(second),
                first_flag=f"{first}_flag",
                second_flag=f"{second}_flag",
            )
        )
        for first, second in combinations(SIGNALS, 2)
    ]
    pair_window = W.partitionBy("first_signal", "second_signal")
    return (
        count_signal_combinations(signals)
        .select("row_count", F.inline(F.array(*pairs)))
        .groupBy("first_signal", "second_signal", "first_flag", "second_flag")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "row_pct", percent("row_count", F.sum("row_count").over(pair_window))
        )
    )


def _count_test_day_examples(signals: DataFrame, by: list[str]) -> DataFrame:
    """Count the last date's examples that have a next hour. Aggregating all dates first finds that date in one pass."""
    return (
        signals.groupBy("activity_date", "has_next_hour", *by)
        .agg(*alias_columns(row_count=F.count("*"), mean_score=F.avg("anomaly_score")))
        .withColumn("test_date", F.max("activity_date").over(global_window()))
        .filter((F.col("activity_date") == F.col("test_date")) & F.col("has_next_hour"))
        .withColumn(
            "row_pct", percent("row_count", F.sum("row_count").over(global_window()))
        )
        .select(*by, "row_count", "row_pct", "mean_score")
    )
