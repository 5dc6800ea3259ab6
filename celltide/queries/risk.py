"""Queries that train risk models, score with them and compare their predictions with anomaly and rule signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.jobs.risk import (
    process_risk_requests,
    import_models,
    label_examples,
    roll_out_model,
    score_risk_history,
    train_batch_model,
    train_serving_model,
)
from celltide.operators import signals
from celltide.operators.features import training_table
from celltide.operators.models import get_model_terms, rank_feature_weights
from celltide.operators.risk import get_top_risks
from celltide.operators.training import (
    filter_complete_examples,
    backtest_by_date,
    split_and_label,
    compute_class_balance,
)
from celltide.queries.shared_sql import (
    BATCH_RISKS,
    REQUEST_PROFILES,
    REQUEST_RISK_LEVEL,
    SCORED_FACTS,
    SIX_HOUR_ROWS,
    render_for_each,
    log_odds,
    format_number_sql,
)
from celltide.queries.support import (
    load_batch_model,
    read_cell_ids,
    create_scratch_lake,
    read_facts,
)
from celltide.schemas import DAY_FEATURES, SHAPE_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from celltide.sources.inputs import read_input

_TEST_DAY_SIGNALS = f"""{BATCH_RISKS}, {SCORED_FACTS},
ruled AS (
    SELECT grid_id, ts - INTERVAL 1 HOUR AS ts, day_median > 0 AND total_activity >= 1.5 * day_median AS rule_flag
    FROM (SELECT *, median(total_activity) OVER (PARTITION BY grid_id, ts::DATE) AS day_median FROM warehouse_activity)
),
signals AS (
    SELECT risk_score > 50 AS model_flag, direction <> 'NORMAL' AS anomaly_flag, rule_flag, anomaly_score
    FROM examples JOIN ruled USING (grid_id, ts) JOIN scored USING (grid_id, ts)
    WHERE ts::DATE = (SELECT max(ts)::DATE FROM examples)
)"""

_COUNT_AND_SHARE = (
    "count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM signals) AS row_pct"
)


def _read_model_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "risk_models")


def _compute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.compute_signal_flags(
        read_facts(spark, data_dir), load_batch_model(spark, data_dir)
    )


def _process_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_input(spark, data_dir, "risk_requests")
    facts = read_facts(spark, data_dir)
    return process_risk_requests(
        create_scratch_lake(spark),
        requests,
        facts,
        read_cell_ids(spark, data_dir),
        _read_model_catalogue(spark, data_dir),
    )


def _build_example_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_examples(
        training_table(read_facts(spark, data_dir)), SIX_HOUR_FEATURES
    ).drop(*SIX_HOUR_FEATURES)


def labelled_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples chronologically and label them using a threshold computed from the training split only."""
    labelled, _ = label_examples(_build_example_targets(spark, data_dir))
    return labelled.select(
        "grid_id", "ts", "split_name", "next_total_activity", "threshold", "label"
    )


LABELLED_CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {SIX_HOUR_ROWS},
split AS (
    SELECT grid_id, ts,
        CASE WHEN ts::DATE = max(ts::DATE) OVER () THEN 'test'
            WHEN dense_rank() OVER (ORDER BY ts::DATE) <= 6 THEN 'train'
            ELSE 'unused' END AS split_name,
        next_total_activity
    FROM six_hour WHERE next_total_activity IS NOT NULL AND active_hours > 0
)
SELECT *, (next_total_activity > threshold)::INT AS label
FROM (
    SELECT *, (SELECT quantile_cont(next_total_activity, 0.95) FROM split WHERE split_name = 'train') AS threshold
    FROM split
)
"""


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's time range, size and positive rate, to compare class balance between train and test."""
    return compute_class_balance(
        split_and_label(_build_example_targets(spark, data_dir))
    )


SPLIT_CLASS_BALANCE_SQL = f"""
SELECT split_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS examples,
    count(*) FILTER (label = 1) AS positives, avg(label) AS positive_share, threshold
FROM ({LABELLED_CHRONOLOGICAL_SPLIT_SQL}) GROUP BY split_name, threshold
"""


def risk_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-hour risk model, and return its predictions for the test date."""
    lake = create_scratch_lake(spark)
    train_batch_model(lake, read_facts(spark, data_dir))
    return lake.read(tables.TEST_PREDICTIONS).drop("model_version")


def risk_model_training_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 24-hour serving model, and return its predictions for the test date."""
    lake = create_scratch_lake(spark)
    train_serving_model(lake, read_facts(spark, data_dir))
    return lake.read(tables.TEST_PREDICTIONS).drop("model_version")


def risk_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the six-hour risk model, and return its intercept and coefficients for a sanity check."""
    lake = create_scratch_lake(spark)
    train_batch_model(lake, read_facts(spark, data_dir))
    return get_model_terms(lake.read(tables.MODEL_CATALOGUE)).drop("model_version")


def model_catalogue_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by absolute coefficient, largest first."""
    return rank_feature_weights(_read_model_catalogue(spark, data_dir))


MODEL_CATALOGUE_WEIGHTS_SQL = """
SELECT model_version,
    (row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, place))::INT AS rank_no,
    model_type, feature_name, coefficient, if(coefficient > 0, 'Positive risk', 'Negative risk') AS direction
FROM (
    SELECT *, unnest(features) AS feature_name, unnest(coefficients) AS coefficient,
        generate_subscripts(features, 1) AS place
    FROM risk_models
)
"""


def batch_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feature history with the saved six-hour model, and return the stored risk table."""
    lake = create_scratch_lake(spark)
    score_risk_history(
        lake, read_facts(spark, data_dir), _read_model_catalogue(spark, data_dir)
    )
    return lake.read(tables.RISK_SCORES)


BATCH_RISK_SCORING_SQL = f"""
WITH {BATCH_RISKS}
SELECT grid_id, ts AS feature_timestamp, risk_score, risk_level, 'risk_v2' AS model_version FROM examples
"""


def risk_attention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty cell-hours with the highest predicted risk, each with a recommended operator action."""
    return get_top_risks(
        training_table(read_facts(spark, data_dir)), load_batch_model(spark, data_dir)
    )


RISK_ATTENTION_REPORT_SQL = f"""
WITH {BATCH_RISKS}
SELECT (row_number() OVER (ORDER BY round(z, 6) DESC, grid_id, ts))::INT AS rank_no, grid_id, ts AS feature_timestamp,
    risk_score, risk_level, 'High activity is ' || CASE risk_level
        WHEN 'HIGH' THEN 'likely in the next hour; look at this cell now.'
        WHEN 'MEDIUM' THEN 'possible in the next hour; keep this cell under watch.'
        ELSE 'unlikely in the next hour; routine monitoring is enough.' END AS reason
FROM examples QUALIFY rank_no <= 20
"""


def risk_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score for each queued risk request, or an error status if it cannot be scored."""
    return _process_risk_requests(spark, data_dir).select(
        "request_id", "status", "risk_score", "risk_level"
    )


RISK_REQUEST_SCORING_SQL = f"""
WITH {REQUEST_PROFILES},
asked AS (SELECT * REPLACE ({render_for_each("if(isnan({0}), NULL, {0}) AS {0}", DAY_FEATURES)}) FROM risk_requests),
resolved AS (
    SELECT r.request_id, m.*, {render_for_each("coalesce(r.{0}, p.{0}) AS {0}", SHAPE_FEATURES)},
        coalesce(r.internet_share, profile_share) AS resolved_share,
        CASE WHEN r.grid_id IS NULL OR r.avg_activity < 0 OR r.active_hours NOT BETWEEN 0 AND 24 OR r.peak_ratio < 0
                OR r.variability < 0 OR r.internet_share NOT BETWEEN 0 AND 1 THEN 'INVALID'
            WHEN NOT EXISTS (FROM grid_reference WHERE cell_id = r.grid_id) THEN 'UNKNOWN_GRID'
            WHEN last_ts IS NULL AND ({render_for_each("r.{0} IS NULL", DAY_FEATURES, " OR ")}) THEN 'MISSING_FEATURES'
            WHEN features IS NULL THEN 'UNKNOWN_MODEL' WHEN features <> {DAY_FEATURES} THEN 'WRONG_MODEL'
            ELSE 'OK' END AS status
    FROM asked r LEFT JOIN profiles p ON p.request_id = r.request_id
    LEFT JOIN risk_models m ON m.model_version = coalesce(nullif(r.model_version, ''), 'risk_v1')
)
SELECT request_id, status, if(status = 'OK', 1 / (1 + exp(-({log_odds("resolved_share")}))), NULL) AS risk_score,
    {REQUEST_RISK_LEVEL} AS risk_level
FROM resolved
"""


def risk_request_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each risk request's result: missing features, or the top-weighted feature and latest anomaly score."""
    status = F.col("status")
    return _process_risk_requests(spark, data_dir).select(
        "request_id",
        "status",
        F.when(
            status == "MISSING_FEATURES", F.array_join("missing_features", ", ")
        ).alias("missing_features"),
        F.when(status == "OK", F.col("model_version")).alias("model_version"),
        "top_feature",
        "top_weight",
        "anomaly_score",
        "direction",
        F.col("explanation").alias("explanation_note"),
    )


RISK_REQUEST_EXPLANATIONS_SQL = f"""
WITH {SCORED_FACTS}, answers AS ({RISK_REQUEST_SCORING_SQL}), weights AS ({MODEL_CATALOGUE_WEIGHTS_SQL})
SELECT request_id, status,
    if(status = 'MISSING_FEATURES', concat_ws(', ',
        {render_for_each("if(coalesce(isnan(r.{0}), true), '{0}', NULL)", DAY_FEATURES)}), NULL) AS missing_features,
    w.model_version, feature_name AS top_feature, coefficient AS top_weight, anomaly_score, s.direction,
    'Model ' || w.model_version || ' gives ' || feature_name || ' the most weight ('
    || {format_number_sql("coefficient", 3)} || ').'
    || coalesce(' The cell''s activity at ' || ts || ' was ' || s.direction
        || ' (' || coalesce({format_number_sql("anomaly_score", 1)} || '% from its baseline', 'no score') || ').', '')
    AS explanation_note
FROM risk_requests r JOIN answers USING (request_id)
LEFT JOIN weights w
    ON rank_no = 1 AND w.model_version = if(status = 'OK', coalesce(nullif(r.model_version, ''), 'risk_v1'), NULL)
LEFT JOIN scored s ON s.grid_id = if(status = 'OK', r.grid_id, NULL) AND ts <= coalesce(as_of, 'infinity')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) = 1
"""


def risk_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a new serving model, and return its next-hour forecast for each cell."""
    lake = create_scratch_lake(spark)
    import_models(lake, _read_model_catalogue(spark, data_dir))
    roll_out_model(lake, read_facts(spark, data_dir))
    return lake.read(tables.RISK_FORECASTS)


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved six-hour model and return its confusion matrix and classification metrics per date."""
    return backtest_by_date(
        training_table(read_facts(spark, data_dir)), load_batch_model(spark, data_dir)
    )


STORED_MODEL_BACKTEST_SQL = f"""
WITH {BATCH_RISKS}
SELECT ts::DATE AS activity_date, count(*) FILTER (predicted AND actual) AS true_pos,
    count(*) FILTER (predicted AND NOT actual) AS false_pos, count(*) FILTER (NOT predicted AND NOT actual) AS true_neg,
    count(*) FILTER (NOT predicted AND actual) AS false_neg, avg((predicted = actual)::INT) AS accuracy,
    coalesce(avg(actual::INT) FILTER (predicted), 0) AS precision_rate,
    coalesce(avg(predicted::INT) FILTER (actual), 0) AS recall_rate, avg(actual::INT) AS base_rate
FROM (SELECT ts, risk_score > 50 AS predicted, next_total_activity > target_threshold AS actual FROM examples)
GROUP BY activity_date
"""


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's predictions on the test date with the daily-median rule evaluated one hour later."""
    return signals.compare_model_to_rule(_compute_signals(spark, data_dir))


MODEL_RULE_AGREEMENT_SQL = f"""
WITH {_TEST_DAY_SIGNALS}
SELECT CASE WHEN model_flag = rule_flag THEN 'AGREE' WHEN model_flag THEN 'ML_ONLY' ELSE 'RULE_ONLY' END AS comparison,
    {_COUNT_AND_SHARE}
FROM signals GROUP BY comparison
"""


def three_signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of the model, anomaly and daily-median rule flags on the test date."""
    return signals.count_signal_combinations(_compute_signals(spark, data_dir))


THREE_SIGNAL_OVERLAP_SQL = f"""
WITH {_TEST_DAY_SIGNALS}
SELECT model_flag, anomaly_flag, rule_flag, {_COUNT_AND_SHARE}, avg(anomaly_score) AS mean_score
FROM signals GROUP BY model_flag, anomaly_flag, rule_flag
"""


def signal_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 contingency table for each pair of signals on the test date."""
    return signals.compute_pairwise_crosstabs(_compute_signals(spark, data_dir))


SIGNAL_CROSSTABS_SQL = f"""
WITH {_TEST_DAY_SIGNALS},
pairs(first_signal, second_signal, first_flag, second_flag) AS (
    SELECT 'model', 'anomaly', model_flag, anomaly_flag FROM signals
    UNION ALL SELECT 'model', 'rule', model_flag, rule_flag FROM signals
    UNION ALL SELECT 'anomaly', 'rule', anomaly_flag, rule_flag FROM signals
)
SELECT *, {_COUNT_AND_SHARE} FROM pairs GROUP BY first_signal, second_signal, first_flag, second_flag
"""
