"""Queries that assemble evidence for cell investigations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.jobs.anomalies import score_new
from celltide.jobs.features import refresh_feature_store
from celltide.jobs.reports import (
    publish_briefs,
    publish_explanations,
    publish_signal_reviews,
)
from celltide.jobs.serving import read_cell_evidence
from celltide.jobs.warehouse import load_grid
from celltide.operators import evidence
from celltide.operators.models import SERVING_MODEL, RiskModel
from celltide.queries.shared_sql import (
    BATCH_RISKS,
    CELL_PROFILES,
    CENTROIDS,
    DATA_STATUS,
    DEDUPLICATED_GRID_FEATURES,
    LATEST_TS,
    REQUEST_PROFILES,
    REQUEST_RISK_LEVEL,
    SCORED_FACTS,
    render_for_each,
    log_odds,
    format_number_sql,
)
from celltide.queries.support import (
    load_batch_model,
    read_grid_dimension,
    create_scratch_lake,
    read_facts,
    read_grid_features,
)
from celltide.schemas import SHAPE_FEATURES
from celltide.sources.inputs import read_input

_CURRENT_STATES = f"""{SCORED_FACTS}, {CELL_PROFILES},
states AS (
    SELECT s.*, 1 / (1 + exp(-({log_odds("internet_share")}))) AS risk_score
    FROM profiles p JOIN scored s ON s.grid_id = p.grid_id AND ts = last_ts
    JOIN risk_models ON model_version = 'risk_v1'
)"""


def _load_serving_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return RiskModel.load(read_input(spark, data_dir, "risk_models"), SERVING_MODEL)


def _compute_cell_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.get_cell_states(
        read_facts(spark, data_dir), _load_serving_model(spark, data_dir)
    )


def _build_and_publish_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = read_facts(spark, data_dir)
    log = read_input(spark, data_dir, "ingestion_log")
    return publish_briefs(
        create_scratch_lake(spark),
        evidence.get_cell_states(facts),
        facts,
        read_grid_dimension(spark, data_dir),
        log,
    )


def grid_evidence_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell's features, latest anomaly score and severity as of each queued request's timestamp."""
    request_evidence = evidence.evidence_as_of(
        read_input(spark, data_dir, "risk_requests"), read_facts(spark, data_dir)
    )
    return request_evidence.drop("activity_growth", "internet_share", "rule_alerts")


GRID_EVIDENCE_ASOF_SQL = f"""
WITH {SCORED_FACTS}, {REQUEST_PROFILES}
SELECT request_id, p.grid_id, ts AS score_ts, total_activity AS current_activity, baseline_value AS baseline_activity,
    anomaly_score, direction, peak_ratio, variability, direction <> 'NORMAL' AS has_rule_alert,
    CASE WHEN anomaly_score IS NULL THEN 'UNDETERMINED' WHEN direction = 'NORMAL' THEN 'NORMAL'
        WHEN abs(anomaly_score) >= 100 THEN 'HIGH' ELSE 'ATTENTION' END AS severity
FROM profiles p JOIN scored s ON s.grid_id = p.grid_id AND ts = last_ts
"""


def grid_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an explanation of every cell's current state, and return its activity, anomaly, risk and severity."""
    return publish_explanations(
        create_scratch_lake(spark),
        _compute_cell_states(spark, data_dir),
        read_grid_dimension(spark, data_dir),
    ).select(
        "grid_id",
        "latest_activity",
        "anomaly_score",
        "direction",
        "risk_score",
        "risk_level",
        "severity",
    )


GRID_EXPLANATIONS_SQL = f"""
WITH {_CURRENT_STATES}
SELECT grid_id, total_activity AS latest_activity, anomaly_score, direction, risk_score,
    {REQUEST_RISK_LEVEL} AS risk_level,
    CASE WHEN risk_level = 'CRITICAL' THEN 'CRITICAL' WHEN 'HIGH' IN (risk_level, direction) THEN 'ELEVATED'
        ELSE 'NORMAL' END AS severity
FROM states
"""


def anomaly_signal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return whether the threshold rule, risk model and anomaly score currently agree for each cell."""
    return publish_signal_reviews(
        create_scratch_lake(spark), _compute_cell_states(spark, data_dir)
    ).drop("conflicts")


ANOMALY_SIGNAL_REVIEW_SQL = f"""
WITH {_CURRENT_STATES}
SELECT *, CASE WHEN model_elevated AND stat_anomaly THEN 'AGREEMENT (ELEVATED)'
    WHEN model_elevated OR rule_active OR stat_anomaly THEN 'PARTIAL DISAGREEMENT'
    ELSE 'AGREEMENT (NORMAL)' END AS agreement_status
FROM (
    SELECT grid_id, risk_score, risk_score >= 0.25 AS model_elevated,
        ts = {LATEST_TS} AND total_activity >= 300 AS rule_active, direction <> 'NORMAL' AS stat_anomaly
    FROM states
)
"""


def investigation_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an investigation brief for every cell, and return each cell's state and severity."""
    return _build_and_publish_briefs(spark, data_dir).drop(
        "evidence", "doubts", "recommended_checks"
    )


INVESTIGATION_BRIEFS_SQL = f"""
WITH {SCORED_FACTS}, {DEDUPLICATED_GRID_FEATURES},
known AS (
    SELECT grid_id, ts IS NOT NULL AS has_activity, feature_id IS NOT NULL AS is_mapped, {DATA_STATUS} AS data_status,
        ts AS latest_ts, total_activity AS latest_activity, anomaly_score, direction
    FROM (FROM scored QUALIFY ts = max(ts) OVER (PARTITION BY grid_id)) FULL JOIN cells USING (grid_id)
)
SELECT *, NOT (data_status = 'HEALTHY' AND has_activity AND is_mapped) AS uncertain,
    CASE WHEN data_status = 'HEALTHY' AND direction = 'HIGH' THEN 'HIGH'
        WHEN uncertain OR direction = 'LOW' THEN 'ATTENTION' ELSE 'NORMAL' END AS severity
FROM known
"""


def investigation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the investigation briefs, and return each brief's recommended checks in order."""
    checks = _build_and_publish_briefs(spark, data_dir).select(
        "grid_id", "data_status", F.posexplode("recommended_checks")
    )
    return checks.select(
        "grid_id",
        (F.col("pos") + 1).alias("check_no"),
        "col.check_code",
        "data_status",
        "col.advice",
    )


INVESTIGATION_CHECKS_SQL = f"""
SELECT grid_id, (row_number() OVER (PARTITION BY grid_id ORDER BY place))::INT AS check_no,
    check_code, data_status, advice
FROM ({INVESTIGATION_BRIEFS_SQL}), LATERAL (VALUES
    (1, uncertain, 'VERIFY_DATA', 'Check the ingestion log and the cell''s data before escalating.'),
    (2, NOT has_activity, 'INSPECT_ANOMALY_EVIDENCE', 'Check why the cell has no scored hour, starting with its feed.'),
    (3, NOT is_mapped, 'VERIFY_LOCATION', 'Check the cell''s id against the grid''s GeoJSON.'),
    (4, NOT uncertain, 'REVIEW_TREND', 'Review the cell''s last hours beside those of its neighbours.')
) checks(place, applies, check_code, advice)
WHERE applies
"""


def investigation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the investigation briefs, and return their claims with values and sources, including network context."""
    return _build_and_publish_briefs(spark, data_dir).select(
        "grid_id", F.inline("evidence")
    )


INVESTIGATION_EVIDENCE_SQL = f"""
WITH {SCORED_FACTS}, {CELL_PROFILES}, {CENTROIDS},
network AS (
    SELECT {DATA_STATUS} AS status, max(ts) AS newest, count(*) AS fact_rows, sum(total_activity) AS total,
        nullif(count(DISTINCT grid_id), 0) AS active_grids,
        (SELECT hour(ts) FROM history GROUP BY 1 ORDER BY round(sum(total_activity), 4) DESC, 1 LIMIT 1) AS peak_hour,
        (SELECT grid_id FROM history GROUP BY 1 ORDER BY round(sum(total_activity), 4) DESC, 1 LIMIT 1) AS top_grid
    FROM warehouse_activity
),
known AS (
    SELECT *, 'Grid ' || grid_id AS cell
    FROM (FROM profiles JOIN scored USING (grid_id) WHERE ts = last_ts) FULL JOIN centroids USING (grid_id), network
)
SELECT grid_id, claim, value_number, value_text, source
FROM known, LATERAL (VALUES
    ('pipeline_status', 'Pipeline status', NULL::DOUBLE, status),
    ('pipeline_status', 'Latest warehouse timestamp', NULL, newest::VARCHAR),
    ('pipeline_status', 'Warehouse fact row count', fact_rows, NULL),
    ('network_summary', 'Network total_activity', total, NULL),
    {render_for_each("('network_summary', 'Network {0}', {0}, NULL)", ["active_grids", "peak_hour", "top_grid"])},
    ('grid_activity', cell || ' latest timestamp', NULL, ts::VARCHAR),
    ('grid_activity', cell || ' latest proportional activity', total_activity, NULL),
    {render_for_each("('grid_features', cell || ' feature {0}', {0}, NULL)", SHAPE_FEATURES)},
    ('grid_features', cell || ' feature internet_share', profile_share, NULL),
    ('grid_location', cell || ' location longitude', centroid_lon, NULL),
    ('grid_location', cell || ' location latitude', centroid_lat, NULL),
    ('grid_location', cell || ' location geometry', NULL, geometry_json),
    ('anomaly_score', cell || ' anomaly current_activity', total_activity, NULL),
    ('anomaly_score', cell || ' anomaly baseline_activity', baseline_value, NULL),
    ('anomaly_score', cell || ' anomaly anomaly_score', anomaly_score, NULL),
    ('anomaly_score', cell || ' anomaly direction', NULL, direction)
) claims(source, claim, value_number, value_text)
WHERE value_number IS NOT NULL OR value_text IS NOT NULL
"""


def incident_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested cell's severity and rule, model and anomaly score agreement as of the requested time."""
    requests = read_input(spark, data_dir, "risk_requests")
    model = _load_serving_model(spark, data_dir)
    return evidence.review_incidents(requests, read_facts(spark, data_dir), model).drop(
        "conflicts"
    )


INCIDENT_REVIEWS_SQL = f"""
WITH {SCORED_FACTS}, {REQUEST_PROFILES},
asked AS (SELECT request_id, coalesce(date_trunc('hour', as_of), {LATEST_TS}) AS asked_hour FROM risk_requests)
SELECT request_id, p.grid_id, 1 / (1 + exp(-({log_odds("internet_share")}))) AS risk_score, direction,
    ts = asked_hour AND total_activity >= 300 AS rule_active,
    CASE WHEN risk_score >= 0.75 THEN 'CRITICAL' WHEN risk_score >= 0.5 OR direction = 'HIGH' THEN 'ELEVATED'
        ELSE 'NORMAL' END AS severity,
    CASE WHEN risk_score >= 0.25 AND direction <> 'NORMAL' THEN 'AGREEMENT (ELEVATED)'
        WHEN risk_score >= 0.25 OR direction <> 'NORMAL' OR rule_active THEN 'PARTIAL DISAGREEMENT'
        ELSE 'AGREEMENT (NORMAL)' END AS agreement_status
FROM profiles p JOIN asked USING (request_id)
JOIN scored s ON s.grid_id = p.grid_id AND ts = last_ts JOIN risk_models ON model_version = 'risk_v1'
"""


def cell_evidence_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature and score tables, and serve each cell's features, risk, score and rule alerts from them."""
    lake = create_scratch_lake(spark)
    facts = read_facts(spark, data_dir)
    load_grid(lake, read_grid_features(spark, data_dir))
    refresh_feature_store(lake, facts)
    score_new(lake, facts)
    cell_evidence = read_cell_evidence(
        lake.snapshot(), _load_serving_model(spark, data_dir)
    )
    return cell_evidence.withColumn("rule_alerts", F.to_json("rule_alerts"))


CELL_EVIDENCE_SERVING_SQL = f"""
WITH {SCORED_FACTS}, {CELL_PROFILES}
SELECT grid_id, {LATEST_TS} AS feature_timestamp, {render_for_each("{0}", SHAPE_FEATURES)}, profile_share AS internet_share,
    if(grid_id IN (SELECT cell_id FROM grid_reference),
        1 / (1 + exp(-({log_odds("profile_share")}))), NULL) AS risk_score,
    total_activity AS current_activity, baseline_value AS baseline_activity, anomaly_score, direction,
    if(direction = 'NORMAL', '[]', json_array(json_object('direction', direction, 'reason',
        'Activity of ' || {format_number_sql("total_activity")} || ' is far ' || if(direction = 'HIGH', 'above', 'below')
        || ' its baseline of ' || {format_number_sql("baseline_value")} || '.'))::VARCHAR) AS rule_alerts
FROM profiles JOIN scored USING (grid_id) JOIN risk_models ON model_version = 'risk_v1' WHERE ts = last_ts
"""


def attention_evidence_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hour's top 10 cells by anomaly score, with activity, feature quality and latest batch risk."""
    return evidence.build_evidence_package(
        read_facts(spark, data_dir), load_batch_model(spark, data_dir)
    )


ATTENTION_EVIDENCE_PACKAGE_SQL = f"""
WITH {SCORED_FACTS}, {CELL_PROFILES}, {BATCH_RISKS}
SELECT (row_number() OVER (ORDER BY round(anomaly_score, 6) DESC, s.grid_id))::INT AS rank_no, s.grid_id, s.ts,
    total_activity, baseline_value AS baseline, anomaly_score AS score, avg_activity, data_quality_status, risk_score
FROM (SELECT *, lag(ts) OVER (PARTITION BY grid_id ORDER BY ts) AS previous_ts FROM scored) s
JOIN profiles p ON p.grid_id = s.grid_id
LEFT JOIN examples e ON e.grid_id = s.grid_id AND e.ts = previous_ts
WHERE s.ts = {LATEST_TS} AND anomaly_score IS NOT NULL
QUALIFY rank_no <= 10
"""


def grid_insight_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an operator-facing summary for each cell: severity, facts, interpretation and recommended checks."""
    return evidence.build_cell_narratives(
        evidence.get_cell_states(read_facts(spark, data_dir))
    )
