"""Queries that score activity against each cell's baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.jobs.anomalies import (
    load_and_score,
    publish_incidents,
    score_all,
    score_new,
)
from celltide.jobs.warehouse import adopt_facts
from celltide.operators import anomalies
from celltide.operators.hourly import get_latest_timestamp
from celltide.operators.series import repartition_by_cell
from celltide.queries.shared_sql import (
    HOURLY_SUMS,
    LATEST_TS,
    SCORE_AND_DIRECTION,
    SCORED_FACTS,
    VALID_ROWS,
    format_number_sql,
)
from celltide.queries.support import (
    create_scratch_lake,
    read_facts,
    read_grid_features,
    read_raw_activity,
)
from celltide.sources import tables

_SCORE_COLUMNS = """total_activity AS current_value, baseline_value, total_activity - baseline_value AS deviation,
    anomaly_score, direction, direction <> 'NORMAL' AS anomaly_flag"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_scores(read_facts(spark, data_dir))


def anomaly_scoring_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cell-hour against the cell's median for that hour of day, and return the stored score table."""
    lake = create_scratch_lake(spark)
    score_all(lake, read_facts(spark, data_dir))
    return lake.read(tables.ANOMALY_SCORES).drop("run_no", "activity_date")


ANOMALY_SCORING_FULL_SQL = f"""
WITH {SCORED_FACTS}
SELECT grid_id, ts AS feature_timestamp, {_SCORE_COLUMNS},
    'Activity of ' || {format_number_sql("total_activity")} || ' is '
    || CASE direction WHEN 'HIGH' THEN 'above' WHEN 'LOW' THEN 'below' ELSE 'within the range of' END
    || ' its baseline of ' || {format_number_sql("baseline_value")}
    || if(anomaly_score IS NULL, '; a zero baseline gives no score.', '.') AS reason
FROM scored
"""


def anomaly_scoring_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after two incremental runs: one without the latest date's facts, then one with them."""
    lake = create_scratch_lake(spark)
    facts = read_facts(spark, data_dir)
    score_new(
        lake,
        facts.filter(
            F.col("ts") < F.to_date(get_latest_timestamp(facts)).cast("timestamp_ntz")
        ),
    )
    score_new(lake, facts)
    return lake.read(tables.ANOMALY_SCORES).drop("reason", "activity_date")


ANOMALY_SCORING_INCREMENTAL_SQL = f"""
WITH runs AS (SELECT *, if(ts::DATE < {LATEST_TS}::DATE, 1, 2) AS run_no FROM warehouse_activity),
seen AS (
    SELECT a.grid_id, a.ts, a.run_no, a.total_activity, median(b.total_activity) AS baseline_value
    FROM runs a JOIN runs b ON b.grid_id = a.grid_id AND hour(b.ts) = hour(a.ts) AND b.run_no <= a.run_no
    GROUP BY ALL
)
SELECT grid_id, ts AS feature_timestamp, run_no, {_SCORE_COLUMNS} FROM (SELECT *, {SCORE_AND_DIRECTION} FROM seen)
"""


def nightly_load_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone into a fully scored warehouse, and return the scores added by the nightly run."""
    lake = create_scratch_lake(spark)
    facts = read_facts(spark, data_dir)
    adopt_facts(lake, facts, read_grid_features(spark, data_dir))
    score_new(lake, facts)
    nightly_run = load_and_score(lake, read_raw_activity(spark, data_dir))
    return (
        lake.read(tables.ANOMALY_SCORES)
        .filter(F.col("run_no") == nightly_run["run_no"])
        .select(
            "grid_id",
            *alias_columns(ts="feature_timestamp", total_activity="current_value"),
            "baseline_value",
            "anomaly_score",
            "direction",
        )
    )


NIGHTLY_LOAD_AND_SCORE_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS},
merged AS (
    SELECT grid_id, ts, coalesce(round(n.total_activity, 4), o.total_activity) AS total_activity,
        o.total_activity IS NULL AS is_added
    FROM (FROM hourly WHERE grid_id IN (SELECT cell_id FROM grid_reference)) n
    FULL JOIN warehouse_activity o USING (grid_id, ts)
)
SELECT grid_id, ts, total_activity, baseline_value, {SCORE_AND_DIRECTION}
FROM (SELECT *, median(total_activity) OVER (PARTITION BY grid_id, hour(ts)) AS baseline_value FROM merged)
WHERE is_added
"""


def hour_of_day_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and mean activity baselines for each cell and hour of day."""
    return anomalies.hour_baselines(read_facts(spark, data_dir))


HOUR_OF_DAY_BASELINES_SQL = """
SELECT grid_id, hour(ts)::INT AS hour_of_day, count(*) AS sample_count, median(total_activity) AS median_baseline,
    avg(total_activity) AS mean_baseline
FROM warehouse_activity GROUP BY ALL
"""


def anomaly_direction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and anomaly score statistics for each direction of deviation from the baseline."""
    return anomalies.direction_stats(_scores(spark, data_dir))


ANOMALY_DIRECTION_STATS_SQL = f"""
WITH {SCORED_FACTS}
SELECT direction, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM scored) AS row_pct,
    count(DISTINCT grid_id) AS cell_count, count(*) - count(anomaly_score) AS unscored_rows,
    avg(anomaly_score) AS mean_score, min(anomaly_score) AS min_score, max(anomaly_score) AS max_score
FROM scored GROUP BY direction
"""


def rising_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest percentage increases over baseline across the full history."""
    return anomalies.top_activity_increases(_scores(spark, data_dir))


RISING_GRIDS_SQL = f"""
WITH {SCORED_FACTS}
SELECT (row_number() OVER (ORDER BY round(anomaly_score, 6) DESC, grid_id, ts))::INT AS rank_no, grid_id,
    ts AS feature_timestamp, total_activity AS current_activity, baseline_value AS baseline_activity,
    total_activity - baseline_value AS absolute_delta, anomaly_score AS pct_increase
FROM scored WHERE anomaly_score >= 50 QUALIFY rank_no <= 10
"""


def top_surges_per_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest anomaly scores for each cell."""
    return anomalies.top_surges(
        anomalies.anomaly_scores(repartition_by_cell(read_facts(spark, data_dir)))
    )


TOP_SURGES_PER_GRID_SQL = f"""
WITH {SCORED_FACTS}
SELECT grid_id, (row_number() OVER (PARTITION BY grid_id ORDER BY round(anomaly_score, 6) DESC, ts))::INT AS rank_no,
    ts AS feature_timestamp, total_activity AS current_value, baseline_value, anomaly_score, direction
FROM scored WHERE anomaly_score IS NOT NULL QUALIFY rank_no <= 3
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volume, top-20 overlap and rule agreement when the anomaly threshold is lowered from 50 to 40."""
    return anomalies.threshold_sweep(_scores(spark, data_dir))


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_FACTS},
trials AS (
    SELECT *, coalesce(anomaly_score >= threshold, false) AS flagged, total_activity >= 300 AS ruled,
        ts = {LATEST_TS} AS is_latest
    FROM (VALUES (50), (40)) thresholds(threshold) LEFT JOIN scored ON true
),
tops AS (
    FROM trials WHERE is_latest AND flagged
    QUALIFY row_number() OVER (PARTITION BY threshold ORDER BY anomaly_score DESC, grid_id) <= 20
)
SELECT threshold, count(*) FILTER (flagged) AS flagged_rows,
    100 * (flagged_rows / nullif((SELECT count(*) FROM scored WHERE anomaly_score >= 50), 0) - 1) AS change_pct,
    count(*) FILTER (is_latest AND flagged) AS flagged_latest,
    count(*) FILTER (is_latest AND flagged AND ruled) AS both_active,
    count(*) FILTER (is_latest AND NOT flagged AND NOT ruled) AS both_normal,
    count(*) FILTER (is_latest AND NOT flagged AND ruled) AS rule_only,
    count(*) FILTER (is_latest AND flagged AND NOT ruled) AS anomaly_only,
    100 * avg((flagged = ruled)::INT) FILTER (is_latest) AS agreement_pct,
    (SELECT count(*) FROM tops a JOIN tops b USING (grid_id) WHERE a.threshold = t.threshold AND b.threshold = 50)
        AS retained_in_top
FROM trials t GROUP BY threshold
"""


def alert_incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every surge, drop and zero-activity hour, with its incident's open and resolution times."""
    return publish_incidents(create_scratch_lake(spark), read_facts(spark, data_dir))


ALERT_INCIDENT_HISTORY_SQL = f"""
WITH {SCORED_FACTS},
typed AS (
    SELECT *, CASE WHEN direction = 'HIGH' THEN 'Surge' WHEN direction = 'NORMAL' THEN NULL
        WHEN total_activity = 0 THEN 'Zero Activity' ELSE 'Sudden Drop' END AS alert_type
    FROM scored
),
ended AS (
    SELECT *, (SELECT min(o.ts) FROM typed o
        WHERE o.grid_id = t.grid_id AND o.ts > t.ts AND o.alert_type IS DISTINCT FROM t.alert_type) AS resolved_at
    FROM typed t WHERE alert_type IS NOT NULL
)
SELECT grid_id || '-' || strftime(opened_at, '%Y%m%d%H') AS alert_id, grid_id, ts, alert_type,
    if(abs(anomaly_score) >= 100, 'CRITICAL', if(ts > opened_at, 'WARNING', 'INFO')) AS severity,
    'total_activity' AS metric_name, total_activity AS observed_value,
    baseline_value * CASE alert_type WHEN 'Surge' THEN 1.5 WHEN 'Sudden Drop' THEN 0.5 ELSE 0 END AS threshold_value,
    opened_at, resolved_at, if(resolved_at IS NULL, 'OPEN', 'RESOLVED') AS status
FROM (SELECT *, min(ts) OVER (PARTITION BY grid_id, resolved_at) AS opened_at FROM ended)
"""
