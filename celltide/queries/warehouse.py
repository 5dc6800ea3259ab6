"""Queries that load and validate the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.jobs.reports import audit_staged_keys, export_and_verify
from celltide.jobs.warehouse import adopt_facts, load_grid, reload_staged, upsert_staged
from celltide.jobs.zones import publish_staged
from celltide.operators.estimates import estimate_extract_size
from celltide.operators.health import check_fact_integrity, check_ingestion_health
from celltide.operators.series import find_hour_gaps
from celltide.queries.shared_sql import (
    CENTROIDS,
    DATA_STATUS,
    DEDUPLICATED_GRID_FEATURES,
    LATEST_TS,
    render_for_each,
)
from celltide.queries.support import (
    read_cell_ids,
    create_scratch_lake,
    read_facts,
    read_grid_features,
)
from celltide.schemas import FACT_MEASURES, MEASURES
from celltide.sources import tables
from celltide.sources.inputs import read_input

_WINNERS = f"""
winners AS (
    SELECT grid_id, date_trunc('hour', s.ts) AS ts, {render_for_each("{0}", FACT_MEASURES)}
    FROM staged_hourly s
    WHERE s.ts IS NOT NULL AND grid_id IN (SELECT cell_id FROM grid_reference)
        AND {render_for_each("{0} >= 0 AND NOT isnan({0})", FACT_MEASURES, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY grid_id, date_trunc('hour', s.ts) ORDER BY stage_seq DESC) = 1
)"""


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_hourly")


def grid_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse's grid dimension from the grid reference table and return it."""
    return load_grid(create_scratch_lake(spark), read_grid_features(spark, data_dir))


GRID_DIMENSION_LOAD_SQL = f"WITH {CENTROIDS} FROM centroids"


def warehouse_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into the warehouse and return all facts, labelled INSERTED, UPDATED or KEPT."""
    lake = create_scratch_lake(spark)
    adopt_facts(lake, read_facts(spark, data_dir), read_grid_features(spark, data_dir))
    return upsert_staged(lake, _read_staged(spark, data_dir)).select(
        "grid_id", "time_key", *FACT_MEASURES, "change_kind"
    )


WAREHOUSE_FACT_UPSERT_SQL = f"""
WITH {_WINNERS}
SELECT grid_id, strftime(ts, '%Y%m%d%H') AS time_key, {render_for_each("coalesce(n.{0}, o.{0}) AS {0}", FACT_MEASURES)},
    CASE WHEN o.sms_in IS NULL THEN 'INSERTED' WHEN n.sms_in IS NULL THEN 'KEPT' ELSE 'UPDATED' END AS change_kind
FROM winners n FULL JOIN warehouse_activity o USING (grid_id, ts)
"""


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the warehouse from staging and return the time dimension with hourly fact counts and total activity."""
    lake = create_scratch_lake(spark)
    load_grid(lake, read_grid_features(spark, data_dir))
    reload_staged(lake, _read_staged(spark, data_dir))
    aggs = alias_columns(fact_rows=F.count("*"), total_activity=F.sum("total_activity"))
    return lake.read(tables.TIME_DIMENSION).join(
        lake.read(tables.FACTS).groupBy("time_key").agg(*aggs), "time_key"
    )


WAREHOUSE_FULL_RELOAD_SQL = f"""
WITH {_WINNERS}
SELECT strftime(ts, '%Y%m%d%H') AS time_key, ts, ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day,
    day(ts)::INT AS day_of_month, month(ts)::INT AS month_no, year(ts)::INT AS year_no, count(*) AS fact_rows,
    sum(total_activity) AS total_activity
FROM winners GROUP BY ts
"""


def grain_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (cell, timestamp) keys in staging, distinguishing reruns from conflicts."""
    lake = create_scratch_lake(spark)
    audit_staged_keys(lake, _read_staged(spark, data_dir))
    return lake.read(tables.REPEATED_KEYS)


GRAIN_DUPLICATE_AUDIT_SQL = f"""
SELECT grid_id, ts, count(*) AS copies,
    count(DISTINCT [{render_for_each("if(isnan({0}), NULL, {0} + 0.0)", FACT_MEASURES)}]) AS variants,
    min(stage_seq) AS first_seq, max(stage_seq) AS last_seq
FROM staged_hourly WHERE grid_id IS NOT NULL AND ts IS NOT NULL GROUP BY grid_id, ts HAVING count(*) > 1
"""


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged dates that pass every quality check and return the check results per date."""
    return publish_staged(
        create_scratch_lake(spark),
        _read_staged(spark, data_dir),
        read_cell_ids(spark, data_dir),
    )


PUBLICATION_GATE_SQL = f"""
WITH {DEDUPLICATED_GRID_FEATURES},
counted AS (
    SELECT coalesce(strftime(ts, '%Y-%m-%d'), 'unknown') AS load_date, count(*) AS row_count,
        count(*) FILTER (copy_no = 2 AND grid_id IS NOT NULL AND ts IS NOT NULL) AS duplicate_keys,
        count(*) FILTER (grid_id IS NULL OR ts IS NULL) AS null_key_rows,
        count(*) FILTER ({render_for_each("{0} < 0", MEASURES, " OR ")}) AS negative_rows,
        count(*) FILTER (internet_share NOT BETWEEN 0 AND 1 AND NOT isnan(internet_share)) AS bad_share_rows,
        count(grid_id) - count(feature_id) AS unmapped_rows, 24 * (SELECT count(*) FROM cells) AS expected_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY grid_id, ts) AS copy_no FROM staged_hourly)
    LEFT JOIN cells USING (grid_id)
    GROUP BY load_date
)
SELECT *, 5 * abs(row_count - expected_rows) <= expected_rows AS volume_ok,
    volume_ok AND duplicate_keys + null_key_rows + negative_rows + bad_share_rows + unmapped_rows = 0 AS passed
FROM counted
"""


def storage_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as Parquet and CSV and return the round-trip check results per format and date."""
    return export_and_verify(create_scratch_lake(spark), read_facts(spark, data_dir))


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored facts per date that have an unmapped cell, an out-of-range value or inconsistent totals."""
    return check_fact_integrity(
        read_facts(spark, data_dir), read_cell_ids(spark, data_dir)
    )


WAREHOUSE_INTEGRITY_CHECK_SQL = f"""
WITH {DEDUPLICATED_GRID_FEATURES}
SELECT *, unmapped_rows + out_of_range_rows + negative_rows + bad_share_rows + inconsistent_total_rows = 0 AS passed
FROM (
    SELECT ts::DATE AS activity_date, count(*) AS fact_rows, count(*) - count(feature_id) AS unmapped_rows,
        count(*) FILTER (grid_id < 1) AS out_of_range_rows,
        count(*) FILTER ({render_for_each("{0} < 0", FACT_MEASURES, " OR ")}) AS negative_rows,
        count(*) FILTER (internet_share NOT BETWEEN 0 AND 1) AS bad_share_rows,
        count(*) FILTER (abs(total_sms - (sms_in + sms_out)) > 0.0001
            OR abs(total_calls - (call_in + call_out)) > 0.0001
            OR abs(total_activity - ({render_for_each("{0}", MEASURES, " + ")})) > 0.0001) AS inconsistent_total_rows
    FROM warehouse_activity LEFT JOIN cells USING (grid_id) GROUP BY activity_date
)
"""


def ingestion_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row health summary that tells operators whether the data is reliable."""
    return check_ingestion_health(
        read_input(spark, data_dir, "ingestion_log"), read_facts(spark, data_dir)
    )


INGESTION_HEALTH_STATUS_SQL = f"""
SELECT {DATA_STATUS} AS status, *, (SELECT count(*) FROM warehouse_activity) AS fact_rows, {LATEST_TS} AS latest_ts
FROM (
    SELECT count(*) FILTER (status = 'VALID') AS valid_ingestions,
        count(*) FILTER (status <> 'VALID') AS invalid_ingestions,
        count(DISTINCT filename) FILTER (status <> 'VALID') AS rejected_files, max(processed_at) AS last_processed_at
    FROM ingestion_log
)
"""


def cell_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each cell's hourly time series."""
    return find_hour_gaps(read_facts(spark, data_dir))


CELL_HOUR_GAPS_SQL = """
SELECT a.grid_id, a.ts AS last_seen, b.ts AS next_seen, date_diff('hour', a.ts, b.ts) - 1 AS missing_hours
FROM warehouse_activity a ASOF JOIN warehouse_activity b ON a.grid_id = b.grid_id AND a.ts < b.ts
WHERE b.ts > a.ts + INTERVAL 1 HOUR
"""


def extract_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a full JSON extract of the facts, in characters and tokens."""
    return estimate_extract_size(read_facts(spark, data_dir))
