"""Queries that profile and clean the raw zone and build the hourly tables from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.jobs.reports import export_usage
from celltide.jobs.zones import (
    adopt_hourly,
    quarantine_raw,
    rebuild_zones,
    reprocess_dates,
)
from celltide.operators import profiling
from celltide.operators.cleaning import curate_rows
from celltide.operators.estimates import estimate_distinct_counts
from celltide.queries.shared_sql import (
    ANY_NEGATIVE,
    DEDUPLICATED_GRID_FEATURES,
    HOURLY_SUMS,
    RAW_MEASURES_NAN_AS_NULL,
    VALID_ROWS,
    render_for_each,
)
from celltide.queries.support import (
    create_scratch_lake,
    read_facts,
    read_grid_features,
    read_raw_activity,
)
from celltide.schemas import (
    CELL_HOUR_KEY,
    FACT_MEASURES,
    MEASURES,
    RAW_COLUMNS,
    RAW_MEASURES,
    TOTALS,
)
from celltide.sources import tables
from celltide.sources.inputs import read_input


def raw_zone_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed and analytics zones from the whole raw zone, and return the enriched hourly table."""
    lake = create_scratch_lake(spark)
    rebuild_zones(
        lake, read_raw_activity(spark, data_dir), read_grid_features(spark, data_dir)
    )
    return lake.read(tables.ENRICHED_HOURLY)


RAW_ZONE_REBUILD_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS}, {DEDUPLICATED_GRID_FEATURES}
SELECT grid_id, ts, ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day, {render_for_each("{0}", FACT_MEASURES)}, geometry_json
FROM hourly LEFT JOIN cells USING (grid_id)
"""


def date_partition_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the hourly table from the fact table, reprocess the raw zone's dates and flag the rewritten partitions."""
    lake = create_scratch_lake(spark)
    adopt_hourly(lake, read_facts(spark, data_dir))
    reprocessed_dates = reprocess_dates(lake, read_raw_activity(spark, data_dir))[
        "dates"
    ]
    return lake.read(tables.HOURLY).select(
        *CELL_HOUR_KEY,
        "activity_date",
        "internet_activity",
        "total_activity",
        F.col("activity_date").isin(reprocessed_dates).alias("reprocessed"),
    )


DATE_PARTITION_REPROCESS_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS}
SELECT grid_id, ts, ts::DATE AS activity_date, internet_activity, total_activity, true AS reprocessed FROM hourly
UNION ALL
SELECT grid_id, ts, ts::DATE, internet_activity, total_activity, false
FROM warehouse_activity WHERE ts::DATE NOT IN (SELECT ts::DATE FROM hourly)
"""


def usage_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export usage per date and per cell from files with no invalid rows, and return the union of both exports."""
    daily_totals, cell_totals = export_usage(
        create_scratch_lake(spark),
        read_input(spark, data_dir, "raw_activity", check_columns=True),
    )

    def label_summary(
        totals: DataFrame, summary_type: str, key_column: str
    ) -> DataFrame:
        return totals.select(
            *alias_columns(
                summary=F.lit(summary_type),
                summary_key=F.col(key_column).cast("string"),
            ),
            *TOTALS,
        )

    return label_summary(daily_totals, "daily", "activity_date").unionByName(
        label_summary(cell_totals, "grid", "grid_id")
    )


USAGE_SUMMARY_EXPORT_SQL = f"""
WITH {VALID_ROWS}
SELECT if(grouping(grid_id) = 0, 'grid', 'daily') AS summary,
    coalesce(grid_id::VARCHAR, activity_date::VARCHAR) AS summary_key, sum(sms_in + sms_out) AS total_sms,
    sum(call_in + call_out) AS total_calls, sum({render_for_each("{0}", MEASURES, " + ")}) AS total_activity
FROM (SELECT *, datetime::DATE AS activity_date FROM usable)
ANTI JOIN (FROM raw_activity WHERE cellid IS NULL OR datetime IS NULL OR {ANY_NEGATIVE}) USING (source_file)
GROUP BY GROUPING SETS (grid_id, activity_date)
"""


def curated_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw rows with canonical column names, missing measures set to zero, totals and calendar columns."""
    return curate_rows(read_raw_activity(spark, data_dir))


CURATED_ACTIVITY_ROWS_SQL = f"""
WITH {VALID_ROWS}
SELECT datetime AS ts, grid_id, countrycode AS country_code, {render_for_each("{0}", MEASURES)}, sms_in + sms_out AS total_sms,
    call_in + call_out AS total_calls, total_sms + total_calls + internet_activity AS total_activity,
    ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day, (dayofweek(ts) + 1)::INT AS day_of_week,
    dayname(ts) AS day_name
FROM usable
"""


def quarantined_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return them with their source file and rejection reason."""
    lake = create_scratch_lake(spark)
    raw = read_raw_activity(spark, data_dir)
    quarantine_raw(lake, raw)
    country_code_as_source_type = F.col("countrycode").cast(
        raw.schema["countrycode"].dataType
    )
    return (
        lake.read(tables.QUARANTINED_RAW)
        .withColumn("countrycode", country_code_as_source_type)
        .drop("copies")
    )


QUARANTINED_ACTIVITY_ROWS_SQL = f"""
SELECT source_file, datetime, cellid, countrycode, {RAW_MEASURES_NAN_AS_NULL},
    CASE WHEN cellid IS NULL THEN 'MISSING_CELL' WHEN datetime IS NULL THEN 'MISSING_TIME'
        ELSE 'NEGATIVE_ACTIVITY' END AS reject_reason
FROM raw_activity WHERE cellid IS NULL OR datetime IS NULL OR {ANY_NEGATIVE}
"""


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's counts, time coverage and validation result; any invalid row fails the file."""
    return profiling.profile_files(read_raw_activity(spark, data_dir))


RAW_FILE_VALIDATION_SQL = f"""
SELECT source_file, count(*) AS row_count, count(DISTINCT cellid) AS cell_count, count(DISTINCT datetime) AS time_count,
    min(datetime) AS first_ts, max(datetime) AS last_ts, time_count = 24 AS has_24_times,
    CASE WHEN count(cellid) < count(*) THEN 'MISSING_CELL' WHEN count(datetime) < count(*) THEN 'MISSING_TIME'
        WHEN bool_or({ANY_NEGATIVE}) THEN 'NEGATIVE_ACTIVITY' ELSE 'OK' END AS verdict
FROM raw_activity GROUP BY source_file
"""


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and negative values per raw column."""
    return profiling.profile_column_quality(
        read_raw_activity(spark, data_dir).select(RAW_COLUMNS)
    )


_NUMERIC_COLUMN_COUNTS = """
    UNION ALL SELECT '{0}', count(*), count(*) - count({0}), count(*) FILTER (isnan({0})), count(*) FILTER ({0} < 0)
    FROM raw_activity"""

RAW_COLUMN_QUALITY_SQL = f"""
SELECT *, 100 * null_count / nullif(row_count, 0) AS null_pct
FROM (
    SELECT 'datetime' AS column_name, count(*) AS row_count, count(*) - count(datetime) AS null_count,
        0 AS nan_count, 0 AS negative_count
    FROM raw_activity {render_for_each(_NUMERIC_COLUMN_COUNTS, RAW_COLUMNS[1:], "")}
)
"""


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw records, which inflate the aggregated totals."""
    return profiling.find_duplicate_rows(read_raw_activity(spark, data_dir))


RAW_DUPLICATE_ROWS_SQL = f"""
SELECT datetime, cellid, countrycode, {RAW_MEASURES_NAN_AS_NULL}, count(*) - 1 AS extra_copies,
    count(DISTINCT source_file) AS file_count
FROM raw_activity GROUP BY ALL HAVING count(*) > 1
"""


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed in a single row: row, cell and country counts, time range, and busiest hour and cell."""
    return profiling.profile_feed(read_raw_activity(spark, data_dir))


RAW_DATA_PROFILE_SQL = f"""
WITH complete AS (
    SELECT hour(datetime)::INT AS hour_of_day, cellid, {render_for_each("{0}", RAW_MEASURES, " + ")} AS total FROM raw_activity
    WHERE NOT isnan(total)
),
best_hour AS (
    SELECT hour_of_day, round(sum(total), 4) AS activity FROM complete WHERE hour_of_day IS NOT NULL
    GROUP BY ALL ORDER BY activity DESC, hour_of_day LIMIT 1
),
best_cell AS (
    SELECT cellid, round(sum(total), 4) AS activity FROM complete WHERE cellid IS NOT NULL
    GROUP BY ALL ORDER BY activity DESC, cellid LIMIT 1
)
SELECT count(*) AS row_count, count(DISTINCT cellid) AS cell_count, count(DISTINCT countrycode) AS country_count,
    count(DISTINCT datetime) AS time_count, min(cellid) AS min_cell, max(cellid) AS max_cell,
    min(datetime) AS first_ts, max(datetime) AS last_ts, (SELECT count(*) FROM complete) AS complete_rows,
    (SELECT hour_of_day FROM best_hour) AS busiest_hour, (SELECT activity FROM best_hour) AS busiest_hour_activity,
    (SELECT cellid FROM best_cell) AS busiest_cell, (SELECT activity FROM best_cell) AS busiest_cell_activity
FROM raw_activity
"""


def country_rows_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw row counts per (cell, timestamp) key, before aggregation across countries."""
    return profiling.compute_rows_per_key_histogram(read_raw_activity(spark, data_dir))


COUNTRY_ROWS_HISTOGRAM_SQL = """
WITH pairs AS (
    SELECT count(*) AS rows_per_key FROM raw_activity WHERE cellid IS NOT NULL AND datetime IS NOT NULL
    GROUP BY cellid, datetime
)
SELECT rows_per_key, count(*) AS key_count, 100 * count(*) / (SELECT count(*) FROM pairs) AS key_pct
FROM pairs GROUP BY rows_per_key
"""


def timestamp_cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the intervals between consecutive distinct timestamps to check that the feed is hourly."""
    return profiling.profile_cadence(read_raw_activity(spark, data_dir))


TIMESTAMP_CADENCE_PROFILE_SQL = """
WITH times AS (SELECT DISTINCT date_trunc('second', datetime) AS tick FROM raw_activity WHERE datetime IS NOT NULL),
steps AS (SELECT tick, date_diff('second', tick, lead(tick) OVER (ORDER BY tick)) AS step_seconds FROM times)
SELECT step_seconds, count(*) AS step_count, min(tick) AS first_from, step_seconds = 3600 AS is_hourly,
    row_number() OVER (ORDER BY count(*) DESC, step_seconds) = 1 AS is_mode
FROM steps WHERE step_seconds IS NOT NULL GROUP BY step_seconds
"""


def grain_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's row counts before and after cell-hour aggregation, and coverage against 24 rows per cell."""
    return profiling.check_grain_coverage(read_raw_activity(spark, data_dir))


GRAIN_COVERAGE_CHECK_SQL = f"""
WITH {VALID_ROWS}, {HOURLY_SUMS}
SELECT *, 100 * grain_rows / max_rows AS coverage_pct, grain_rows < input_rows AS reduced
FROM (
    SELECT ts::DATE AS activity_date, sum(record_count)::BIGINT AS input_rows, count(*) AS grain_rows,
        count(DISTINCT grid_id) AS cell_count, count(DISTINCT ts) AS hour_count,
        24 * (SELECT count(DISTINCT grid_id) FROM usable) AS max_rows
    FROM hourly GROUP BY activity_date
)
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cells, countries and cell-hours, per date and overall."""
    return estimate_distinct_counts(read_raw_activity(spark, data_dir))


def feed_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct cell count and total activity for each country code in the feed."""
    return profiling.profile_country_codes(read_raw_activity(spark, data_dir))


FEED_COUNTRY_CODES_SQL = f"""
WITH {VALID_ROWS}
SELECT countrycode, count(*) AS row_count, count(DISTINCT cellid) AS cell_count,
    (SELECT coalesce(sum({" + ".join(MEASURES)}), 0) FROM usable u WHERE u.countrycode = r.countrycode)
    AS total_activity
FROM raw_activity r WHERE countrycode IS NOT NULL GROUP BY countrycode
"""
