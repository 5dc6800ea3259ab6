"""Queries over the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from celltide.errors import NoInputError
from celltide.functions.fields import is_activity_file
from celltide.jobs.daily_load import RUN_COUNTS, run_daily_load
from celltide.jobs.gate import validate_landing, validate_ranges
from celltide.operators.deliveries import (
    classify_deliveries,
    detect_schema_drift,
    parse_lines,
)
from celltide.queries.shared_sql import (
    DEDUPLICATED_GRID_FEATURES,
    HOURLY_SUMS,
    render_for_each,
)
from celltide.queries.support import (
    read_cell_ids,
    create_scratch_lake,
    read_grid_features,
)
from celltide.schemas import (
    ACTIVITY_FILE_PATTERN,
    CELL_HOUR_KEY,
    FACT_MEASURES,
    RAW_MEASURES,
    REQUIRED_HEADERS,
)
from celltide.sources import tables
from celltide.sources.inputs import read_input, stream_input
from celltide.sources.landing import LandingTable
from celltide.streaming.landing import ingest_landing_table_backlog

_INTEGER = (
    "if(regexp_full_match({0}, '-?[0-9]{{1,18}}'), try_cast({0} AS BIGINT), NULL)"
)
_NUMBER = """if(regexp_full_match({0}, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')
    AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)"""
_DATETIME = """if(strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0} AND length({0}) = 19
    AND {0} >= '0001', try_cast({0} AS TIMESTAMP), NULL)"""

_TYPED_LINES = f"""
activity_lines AS (FROM landing_lines WHERE file_name LIKE 'sms-call-internet-mi-%.csv'),
deliveries AS (
    SELECT file_name, drop_date, min(line_no) FILTER (line_text <> '') AS header_no,
        coalesce(string_split(arg_min(line_text, line_no) FILTER (line_text <> ''), ','), []) AS header
    FROM activity_lines GROUP BY ALL
),
data_lines AS (
    SELECT file_name, drop_date, line_no, string_split(line_text, ',') AS fields,
        {render_for_each("nullif(fields[list_position(header, '{0}')], '') AS {0}_text", REQUIRED_HEADERS)}
    FROM activity_lines JOIN deliveries USING (file_name, drop_date)
    WHERE line_text <> '' AND line_no > header_no
),
typed AS (
    SELECT *, {_DATETIME.format("datetime_text")} AS datetime, {_INTEGER.format("CellID_text")} AS cellid,
        {_INTEGER.format("countrycode_text")} AS countrycode,
        {", ".join(f"{_NUMBER.format(name + '_text')} AS {name}" for name in RAW_MEASURES)}
    FROM data_lines
)"""

_MEASURE_FAULTS = """
    WHEN count({0}_text) > count({0}) THEN 'Invalid numeric value(s) in {0}: ' || count({0}_text) - count({0})
    WHEN count_if({0} < 0) > 0 THEN 'Negative activity value(s) in {0}: ' || count_if({0} < 0)"""

_VERDICTS = f"""{_TYPED_LINES},
judged AS (
    SELECT file_name, drop_date, count(line_no) AS row_count, CASE
        WHEN len(absent) > 0 THEN 'Missing required column(s): ' || array_to_string(absent, ', ')
        WHEN count(line_no) = 0 THEN 'File contains zero rows'
        WHEN count(datetime) < count(line_no)
            THEN 'Malformed or missing datetime value(s): ' || count(line_no) - count(datetime)
        {render_for_each(_MEASURE_FAULTS, RAW_MEASURES, "")}
        ELSE 'All validation checks passed' END AS reason
    FROM (SELECT *, [name FOR name IN {REQUIRED_HEADERS} IF NOT list_contains(header, name)] AS absent FROM deliveries)
    LEFT JOIN typed USING (file_name, drop_date)
    GROUP BY file_name, drop_date, absent
),
verdicts AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, status ORDER BY drop_date) = 1 AS newly_routed
    FROM (SELECT *, if(reason = 'All validation checks passed', 'VALID', 'INVALID') AS status FROM judged)
),
loaded AS (FROM typed SEMI JOIN (FROM verdicts WHERE status = 'VALID' AND newly_routed) USING (file_name, drop_date))"""

_LOADED_HOURS = f"""{_VERDICTS},
usable AS (
    SELECT cellid AS grid_id, datetime, file_name AS source_file, coalesce(smsin, 0) AS sms_in,
        coalesce(smsout, 0) AS sms_out, coalesce(callin, 0) AS call_in, coalesce(callout, 0) AS call_out,
        coalesce(internet, 0) AS internet_activity
    FROM loaded WHERE cellid IS NOT NULL
), {HOURLY_SUMS}"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_lines")


def daily_activity_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on all landing files and return the published enriched hourly table."""
    lake = create_scratch_lake(spark)
    run_daily_load(
        lake,
        LandingTable(_lines(spark, data_dir)),
        read_grid_features(spark, data_dir),
        dates_per_run=7,
    )
    return lake.read(tables.ENRICHED_HOURLY).drop("hour_of_day")


DAILY_ACTIVITY_ETL_SQL = f"""
WITH {_LOADED_HOURS}, {DEDUPLICATED_GRID_FEATURES}
SELECT grid_id, ts, ts::DATE AS activity_date, {render_for_each("{0}", FACT_MEASURES)}, geometry_json
FROM hourly LEFT JOIN cells USING (grid_id)
"""


def etl_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return file counts and raw, quarantined and published row counts per drop date."""
    lake = create_scratch_lake(spark)
    run_daily_load(lake, LandingTable(_lines(spark, data_dir)))
    return lake.read(tables.RUN_HISTORY).select("drop_date", *RUN_COUNTS, "status")


ETL_RUN_RECORDS_SQL = f"""
WITH {_VERDICTS},
files AS (
    SELECT drop_date, count(*) AS detected_files, count_if(status = 'VALID') AS valid_files,
        count_if(status <> 'VALID') AS rejected_files, count_if(status = 'VALID' AND newly_routed) AS loaded_files
    FROM verdicts GROUP BY ALL
),
line_counts AS (
    SELECT drop_date, count(*) AS raw_rows, {render_for_each("count_if({0} IS NULL)", RAW_MEASURES, " + ")} AS nulls_handled,
        count_if(cellid IS NULL) AS quarantined_rows,
        count(DISTINCT (cellid, date_trunc('hour', datetime))) FILTER (cellid IS NOT NULL) AS published_rows
    FROM loaded GROUP BY ALL
)
SELECT drop_date, {render_for_each("coalesce({0}, 0)::BIGINT AS {0}", RUN_COUNTS)}, 'SUCCESS' AS status
FROM (SELECT DISTINCT drop_date FROM landing_lines)
LEFT JOIN files USING (drop_date) LEFT JOIN line_counts USING (drop_date)
"""


def landing_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, route and log each activity file in the landing zone, and return the validation results."""
    return validate_landing(
        create_scratch_lake(spark), LandingTable(_lines(spark, data_dir))
    )


LANDING_FILE_GATE_SQL = f"""
WITH {_VERDICTS} SELECT file_name, drop_date, status, row_count, reason, newly_routed FROM verdicts
"""


def landing_range_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject landing files with future dates or invalid or unknown cell IDs, and return error counts per file."""
    return validate_ranges(
        create_scratch_lake(spark),
        LandingTable(_lines(spark, data_dir)),
        read_cell_ids(spark, data_dir),
    )


LANDING_RANGE_GATE_SQL = f"""
WITH {_TYPED_LINES}, {DEDUPLICATED_GRID_FEATURES}
SELECT *, data_lines > 0 AND future_lines + bad_cell_lines + unmapped_lines = 0 AS passed
FROM (
    SELECT file_name, drop_date, count(line_no) AS data_lines,
        count(*) FILTER (datetime::DATE > drop_date) AS future_lines,
        count(line_no) - count(cellid) AS bad_cell_lines, count(cellid) - count(grid_id) AS unmapped_lines
    FROM deliveries LEFT JOIN typed USING (file_name, drop_date) LEFT JOIN cells ON grid_id = cellid
    GROUP BY file_name, drop_date
)
"""


def landing_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing zone's activity files into the raw schema, keeping each row's source file and line number."""
    lines = _lines(spark, data_dir).filter(is_activity_file("file_name"))
    if lines.isEmpty():
        raise NoInputError(
            f"No file in {data_dir}/landing_lines.parquet matches {ACTIVITY_FILE_PATTERN}"
        )
    return parse_lines(lines)


LANDING_TYPED_SCAN_SQL = f"""
WITH {_TYPED_LINES}
SELECT file_name, drop_date, line_no, datetime, cellid, countrycode, {render_for_each("{0}", RAW_MEASURES)} FROM typed
"""


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types and check that they conform to the expected schema."""
    return detect_schema_drift(
        _lines(spark, data_dir).filter(is_activity_file("file_name"))
    )


LANDING_SCHEMA_DRIFT_SQL = f"""
WITH {_TYPED_LINES},
names AS (
    SELECT DISTINCT file_name, drop_date, column_name, list_position(header, column_name) AS column_position
    FROM (SELECT *, unnest(header || {REQUIRED_HEADERS}) AS column_name FROM deliveries)
),
inferred AS (
    SELECT file_name, drop_date, column_name, column_position,
        CASE WHEN column_name = 'datetime' THEN 'timestamp' WHEN column_name IN ('CellID', 'countrycode') THEN 'integer'
            WHEN column_name IN {tuple(RAW_MEASURES)} THEN 'double' END AS expected_type,
        CASE WHEN column_position IS NULL THEN NULL WHEN count(field) = 0 THEN 'empty'
            WHEN count(field) = count({_INTEGER.format("field")}) THEN 'integer'
            WHEN count(field) = count({_NUMBER.format("field")}) THEN 'double'
            WHEN count(field) = count({_DATETIME.format("field")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM (
        SELECT names.*, nullif(fields[column_position], '') AS field
        FROM names LEFT JOIN data_lines USING (file_name, drop_date)
    )
    GROUP BY file_name, drop_date, column_name, column_position
)
SELECT *, expected_type IS NOT NULL AND inferred_type IS NOT NULL AND (
    inferred_type IN (expected_type, 'empty') OR (inferred_type = 'integer' AND expected_type = 'double')) AS conforms
FROM inferred
"""


def incremental_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as new, retry, already loaded or ignored, using its name and the ingestion log."""
    return classify_deliveries(
        _lines(spark, data_dir), read_input(spark, data_dir, "ingestion_log")
    )


INCREMENTAL_FILE_PICKUP_SQL = """
SELECT file_name, drop_date, line_count, count(filename) AS log_entries, max(processed_at) AS last_processed_at,
    CASE WHEN file_name NOT LIKE 'sms-call-internet-mi-%.csv' THEN 'IGNORED'
        WHEN bool_or(status = 'VALID') THEN 'ALREADY_LOADED' WHEN count(filename) > 0 THEN 'RETRY'
        ELSE 'NEW' END AS decision
FROM (SELECT file_name, drop_date, count(*) AS line_count FROM landing_lines GROUP BY ALL)
LEFT JOIN ingestion_log ON filename = file_name
GROUP BY file_name, drop_date, line_count
"""


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing zone backlog as a stream and return the resulting hourly table."""
    lake = create_scratch_lake(spark)
    ingest_landing_table_backlog(lake, stream_input(spark, data_dir, "landing_lines"))
    return lake.read(tables.LANDED_HOURLY).select(
        *CELL_HOUR_KEY,
        "total_activity",
        "internet_activity",
        "line_count",
        "file_count",
    )


STREAM_LANDING_INGEST_SQL = f"""
WITH {_LOADED_HOURS}
SELECT grid_id, ts, total_activity, internet_activity, record_count AS line_count, file_count FROM hourly
"""
