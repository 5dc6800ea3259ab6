"""SQL fragments shared by several queries. Upper-case names are CTE definitions or expressions."""

from celltide.schemas import MEASURES, RAW_MEASURES


def render_for_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for `{0}`, and join the results."""
    return separator.join(template.format(name) for name in names)


def format_number_sql(expr: str, decimal_places: int = 4) -> str:
    """Return SQL that formats a number with a fixed number of decimal places."""
    return f"round({expr}::DECIMAL(38, 7), {decimal_places})::VARCHAR"


def log_odds(internet_share: str) -> str:
    """Return SQL for a `risk_models` row's log-odds, given the five shape features and an internet share."""
    return f"""intercept + coefficients[1] * avg_activity + coefficients[2] * activity_growth
        + coefficients[3] * active_hours + coefficients[4] * peak_ratio + coefficients[5] * variability
        + coefficients[6] * {internet_share}"""


def build_profiles_cte(group_keys: str) -> str:
    """Build the `profiles` CTE from the latest 24 rows per `group_keys` of the `history` relation."""
    return f"""
last_rows AS (
    SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY ts) AS place, count(*) OVER (PARTITION BY {group_keys}) AS n
    FROM (FROM history QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY ts DESC) <= 24)
),
profiles AS (
    SELECT {group_keys}, max(ts) AS last_ts, avg(total_activity) AS avg_activity,
        coalesce(
            (avg(total_activity) FILTER (place > n // 2) - avg(total_activity) FILTER (place <= n // 2))
            / (avg(total_activity) FILTER (place <= n // 2) + 0.00001), 0) AS activity_growth,
        count_if(total_activity > 0)::INT AS active_hours,
        max(total_activity) / (avg(total_activity) + 0.00001) AS peak_ratio,
        stddev_pop(total_activity) / (avg(total_activity) + 0.00001) AS variability,
        if(sum(total_activity) = 0, 0, sum(internet_activity) / (sum(total_activity) + 0.00001)) AS profile_share,
        if(count(*) >= 20, 'VALID', 'PARTIAL') AS data_quality_status
    FROM last_rows GROUP BY {group_keys}
)"""


ANY_NEGATIVE = f"({render_for_each('coalesce({0} < 0, false)', RAW_MEASURES, ' OR ')})"

RAW_MEASURES_NAN_AS_NULL = render_for_each(
    "if(isnan({0}), NULL, {0}) AS {0}", RAW_MEASURES
)

VALID_ROWS = f"""
usable AS (
    SELECT cellid AS grid_id, datetime, countrycode, source_file,
        {", ".join(f"if(isnan({raw}), 0, coalesce({raw}, 0)) AS {name}" for raw, name in zip(RAW_MEASURES, MEASURES))}
    FROM raw_activity
    WHERE cellid IS NOT NULL AND datetime IS NOT NULL AND NOT {ANY_NEGATIVE}
)"""

HOURLY_SUMS = f"""
hourly AS (
    SELECT *, sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
        sms_in + sms_out + call_in + call_out + internet_activity AS total_activity,
        coalesce(internet_activity / nullif(total_activity, 0), 0) AS internet_share
    FROM (
        SELECT grid_id, date_trunc('hour', datetime) AS ts, {render_for_each("sum({0}) AS {0}", MEASURES)},
            count(*) AS record_count, count(DISTINCT source_file) AS file_count
        FROM usable GROUP BY ALL
    )
)"""

DEDUPLICATED_GRID_FEATURES = """
cells AS (
    SELECT cell_id AS grid_id, feature_id, geometry_json FROM grid_reference WHERE cell_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY feature_id) = 1
)"""

RINGS = """
parsed AS (SELECT *, if(json_valid(geometry_json), geometry_json, NULL)::JSON AS shape FROM grid_reference),
rings AS (
    SELECT feature_id, cell_id, geometry_json IS NULL AS is_absent,
        if(json_type(shape, '$.type') = 'VARCHAR', json_extract_string(shape, '$.type'), NULL) AS kind,
        try_cast(json_extract(shape, '$.coordinates[0]') AS DOUBLE[][]) AS points,
        if(kind = 'Polygon' AND len(points) > 0
            AND NOT regexp_matches(json_extract(shape, '$.coordinates[0]')::VARCHAR, '"|true|false')
            AND list_bool_and([point[1] IS NOT NULL AND point[2] IS NOT NULL FOR point IN points]),
            points, NULL) AS ring,
        coalesce(len(ring) > 1 AND ring[1] = ring[-1], false) AS is_closed
    FROM parsed
)"""

CENTROIDS = f"""{DEDUPLICATED_GRID_FEATURES}, {RINGS},
centroids AS (
    SELECT grid_id, list_avg([point[1] FOR point IN ring]) AS centroid_lon,
        list_avg([point[2] FOR point IN ring]) AS centroid_lat, geometry_json
    FROM cells JOIN rings USING (feature_id)
)"""

LATEST_TS = "(SELECT max(ts) FROM warehouse_activity)"

ANOMALY_DIRECTION = "CASE WHEN anomaly_score >= 50 THEN 'HIGH' WHEN anomaly_score <= -50 THEN 'LOW' ELSE 'NORMAL' END"

SCORE_AND_DIRECTION = f"""(total_activity - baseline_value) / nullif(baseline_value, 0) * 100 AS anomaly_score,
        {ANOMALY_DIRECTION} AS direction"""

SCORED_FACTS = f"""
baselines AS (
    SELECT grid_id, hour(ts) AS hour_of_day, median(total_activity) AS baseline_value
    FROM warehouse_activity GROUP BY ALL
),
scored AS (
    SELECT w.*, baseline_value, {SCORE_AND_DIRECTION}
    FROM warehouse_activity w JOIN baselines b ON b.grid_id = w.grid_id AND b.hour_of_day = hour(w.ts)
)"""

HOTSPOT_SEVERITY = """CASE WHEN total_activity >= 2000 THEN 'CRITICAL' WHEN total_activity >= 1000 THEN 'HIGH'
        WHEN total_activity >= 500 THEN 'MEDIUM' ELSE 'LOW' END"""

ALERT_SEVERITY = """CASE WHEN total_activity < 300 THEN NULL WHEN total_activity >= 2000 THEN 'CRITICAL'
        WHEN total_activity >= 1000 THEN 'HIGH' WHEN internet_activity >= 500 AND internet_share > 0.85 THEN 'MEDIUM'
        WHEN total_activity >= 500 THEN 'LOW' ELSE 'INFO' END"""

ALERT_TYPE = """CASE WHEN total_activity >= 1000 THEN 'HIGH_ACTIVITY'
        WHEN internet_activity >= 500 AND internet_share > 0.85 THEN 'INTERNET_SURGE'
        WHEN total_activity >= 500 THEN 'ACTIVITY_SPIKE' ELSE 'ELEVATED_ACTIVITY' END"""

SIX_HOUR_ROWS = """
six_hour AS (
    SELECT grid_id, ts, avg(total_activity) OVER span AS avg_activity,
        avg(total_activity) OVER span - avg(total_activity) OVER earlier AS activity_growth,
        (count_if(total_activity > 0) OVER span)::INT AS active_hours,
        max(total_activity) OVER span / nullif(avg(total_activity) OVER span, 0) AS peak_ratio,
        stddev_samp(total_activity) OVER span AS variability, avg(internet_share) OVER span AS internet_share_avg,
        lead(total_activity) OVER timeline AS next_total_activity
    FROM warehouse_activity
    WINDOW timeline AS (PARTITION BY grid_id ORDER BY ts),
        span AS (PARTITION BY grid_id ORDER BY ts ROWS 5 PRECEDING),
        earlier AS (PARTITION BY grid_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING)
    QUALIFY row_number() OVER timeline >= 12
)"""

BATCH_RISKS = f"""{SIX_HOUR_ROWS},
risks AS (
    SELECT grid_id, ts, next_total_activity, target_threshold, {log_odds("internet_share_avg")} AS z,
        100 / (1 + exp(-z)) AS risk_score,
        CASE WHEN risk_score > 70 THEN 'HIGH' WHEN risk_score > 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM six_hour JOIN risk_models ON model_version = 'risk_v2'
    WHERE avg_activity > 0
),
examples AS (FROM risks WHERE next_total_activity IS NOT NULL)"""

CELL_PROFILES = f"history AS (FROM warehouse_activity), {build_profiles_cte('grid_id')}"

REQUEST_PROFILES = f"""
history AS (
    SELECT r.request_id, w.* FROM risk_requests r
    JOIN warehouse_activity w ON w.grid_id = r.grid_id AND w.ts <= coalesce(r.as_of, 'infinity')
), {build_profiles_cte("request_id, grid_id")}"""

REQUEST_RISK_LEVEL = """CASE WHEN risk_score >= 0.75 THEN 'CRITICAL' WHEN risk_score >= 0.5 THEN 'HIGH'
        WHEN risk_score >= 0.25 THEN 'MEDIUM' WHEN risk_score IS NOT NULL THEN 'LOW' END"""

DATA_STATUS = """CASE WHEN NOT EXISTS (FROM warehouse_activity) THEN 'UNHEALTHY'
        WHEN EXISTS (FROM ingestion_log WHERE status <> 'VALID') THEN 'DEGRADED' ELSE 'HEALTHY' END"""
