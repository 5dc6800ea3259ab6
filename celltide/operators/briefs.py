"""Build per-cell investigation briefs with severity, evidence, data quality warnings and recommended checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import first_match, is_true, alias_columns
from celltide.functions.text import all_matches, concat_text
from celltide.operators.health import check_ingestion_health
from celltide.operators.summaries import network_summary
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import DAY_FEATURES

# Claims that a brief can include as evidence, as (source, label, value column) tuples.
NETWORK_CLAIMS = [
    ("pipeline_status", "Pipeline status", "health.status"),
    ("pipeline_status", "Latest warehouse timestamp", "health.latest_ts"),
    ("pipeline_status", "Warehouse fact row count", "health.fact_rows"),
    *[
        ("network_summary", f"Network {name}", f"network.{name}")
        for name in ("total_activity", "active_grids", "peak_hour", "top_grid")
    ],
]
CELL_CLAIMS = [
    ("grid_activity", "latest timestamp", "latest_ts"),
    ("grid_activity", "latest proportional activity", "latest_activity"),
    *[("grid_features", f"feature {name}", name) for name in DAY_FEATURES],
    ("grid_location", "location longitude", "centroid_lon"),
    ("grid_location", "location latitude", "centroid_lat"),
    ("grid_location", "location geometry", "geometry_json"),
    ("anomaly_score", "anomaly current_activity", "latest_activity"),
    ("anomaly_score", "anomaly baseline_activity", "baseline_value"),
    ("anomaly_score", "anomaly anomaly_score", "anomaly_score"),
    ("anomaly_score", "anomaly direction", "direction"),
]
_TEXT_CLAIM_COLUMNS = {
    "health.status",
    "health.latest_ts",
    "latest_ts",
    "geometry_json",
    "direction",
}


def build_cell_briefs(
    states: DataFrame, facts: DataFrame, dimension: DataFrame, ingestion_log: DataFrame
) -> DataFrame:
    """Build a brief with `evidence`, `doubts` and `recommended_checks` for each cell in `states` or `dimension`.

    `facts` provides network-wide context. Severity only escalates to HIGH when the data status is HEALTHY. Otherwise,
    any data quality warning results in ATTENTION.
    """
    health, network = run_concurrently(
        facts.sparkSession,
        lambda: _as_scalar_subquery(check_ingestion_health(ingestion_log, facts)),
        lambda: _as_scalar_subquery(network_summary(facts)),
    )
    enriched_cells = states.join(
        dimension.withColumn("is_mapped", F.lit(True)), "grid_id", "full"
    ).withColumns(
        {
            "has_activity": F.isnotnull("latest_ts"),
            "is_mapped": is_true(F.col("is_mapped")),
            "health": health,
            "network": network,
        }
    )
    status = F.col("health.status")
    direction = F.col("direction")
    healthy = status == "HEALTHY"
    no_activity = ~F.col("has_activity")
    unmapped = ~F.col("is_mapped")
    uncertain = ~healthy | no_activity | unmapped
    severities = [
        (healthy & (direction == "HIGH"), "HIGH"),
        (uncertain | (direction == "LOW"), "ATTENTION"),
    ]
    quality_warnings = [
        (~healthy, concat_text("The data is ", status, ".")),
        (no_activity, "The cell has no activity on record."),
        (unmapped, "The cell is not on the map."),
    ]
    checks = [
        (
            uncertain,
            _build_recommended_check(
                "VERIFY_DATA",
                "Check the ingestion log and the cell's data before escalating.",
            ),
        ),
        (
            no_activity,
            _build_recommended_check(
                "INSPECT_ANOMALY_EVIDENCE",
                "Check why the cell has no scored hour, starting with its feed.",
            ),
        ),
        (
            unmapped,
            _build_recommended_check(
                "VERIFY_LOCATION", "Check the cell's id against the grid's GeoJSON."
            ),
        ),
        (
            ~uncertain,
            _build_recommended_check(
                "REVIEW_TREND",
                "Review the cell's last hours beside those of its neighbours.",
            ),
        ),
    ]
    claims = [
        _build_claim(source, F.lit(label), column)
        for source, label, column in NETWORK_CLAIMS
    ] + [
        _build_claim(
            source, concat_text("Grid ", F.col("grid_id"), f" {label}"), column
        )
        for source, label, column in CELL_CLAIMS
    ]
    return enriched_cells.select(
        "grid_id",
        "has_activity",
        "is_mapped",
        status.alias("data_status"),
        "latest_ts",
        "latest_activity",
        "anomaly_score",
        "direction",
        *alias_columns(
            uncertain=uncertain,
            severity=first_match(severities, "NORMAL"),
            evidence=all_matches(claims),
            doubts=all_matches(quality_warnings),
            recommended_checks=all_matches(checks),
        ),
    )


def _as_scalar_subquery(single_row_df: DataFrame) -> Column:
    return materialize(single_row_df).select(F.struct("*")).scalar()


def _build_recommended_check(code: str, advice: str) -> Column:
    return F.struct(*alias_columns(check_code=F.lit(code), advice=F.lit(advice)))


def _build_claim(source: str, claim: Column, column: str) -> tuple[Column, Column]:
    value, null_value = F.col(column), F.lit(None)
    number, text = (
        (null_value, value) if column in _TEXT_CLAIM_COLUMNS else (value, null_value)
    )
    values = {"value_number": number.cast("double"), "value_text": text.cast("string")}
    return value.isNotNull(), F.struct(
        *alias_columns(claim=claim, **values, source=F.lit(source))
    )
