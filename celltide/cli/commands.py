"""CLI commands. Each returns a report, a DataFrame or a streaming query; its docstring is used as its help text."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.cli.context import Context
from celltide.errors import UnknownCellError
from celltide.functions.levels import ANOMALY_THRESHOLD, DEFAULT_LIMITS, SEVERITIES
from celltide.functions.times import timestamp_literal, utc_now
from celltide.jobs import (
    anomalies,
    features,
    gate,
    reports,
    risk,
    serving,
    upkeep,
    warehouse,
    zones,
)
from celltide.jobs.daily_load import run_daily_load
from celltide.jobs.reporting import Report
from celltide.operators import hotspots
from celltide.operators.anomalies import top_activity_increases
from celltide.operators.briefs import build_cell_briefs
from celltide.operators.evidence import get_cell_states, explain_cells, review_signals
from celltide.operators.health import check_ingestion_health
from celltide.operators.hourly import between
from celltide.operators.models import BATCH_MODEL, SERVING_MODEL
from celltide.operators.neighbourhood import find_hotspots_within_radius
from celltide.operators.series import get_cell_activity
from celltide.operators.summaries import network_summary, get_top_cells_with_location
from celltide.plans.scratch import materialize
from celltide.queries.catalogue import QUERIES
from celltide.sources import tables
from celltide.sources.inputs import stream_table
from celltide.streaming.activity import start_activity_stream
from celltide.streaming.closing import start_closed_hours_stream
from celltide.streaming.landing import start_landing_folder_stream
from celltide.streaming.risk import start_risk_stream

Outcome = Report | DataFrame | StreamingQuery | None


class Command(NamedTuple):
    """A command handler and its options, as a mapping of flag to `argparse` keyword arguments."""

    run: Callable[[Context], Outcome]
    options: dict[str, dict[str, Any]]


COMMANDS: dict[str, Command] = {}


def command(name: str, /, **options: dict[str, Any]):
    """Register a function as a command."""

    def register(handler: Callable[[Context], Outcome]):
        COMMANDS[name] = Command(
            handler,
            {f"--{flag.replace('_', '-')}": spec for flag, spec in options.items()},
        )
        return handler

    return register


def _parquet_option(description: str) -> dict[str, Any]:
    return {"required": True, "help": f"Parquet file or folder of {description}"}


def _limit_option(default: int) -> dict[str, Any]:
    return {
        "type": int,
        "default": default,
        "help": "length of the list (default: %(default)s)",
    }


def _version_option(default: str) -> dict[str, Any]:
    return {"default": default, "help": "model version (default: %(default)s)"}


_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DATE"}
_CELL_OPTION = {"type": int, "required": True, "help": "the cell's id"}
_TABLE_OPTION = {"required": True, "choices": tables.BY_NAME, "metavar": "NAME"}
_SEVERITY_OPTION = {"type": str.upper, "choices": SEVERITIES}
_RAW_OPTION = {
    "help": "folder of activity CSV files, or Parquet raw rows (default: the raw zone)"
}
_INTERVAL_OPTION = {
    "help": "keep running with a micro-batch this often, such as '1 minute' (default: stop when caught up)"
}
_LANDING_OPTIONS = {
    "input": {
        "help": "Parquet table of landed lines, to use instead of the landing folder"
    },
    "run_date": {
        **_DATE_OPTION,
        "default": utc_now().date(),
        "help": "drop date of undated files (default: today)",
    },
}


@command(
    "daily-load",
    **_LANDING_OPTIONS,
    dates_per_run={
        "type": int,
        "default": 1,
        "help": "drop dates that one run may take (default: %(default)s)",
    },
)
def daily_load(context: Context) -> Outcome:
    """Validate new files, add them to the hourly tables and load the warehouse."""
    return run_daily_load(
        context.lake,
        context.landing,
        context.unloaded_grid_features,
        context.options.dates_per_run,
    )


@command("gate", **_LANDING_OPTIONS)
def gate_files(context: Context) -> Outcome:
    """Validate, route and log new files without running the rest of the load."""
    return gate.validate_landing(context.lake, context.landing)


@command("screen-ranges", **_LANDING_OPTIONS)
def screen_ranges(context: Context) -> Outcome:
    """Reject new files with future dates or unmapped cells; run before the gate command."""
    return gate.validate_ranges(context.lake, context.landing, context.dimension)


@command("load-grid")
def load_grid(context: Context) -> Outcome:
    """Load the grid dimension from GeoJSON if the table is empty."""
    return {"cells": context.dimension.count()}


@command("rebuild", input=_RAW_OPTION)
def rebuild(context: Context) -> Outcome:
    """Rebuild the processed and analytics zones from all raw data."""
    return zones.rebuild_zones(context.lake, context.raw, context.grid_features)


@command(
    "reprocess",
    input=_RAW_OPTION,
    dates={**_DATE_OPTION, "nargs": "+", "help": "default: all dates in the input"},
)
def reprocess(context: Context) -> Outcome:
    """Overwrite date partitions of the hourly tables from raw data."""
    raw_df = context.raw
    if context.options.dates:
        raw_df = raw_df.filter(F.to_date("datetime").isin(context.options.dates))
    return zones.reprocess_dates(context.lake, raw_df, context.dimension)


@command(
    "adopt-facts",
    input=_parquet_option("hourly facts"),
    dates_together={
        "action": "store_true",
        "help": "each file holds few dates, so no shuffle is needed",
    },
)
def adopt_facts(context: Context) -> Outcome:
    """Bootstrap the warehouse from externally loaded facts."""
    facts_df = context.input("warehouse_activity")
    return warehouse.adopt_facts(
        context.lake,
        facts_df,
        check_grain=True,
        dates_together=context.options.dates_together,
    )


@command(
    "load-staged",
    input=_parquet_option("staged rows"),
    replace={"action": "store_true", "help": "drop earlier loads"},
)
def load_staged(context: Context) -> Outcome:
    """Upsert staged hourly rows into the warehouse, or fully reload it from them."""
    warehouse.load_grid(context.lake, context.unloaded_grid_features)
    if context.options.replace:
        return warehouse.reload_staged(context.lake, context.input("staged_hourly"))
    return (
        warehouse.upsert_staged(context.lake, context.input("staged_hourly"))
        .groupBy("change_kind")
        .count()
    )


@command("publish-staged", input=_parquet_option("staged rows"))
def publish_staged(context: Context) -> Outcome:
    """Publish the staged dates that pass every check to the analytics table."""
    return zones.publish_staged(
        context.lake, context.input("staged_hourly"), context.dimension
    )


@command("audit-staged", input=_parquet_option("staged rows"))
def audit_staged(context: Context) -> Outcome:
    """Check staged rows for duplicate (cell, timestamp) keys."""
    return reports.audit_staged_keys(context.lake, context.input("staged_hourly"))


@command("nightly", input=_RAW_OPTION)
def nightly(context: Context) -> Outcome:
    """Load raw data into the warehouse, then score the new cell-hours."""
    warehouse.load_grid(context.lake, context.unloaded_grid_features)
    return anomalies.load_and_score(context.lake, context.raw)


@command(
    "score-anomalies",
    all={"action": "store_true", "help": "replace all scores"},
    threshold={
        "type": float,
        "default": ANOMALY_THRESHOLD,
        "help": "percent from the baseline (default: %(default)s)",
    },
)
def score_anomalies(context: Context) -> Outcome:
    """Score the facts that have no anomaly score yet."""
    job = anomalies.score_all if context.options.all else anomalies.score_new
    return job(context.lake, context.facts, context.options.threshold)


@command("build-features")
def build_features(context: Context) -> Outcome:
    """Refresh the feature store and both feature histories."""
    jobs = (
        features.refresh_feature_store,
        features.update_day_features,
        features.rebuild_training_features,
    )
    return {job.__name__: job(context.lake, context.facts) for job in jobs}


@command("train", version=_version_option(BATCH_MODEL))
def train(context: Context) -> Outcome:
    """Train, evaluate and save the six-hour risk model."""
    return risk.train_batch_model(context.lake, context.facts, context.options.version)


@command("train-serving", version=_version_option(SERVING_MODEL))
def train_serving(context: Context) -> Outcome:
    """Train, evaluate and save the 24-hour risk model."""
    return risk.train_serving_model(
        context.lake, context.facts, context.options.version
    )


@command("roll-out")
def roll_out(context: Context) -> Outcome:
    """Train a new serving model version and use it to forecast each cell's next hour."""
    return risk.roll_out_model(context.lake, context.facts)


@command("import-models", input=_parquet_option("catalogue rows"))
def import_models(context: Context) -> Outcome:
    """Import externally trained models into the catalogue."""
    return risk.import_models(context.lake, context.input("risk_models"))


@command("score-risk", version=_version_option(BATCH_MODEL))
def score_risk(context: Context) -> Outcome:
    """Score the full feature history with a saved model."""
    return risk.score_risk_history(
        context.lake, context.facts, context.catalogue, context.options.version
    )


@command("answer-requests", input=_parquet_option("risk requests"))
def answer_requests(context: Context) -> Outcome:
    """Process a queue of risk requests."""
    requests_df = context.input("risk_requests")
    return risk.process_risk_requests(
        context.lake, requests_df, context.facts, context.dimension, context.catalogue
    )


@command("publish-reports")
def publish_reports(context: Context) -> Outcome:
    """Refresh the daily summary, daily hotspots and dashboard metrics."""
    reports.publish_daily_summary(context.lake, context.facts)
    reports.publish_daily_hotspots(context.lake, context.facts)
    return reports.publish_dashboard(context.lake, context.facts)


@command("publish-evidence", version=_version_option(SERVING_MODEL))
def publish_evidence(context: Context) -> Outcome:
    """Refresh every cell's explanation, signal review and brief."""
    lake, facts_df = context.lake, context.facts
    states_df = materialize(get_cell_states(facts_df, context.model))
    reports.publish_explanations(lake, states_df, context.dimension)
    reports.publish_signal_reviews(lake, states_df)
    briefs_df = reports.publish_briefs(
        lake, states_df, facts_df, context.dimension, lake.read(tables.INGESTION_LOG)
    )
    return briefs_df.groupBy("severity").count()


@command("publish-incidents")
def publish_incidents(context: Context) -> Outcome:
    """Refresh the incident history of surges, drops and inactivity."""
    incidents_df = anomalies.publish_incidents(context.lake, context.facts)
    return incidents_df.groupBy("alert_type", "status").agg(
        F.count_distinct("alert_id").alias("incidents")
    )


@command("export-alerts")
def export_alerts(context: Context) -> Outcome:
    """Export rule-based alerts as CSV."""
    return anomalies.export_rule_alerts(context.lake, context.facts)


@command("export-usage", input=_RAW_OPTION)
def export_usage(context: Context) -> Outcome:
    """Export usage per date and per cell as CSV, and list the rejected files."""
    reports.export_usage(context.lake, context.raw)
    return context.lake.read(tables.REFUSED_FILES)


@command("export-facts")
def export_facts(context: Context) -> Outcome:
    """Export the fact table as Parquet and CSV, and verify both copies."""
    return reports.export_and_verify(context.lake, context.facts)


@command("watch-landing", interval=_INTERVAL_OPTION)
def watch_landing(context: Context) -> Outcome:
    """Validate and aggregate files as they arrive in the landing zone."""
    return start_landing_folder_stream(
        context.lake, context.path("landing"), interval=context.options.interval
    )


@command("watch-activity", input=_parquet_option("raw rows"), interval=_INTERVAL_OPTION)
def watch_activity(context: Context) -> Outcome:
    """Update hourly aggregates, alerts and anomaly flags from streaming records."""
    stream_df = stream_table(context.spark, context.options.input, "raw_activity")
    history_df = None if context.facts.isEmpty() else context.facts
    return start_activity_stream(
        context.lake, stream_df, DEFAULT_LIMITS, history_df, context.options.interval
    )


@command(
    "watch-closed-hours",
    input=_parquet_option("raw rows"),
    lateness_hours={
        "type": int,
        "default": 2,
        "help": "how long an hour stays open (default: %(default)s)",
    },
    interval=_INTERVAL_OPTION,
)
def watch_closed_hours(context: Context) -> Outcome:
    """Append each cell-hour once the watermark has passed it."""
    stream_df = stream_table(context.spark, context.options.input, "raw_activity")
    return start_closed_hours_stream(
        context.lake,
        stream_df,
        context.options.lateness_hours,
        context.options.interval,
    )


@command(
    "watch-risk",
    input=_parquet_option("hourly facts"),
    version=_version_option(BATCH_MODEL),
    interval=_INTERVAL_OPTION,
)
def watch_risk(context: Context) -> Outcome:
    """Score hourly rows as they arrive."""
    hourly_df = stream_table(context.spark, context.options.input, "warehouse_activity")
    return start_risk_stream(
        context.lake, hourly_df, context.model, context.options.interval
    )


@command("status")
def status(context: Context) -> Outcome:
    """Report ingestion health."""
    return check_ingestion_health(
        context.lake.read(tables.INGESTION_LOG), context.facts
    )


@command("summary", since=_TIME_OPTION, until=_TIME_OPTION)
def summary(context: Context) -> Outcome:
    """Show total activity, active cells, peak hour and top cell for a time range."""
    return network_summary(context.facts, context.options.since, context.options.until)


@command(
    "activity",
    cell=_CELL_OPTION,
    date=_DATE_OPTION,
    hour={"type": int},
    as_of=_TIME_OPTION,
    between={**_TIME_OPTION, "nargs": 2},
)
def activity(context: Context) -> Outcome:
    """Show one cell's hourly rows, defaulting to the latest 24 if no filter is given."""
    options = context.options
    return get_cell_activity(
        context.facts,
        options.cell,
        options.date,
        options.hour,
        options.as_of,
        options.between,
    )


@command("features", cell=_CELL_OPTION)
def cell_features(context: Context) -> Outcome:
    """Show one cell's stored features."""
    return serving.read_cell_features(context.lake.snapshot(), context.options.cell)


@command("evidence", cell=_CELL_OPTION, version=_version_option(SERVING_MODEL))
def cell_evidence(context: Context) -> Outcome:
    """Show one cell's features, risk, anomaly score and rule-based alerts from the stored tables."""
    return serving.read_cell_evidence(
        context.lake.snapshot(), context.model, context.options.cell
    )


@command(
    "explain",
    cell=_CELL_OPTION,
    as_of=_TIME_OPTION,
    version=_version_option(SERVING_MODEL),
)
def explain(context: Context) -> Outcome:
    """Explain one cell's current or historical state, and check whether its signals agree."""
    grid_id = context.options.cell
    states_df = materialize(
        get_cell_states(context.facts, context.model, grid_id, context.options.as_of)
    )
    if states_df.isEmpty():
        raise UnknownCellError(
            f"Cell {grid_id} was not found in the facts up to that time"
        )
    explanations_df = explain_cells(
        states_df, context.dimension.filter(F.col("grid_id") == grid_id)
    )
    return explanations_df.join(review_signals(states_df).drop("risk_score"), "grid_id")


@command("brief", cell=_CELL_OPTION, as_of=_TIME_OPTION)
def brief(context: Context) -> Outcome:
    """Show one cell's investigation brief, with evidence, uncertainties and recommended checks."""
    grid_id = context.options.cell
    as_of = context.options.as_of
    states_df = get_cell_states(context.facts, None, grid_id, as_of)
    location_df = context.dimension.filter(F.col("grid_id") == grid_id)
    facts_df = (
        between(context.facts, end=timestamp_literal(as_of)) if as_of else context.facts
    )
    return build_cell_briefs(
        states_df, facts_df, location_df, context.lake.read(tables.INGESTION_LOG)
    )


@command(
    "hotspots", limit=_limit_option(10), as_of=_TIME_OPTION, severity=_SEVERITY_OPTION
)
def list_hotspots(context: Context) -> Outcome:
    """Show the busiest cells for one hour."""
    options = context.options
    return hotspots.get_hotspots_at_hour(
        context.facts_for_one_hour, options.limit, options.as_of, options.severity
    )


@command(
    "alerts", limit=_limit_option(20), as_of=_TIME_OPTION, severity=_SEVERITY_OPTION
)
def list_alerts(context: Context) -> Outcome:
    """Show the top fixed-threshold alerts for one hour."""
    options = context.options
    return hotspots.get_alerts_at_hour(
        context.facts_for_one_hour, options.limit, options.as_of, options.severity
    )


@command(
    "rising",
    limit=_limit_option(10),
    as_of=_TIME_OPTION,
    direction={"default": "HIGH", "help": "empty for any but LOW"},
)
def rising(context: Context) -> Outcome:
    """Show the largest activity increases from the stored anomaly scores."""
    options = context.options
    return top_activity_increases(
        context.lake.read(tables.ANOMALY_SCORES),
        options.limit,
        options.as_of,
        options.direction,
    )


@command("top-cells", limit=_limit_option(10), date=_DATE_OPTION)
def top_cells(context: Context) -> Outcome:
    """Show the busiest cells and their locations, for one date or across all dates."""
    ranked_df = get_top_cells_with_location(
        context.facts, context.dimension, context.options.limit, context.options.date
    )
    return ranked_df.orderBy("rank_no")


@command(
    "nearby",
    cell=_CELL_OPTION,
    radius_km={"type": float, "default": 1.0},
    as_of=_TIME_OPTION,
)
def nearby(context: Context) -> Outcome:
    """Show the hotspots within a radius of a cell for one hour."""
    options = context.options
    pairs_df = find_hotspots_within_radius(
        context.facts_for_one_hour, context.dimension, options.radius_km, options.as_of
    )
    return pairs_df.filter(F.col("grid_id") == options.cell).orderBy("distance_km")


@command("show", table=_TABLE_OPTION, where={"help": "a SQL filter"})
def show(context: Context) -> Outcome:
    """Show a stored table."""
    return context.lake.read(tables.BY_NAME[context.options.table]).filter(
        context.options.where or "true"
    )


@command("locate")
def locate(context: Context) -> Outcome:
    """List the current data paths of each stored table, for external tools to read."""
    snapshot = context.lake.snapshot()
    return {
        name: snapshot.paths(table)
        for name, table in tables.BY_NAME.items()
        if snapshot.paths(table)
    }


@command("compact", table=_TABLE_OPTION)
def compact(context: Context) -> Outcome:
    """Compact a table fragmented by many small appends."""
    return upkeep.compact(context.lake, tables.BY_NAME[context.options.table])


@command(
    "superseded",
    days={"type": float, "default": 7, "help": "least age (default: %(default)s)"},
)
def superseded(context: Context) -> Outcome:
    """List old folders that no table references, for cleanup by a retention policy."""
    return {
        "folders": upkeep.find_unreferenced_folders(
            context.lake, timedelta(days=context.options.days)
        )
    }


@command(
    "query",
    name={"required": True, "choices": QUERIES, "metavar": "NAME"},
    data={"required": True, "help": "folder of input tables"},
)
def query(context: Context) -> Outcome:
    """Run a predefined query over a folder of input tables."""
    return QUERIES[context.options.name](context.spark, context.options.data)
