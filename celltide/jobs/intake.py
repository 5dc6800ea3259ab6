"""Exactly-once ingestion of accepted deliveries. A ledger table tracks the deliveries that a job has loaded."""

from pyspark.sql import DataFrame

from celltide.jobs.gate import validate_and_aggregate
from celltide.operators.deliveries import parse_lines
from celltide.operators.sifting import ValidatedAggregates, sift
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import DELIVERY_KEY
from celltide.sources.lake import Lake, Release, Snapshot, Table
from celltide.sources.landing import DateFilter, LandingZone, filter_by_drop_dates


def find_unloaded_deliveries(
    snapshot: Snapshot, landing: LandingZone, ledger_table: Table
) -> DataFrame | None:
    """Return the index of raw zone deliveries missing from the ledger, or None if the zone is known to be empty."""
    accepted = landing.accepted(snapshot)
    return (
        None
        if accepted is None
        else materialize(
            accepted.join(snapshot.read(ledger_table), "file_name", "left_anti")
        )
    )


def ingest_deliveries(
    lake: Lake, landing: LandingZone, ledger_table: Table, days: DateFilter = None
) -> ValidatedAggregates:
    """Validate new deliveries and return per-delivery aggregates for all accepted deliveries not yet in the ledger.

    New deliveries are parsed once. Only those accepted earlier but never loaded are read from the raw zone.
    """
    snapshot = lake.snapshot()
    unloaded = find_unloaded_deliveries(snapshot, landing, ledger_table)
    groups = validate_and_aggregate(lake, landing, days).groups
    if unloaded is not None:
        # An existing raw zone file with the same name takes precedence, even if it bypassed validation.
        existing_files = unloaded.select("file_name").unionByName(
            snapshot.read(ledger_table).select("file_name")
        )
        groups = groups.join(existing_files, "file_name", "left_anti")
        for lines in landing.accepted_lines(
            snapshot, filter_by_drop_dates(unloaded, days)
        ):
            groups = groups.unionByName(sift(parse_lines(lines), DELIVERY_KEY).groups)
    return ValidatedAggregates(materialize(groups))


def record_ingestion(
    release: Release,
    aggregates: ValidatedAggregates,
    ledger_table: Table,
    quarantine_table: Table,
) -> None:
    """Record the deliveries in the ledger and quarantine their rejected lines."""
    run_concurrently(
        release.spark,
        lambda: release.append(
            ledger_table, aggregates.groups.select(DELIVERY_KEY).distinct()
        ),
        lambda: release.append(quarantine_table, aggregates.refused()),
    )
