"""Validation and routing of deliveries from the landing zone to the raw or rejected zone."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import DataQualityError
from celltide.functions.basics import alias_columns
from celltide.functions.text import concat_text
from celltide.functions.times import timestamp_literal, utc_now
from celltide.operators.deliveries import (
    LINE_ERRORS,
    validate_lines,
    validate_deliveries,
    validate_delivery_ranges,
    with_newly_routed,
)
from celltide.operators.sifting import ValidatedAggregates, sift
from celltide.plans.joins import lookup_join
from celltide.plans.overlap import run_concurrently
from celltide.plans.scratch import materialize
from celltide.schemas import DELIVERY_KEY
from celltide.sources import tables
from celltide.sources.lake import Lake, Release
from celltide.sources.landing import DeliveryBatch, DateFilter, LandingZone

MODIFIED_DELIVERY_REASON = "Delivery changed after it was judged"


def validate_landing(lake: Lake, landing: LandingZone) -> DataFrame:
    """Validate each new delivery, route it unchanged to the raw or rejected zone, and log and return the results."""
    batch_results = []
    for batch in _discover_deliveries(lake, landing):
        validated_lines = validate_lines(batch.lines, batch.index).withColumn(
            "record_count", F.lit(1)
        )
        with lake.release() as release:
            batch_results.append(
                _commit_validation_results(
                    release, landing, validate_deliveries(batch.index, validated_lines)
                )
            )
    return reduce(DataFrame.unionByName, batch_results).select(
        *DELIVERY_KEY, "status", "row_count", "reason", "newly_routed"
    )


def validate_and_aggregate(
    lake: Lake, landing: LandingZone, days: DateFilter = None
) -> ValidatedAggregates:
    """Like `validate_landing`, but aggregate in the same pass. Return the aggregates of newly accepted deliveries."""
    accepted_groups = []
    for batch in _discover_deliveries(lake, landing, days):
        groups = sift(
            validate_lines(batch.lines, batch.index), DELIVERY_KEY, list(LINE_ERRORS)
        ).groups
        with lake.release() as release:
            results = _commit_validation_results(
                release, landing, validate_deliveries(batch.index, groups), days
            )
        accepted_keys = results.filter("status = 'VALID' AND newly_routed").select(
            DELIVERY_KEY
        )
        accepted_groups.append(
            lookup_join(
                groups.drop(*LINE_ERRORS),
                accepted_keys,
                DELIVERY_KEY,
                "grid_id",
                "left_semi",
            )
        )
    return ValidatedAggregates(reduce(DataFrame.unionByName, accepted_groups))


def validate_ranges(lake: Lake, landing: LandingZone, cells: DataFrame) -> DataFrame:
    """Reject new deliveries that contain future dates or unmapped cells.

    Run this stricter check first. Failures are logged as INVALID, so `validate_landing` skips them and processes only
    the remaining deliveries. Returns the counts for every delivery checked.
    """
    reason = concat_text(
        "Range check failed: ",
        F.col("data_lines"),
        " data line(s), ",
        F.col("future_lines"),
        " in the future, ",
        F.col("bad_cell_lines"),
        " without a cell, ",
        F.col("unmapped_lines"),
        " with an unmapped cell",
    )
    rejection_columns = alias_columns(
        status=F.lit("INVALID"), row_count="data_lines", reason=reason
    )
    batch_results = []
    for batch in _discover_deliveries(lake, landing):
        with lake.release() as release:
            checks = release.append(
                tables.RANGE_CHECKS,
                validate_delivery_ranges(batch.lines, batch.index, cells),
            )
            failures = checks.filter("NOT passed").select(
                *DELIVERY_KEY, *rejection_columns
            )
            _commit_validation_results(
                release, landing, failures.join(batch.index, DELIVERY_KEY)
            )
        batch_results.append(checks)
    return reduce(DataFrame.unionByName, batch_results)


def _discover_deliveries(
    lake: Lake, landing: LandingZone, days: DateFilter = None
) -> Iterator[DeliveryBatch]:
    """Return batches of new deliveries. A delivery modified after validation is logged as rejected and fails one run."""
    if (modified := landing.altered(lake.snapshot(), days)) is not None:
        rejection_columns = alias_columns(
            status=F.lit("INVALID"),
            row_count="line_count",
            reason=F.lit(MODIFIED_DELIVERY_REASON),
        )
        results = materialize(
            modified.select("*", *rejection_columns, F.lit(True).alias("newly_routed"))
        )
        with lake.release() as release:
            _route_and_log(release, landing, results, days)
        file_count, example_file = results.agg(F.count("*"), F.min("file_name")).first()
        raise DataQualityError(
            f"{MODIFIED_DELIVERY_REASON}: {file_count} file(s), such as {example_file}. Their lines are in the rejected zone"
        )
    return landing.arrivals(lake.snapshot(), days)


def _commit_validation_results(
    release: Release, landing: LandingZone, results: DataFrame, days: DateFilter = None
) -> DataFrame:
    results = materialize(
        with_newly_routed(results, release.read(tables.INGESTION_LOG))
    )
    _route_and_log(release, landing, results, days)
    return results


def _route_and_log(
    release: Release, landing: LandingZone, results: DataFrame, days: DateFilter
) -> None:
    audit_entries = results.withColumns(
        {"filename": F.col("file_name"), "processed_at": timestamp_literal(utc_now())}
    )
    run_concurrently(
        release.spark,
        lambda: landing.route(release, results.filter("newly_routed"), days),
        lambda: release.append(tables.INGESTION_LOG, audit_entries),
    )
