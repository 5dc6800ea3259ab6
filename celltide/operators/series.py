"""Lookups, trend summaries and gap detection for per-cell hourly time series."""

from datetime import date, datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import first_match, alias_columns
from celltide.functions.times import hour_start, hours_between, timestamp_literal
from celltide.operators.hourly import between, filter_by_date
from celltide.plans.joins import salted_join
from celltide.plans.scratch import materialize
from celltide.schemas import FACT_MEASURES

RECENT_ROWS = 24


def cell_time_window() -> WindowSpec:
    """Return a per-cell window ordered by timestamp. Its frames count rows, not hours; gaps are not filled."""
    return W.partitionBy("grid_id").orderBy("ts")


def repartition_by_cell(facts: DataFrame) -> DataFrame:
    """Repartition by cell so that later windows whose partition keys include `grid_id` share a single shuffle."""
    return facts.repartition("grid_id")


def get_recent_rows(facts: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    """Return each cell's latest `count` rows, ranked by `age` (1 = newest). Tasks drop older rows before the shuffle."""
    recency_window = W.partitionBy("grid_id").orderBy(F.desc("ts"))
    return facts.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= count
    )


def find_hour_gaps(facts: DataFrame) -> DataFrame:
    """Find missing hours between a cell's consecutive rows, which row-based window features would silently ignore."""
    return (
        facts.select(
            "grid_id",
            *alias_columns(
                last_seen="ts", next_seen=F.lead("ts").over(cell_time_window())
            ),
        )
        .withColumn(
            "missing_hours", hours_between("last_seen", "next_seen").cast("bigint") - 1
        )
        .filter("missing_hours > 0")
    )


def recent_trend(
    facts: DataFrame, count: int = RECENT_ROWS, stable_within: float = 0.2
) -> DataFrame:
    """Compute each cell's recent mean, peak and minimum, and label its latest value Stable, Spiking or Dropping."""
    latest = F.col("latest_activity")
    mean = F.col("average_activity")
    is_stable = F.abs(latest - mean) < stable_within * mean
    trend = first_match([(is_stable, "Stable"), (latest > mean, "Spiking")], "Dropping")
    return (
        get_recent_rows(facts, count)
        .groupBy("grid_id")
        .agg(
            *alias_columns(
                hours_analyzed=F.count("*").cast("int"),
                average_activity=F.avg("total_activity"),
                peak_activity=F.max("total_activity"),
                min_activity=F.min("total_activity"),
                latest_ts=F.max("ts"),
                latest_activity=F.max_by("total_activity", "ts"),
            )
        )
        .withColumn("trend", trend)
    )


def get_cell_activity(
    facts: DataFrame,
    grid_id: int,
    day: date | None = None,
    hour: int | None = None,
    as_of: datetime | None = None,
    span: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Return one cell's rows matching all given filters, oldest first, or its latest 24 rows if no filter is given.

    Time bounds are truncated to the hour. The cell and time predicates are pushed down to the scan, making this the
    fast path for a single lookup. Use `resolve_activity_lookups` for a batch of requests.
    """
    if as_of is not None and span is not None:
        raise ValueError("Give either as_of or span, not both")
    start, end = span or (None, as_of)
    cell_df = between(
        facts.filter(F.col("grid_id") == grid_id),
        *(
            None if bound is None else hour_start(timestamp_literal(bound))
            for bound in (start, end)
        ),
    )
    if day is not None:
        cell_df = filter_by_date(cell_df, day)
    if hour is not None:
        cell_df = cell_df.filter(F.hour("ts") == hour)
    if all(value is None for value in (day, hour, end)):
        cell_df = cell_df.orderBy(F.desc("ts")).limit(RECENT_ROWS)
    return cell_df.select("grid_id", "ts", *FACT_MEASURES).orderBy("ts")


def resolve_activity_lookups(
    requests_df: DataFrame, facts: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Return one row per lookup request and matching fact, using the same filters as `get_cell_activity`.

    A request returns no rows if its cell is not in `cells_df`, it sets only one range bound, or it combines `as_of`
    with a range. Each request is narrowed to its effective time range and joined only to the facts for those dates.
    """
    requested_cells_df = (
        requests_df.select("grid_id")
        .distinct()
        .join(cells_df.select("grid_id"), "grid_id")
    )
    recent_df = get_recent_rows(facts.join(requested_cells_df, "grid_id", "left_semi"))
    time_bounds_df = recent_df.groupBy("grid_id").agg(
        *alias_columns(recent_start=F.min("ts"), last_ts=F.max("ts"))
    )
    first_ts = facts.agg(F.min("ts")).scalar()
    has_range = F.isnotnull("from_ts")
    is_valid = (has_range == F.isnotnull("to_ts")) & ~(has_range & F.isnotnull("as_of"))
    is_unfiltered = (
        ~has_range
        & F.isnull("as_of")
        & F.isnull("filter_date")
        & F.isnull("filter_hour")
    )
    day_start = F.col("filter_date").cast("timestamp_ntz")
    start = F.greatest(
        first_ts,
        hour_start("from_ts"),
        day_start,
        F.when(is_unfiltered, F.col("recent_start")),
    )
    end = F.least(
        "last_ts", "to_ts", "as_of", F.timestamp_add("HOUR", F.lit(23), day_start)
    )
    request_dates_df = materialize(
        salted_join(
            requests_df.filter(is_valid), time_bounds_df, ["grid_id"], "request_id"
        )
        .select(
            "request_id", "grid_id", "filter_hour", *alias_columns(start=start, end=end)
        )
        .filter(F.col("start") <= F.col("end"))
        .withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    )
    is_in_range = F.col("ts").between(F.col("start"), F.col("end"))
    return (
        salted_join(
            request_dates_df,
            facts.withColumn("day", F.to_date("ts")),
            ["grid_id", "day"],
            "request_id",
        )
        .filter(
            is_in_range
            & (F.isnull("filter_hour") | (F.hour("ts") == F.col("filter_hour")))
        )
        .select("request_id", "grid_id", "ts", *FACT_MEASURES)
    )
