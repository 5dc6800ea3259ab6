"""Hourly aggregation to the grain used by all downstream operators: one row per cell and hour."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import alias_columns
from celltide.functions.measures import internet_share, service_totals, settled
from celltide.functions.times import hour_start, timestamp_literal, time_key
from celltide.operators.cleaning import clean_rows
from celltide.schemas import CELL_HOUR_KEY, MEASURES, TOTALS


def sum_by_hour(
    df: DataFrame, by: Sequence[str] = (), counters: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures and any `counters` per cell and hour, and add a `record_count`. Supports streaming input.

    Partial aggregation runs before the shuffle, so a high-traffic cell does not cause shuffle skew.
    """
    sum_cols = [*MEASURES, *counters]
    return (
        df.groupBy(*by, "grid_id", F.window("ts", "1 hour"))
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.count("*").alias("record_count"),
        )
        .select(
            *by, "grid_id", F.col("window.start").alias("ts"), *sum_cols, "record_count"
        )
    )


def with_derived_columns(hourly_df: DataFrame) -> DataFrame:
    """Add the totals, the internet share and the calendar columns to hourly sums of the five measures."""
    calendar_cols = {"activity_date": F.to_date("ts"), "hour_of_day": F.hour("ts")}
    return hourly_df.withColumns({**calendar_cols, **service_totals()}).withColumn(
        "internet_share", internet_share()
    )


def aggregate_hourly_activity(raw_df: DataFrame) -> DataFrame:
    """Clean raw records and aggregate them to one row per cell and hour."""
    return with_derived_columns(sum_by_hour(clean_rows(raw_df)))


def with_rounded_totals(hourly_df: DataFrame) -> DataFrame:
    """Round the sums to the feed's precision and recompute the internet share. Use before threshold comparisons."""
    rounded_df = hourly_df.withColumns(
        {name: settled(name) for name in [*MEASURES, *TOTALS]}
    )
    return rounded_df.withColumn("internet_share", internet_share())


def merge_hourly_increments(
    existing_df: DataFrame, increments_df: DataFrame, counters: Sequence[str] = ()
) -> DataFrame:
    """Add incremental measures and any `counters` to the existing hourly sums, then recompute totals and shares."""
    sum_cols = [*MEASURES, *counters]
    union_df = existing_df.select(*CELL_HOUR_KEY, *sum_cols).unionByName(
        increments_df.select(*CELL_HOUR_KEY, *sum_cols)
    )
    return with_derived_columns(
        union_df.groupBy(CELL_HOUR_KEY).agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
    )


def time_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per distinct hour in the facts, with its time key and calendar attributes."""
    return (
        facts.select("ts")
        .distinct()
        .select(
            time_key("ts").alias("time_key"),
            "ts",
            *alias_columns(
                activity_date=F.to_date("ts"),
                hour_of_day=F.hour("ts"),
                day_of_month=F.dayofmonth("ts"),
                month_no=F.month("ts"),
                year_no=F.year("ts"),
            ),
        )
    )


def collect_distinct_dates(df: DataFrame, time: str = "ts") -> list[date]:
    """Collect the sorted distinct dates to the driver. The result is bounded by the date range, not the row count."""
    return sorted(
        row[0] for row in df.select(F.to_date(time)).distinct().dropna().collect()
    )


def compute_date_digests(
    df: DataFrame, time: str = "ts", values: Sequence[str] = ()
) -> DataFrame:
    """Hash each date's cell IDs, timestamps and `values` into a `digest`, to detect changes without a full shuffle."""
    digest = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("grid_id", time, *values)))
    return df.groupBy(F.to_date(time).alias("activity_date")).agg(
        digest.alias("digest")
    )


def filter_by_dates(
    df: DataFrame, dates: Sequence[date], time: str = "ts"
) -> DataFrame:
    """Filter to the given dates, with partition pruning on date-partitioned tables."""
    date_col = (
        F.col("activity_date") if "activity_date" in df.columns else F.to_date(time)
    )
    return df.filter(date_col.isin(list(dates)))


def get_time_bounds(df: DataFrame) -> tuple[Column, Column]:
    """Return the minimum and maximum timestamps as literals. Both are null for empty input."""
    min_ts, max_ts = df.agg(F.min("ts"), F.max("ts")).first()
    return timestamp_literal(min_ts), timestamp_literal(max_ts)


def get_latest_timestamp(df: DataFrame, time: str = "ts") -> Column:
    """Return the latest timestamp as a scalar subquery that Spark pushes down to scans."""
    return df.agg(F.max(time)).scalar()


def between(
    df: DataFrame,
    start: Column | None = None,
    end: Column | None = None,
    time: str = "ts",
) -> DataFrame:
    """Filter to an inclusive time range, with partition pruning on date-partitioned tables."""
    has_date_col = "activity_date" in df.columns
    if start is not None:
        df = df.filter(F.col(time) >= start)
        df = (
            df.filter(F.col("activity_date") >= F.to_date(start))
            if has_date_col
            else df
        )
    if end is not None:
        df = df.filter(F.col(time) <= end)
        df = df.filter(F.col("activity_date") <= F.to_date(end)) if has_date_col else df
    return df


def filter_by_date(facts: DataFrame, day: date) -> DataFrame:
    """Filter the facts to a single date."""
    start, end = (
        timestamp_literal(datetime.combine(day, bound.time()))
        for bound in (datetime.min, datetime.max)
    )
    return between(facts, start, end)


def filter_by_hour(facts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter the facts to the hour containing `as_of`, defaulting to the latest hour."""
    hour = (
        get_latest_timestamp(facts)
        if as_of is None
        else hour_start(timestamp_literal(as_of))
    )
    return between(facts, hour, hour)
