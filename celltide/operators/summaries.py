"""Aggregations and rankings of network activity."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, first_match, alias_columns
from celltide.functions.measures import internet_share, service_totals, settled
from celltide.functions.times import time_key
from celltide.operators.cleaning import clean_rows
from celltide.operators.hourly import between, filter_by_date, get_time_bounds
from celltide.plans.joins import lookup_join
from celltide.plans.ranking import argmax, get_top_n, get_top_n_per_group, global_window
from celltide.plans.scratch import materialize
from celltide.schemas import INPUT_SCHEMAS, TOTALS
from celltide.sources.inputs import create_small_df

_RANGE_COLUMNS = ["stretch_start", "stretch_end"]


def sum_totals(df: DataFrame, *by: str | Column) -> DataFrame:
    """Sum SMS, call and total activity per group."""
    return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in TOTALS])


def compute_validated_daily_usage(
    raw_df: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Return totals per date and cell, excluding the files in `rejected_files`, which should be materialized."""
    cleaned_df = clean_rows(raw_df).withColumns(service_totals())
    file_totals = sum_totals(
        cleaned_df, "source_file", F.to_date("ts").alias("activity_date"), "grid_id"
    )
    valid_df = lookup_join(
        file_totals,
        rejected_files.select("source_file"),
        ["source_file"],
        "grid_id",
        "left_anti",
    )
    return sum_totals(valid_df, "activity_date", "grid_id")


def daily_summary(facts: DataFrame) -> DataFrame:
    """Return the totals by service, the peak hour and the dominant service for each cell and date."""
    services = {
        "sms": "total_sms",
        "calls": "total_calls",
        "internet": "total_internet",
    }
    max_total = settled(F.greatest(*services.values()))
    # One numeric aggregate per hour allows a hash aggregation; an (hour, amount) struct would force sorting all facts.
    by_hour = F.array(
        *[
            F.max(F.when(F.col("hour_of_day") == hour, F.col("total_activity")))
            for hour in range(24)
        ]
    )
    return (
        facts.withColumn("hour_of_day", F.hour("ts"))
        .groupBy(F.to_date("ts").alias("activity_date"), "grid_id")
        .agg(
            *alias_columns(
                daily_total_activity=F.sum("total_activity"),
                total_sms=F.sum("total_sms"),
                total_calls=F.sum("total_calls"),
                total_internet=F.sum("internet_activity"),
                avg_hourly_activity=F.avg("total_activity"),
                peak_hour=(F.array_position(by_hour, F.max("total_activity")) - 1).cast(
                    "int"
                ),
                peak_hour_activity=F.max("total_activity"),
            )
        )
        .withColumn(
            "internet_share_pct",
            internet_share("total_internet", "daily_total_activity", "percent"),
        )
        .withColumn(
            "dominant_service",
            first_match(
                [
                    (settled(total) == max_total, name)
                    for name, total in services.items()
                ]
            ),
        )
    )


def daily_hotspots(
    facts: DataFrame, limit: int = 10, persistent_share: float = 0.5
) -> DataFrame:
    """Rank each date's busiest cells, with their sample z-score among all of that date's cells.

    A cell is a persistent hotspot if it ranks on at least `persistent_share` of all dates, with a minimum of two.
    """
    daily_totals = facts.groupBy(F.to_date("ts").alias("activity_date"), "grid_id").agg(
        settled(F.sum("total_activity")).alias("total_activity")
    )
    has_variance = F.min("total_activity") < F.max("total_activity")
    daily_stats = daily_totals.groupBy("activity_date").agg(
        *alias_columns(
            mean=F.avg("total_activity"),
            deviation=F.when(has_variance, F.stddev_samp("total_activity")),
        )
    )
    date_count = F.count_if(F.col("rank_no") == 1).over(global_window())
    days_ranked = F.count("*").over(W.partitionBy("grid_id"))
    return (
        get_top_n_per_group(
            daily_totals,
            ["activity_date"],
            [F.desc("total_activity"), "grid_id"],
            limit,
        )
        .join(daily_stats, "activity_date")
        .select(
            "activity_date",
            "rank_no",
            "grid_id",
            "total_activity",
            *alias_columns(
                activity_zscore=F.try_divide(
                    F.col("total_activity") - F.col("mean"), "deviation"
                ),
                days_ranked=days_ranked,
                is_persistent_hotspot=days_ranked
                >= F.greatest(date_count * persistent_share, F.lit(2)),
            ),
        )
    )


def aggregate_by_hour_of_day(facts: DataFrame) -> DataFrame:
    """Aggregate network-wide activity by hour of day and flag the peak hour."""
    rank_window = global_window().orderBy(
        settled("total_activity").desc(), "hour_of_day"
    )
    return (
        facts.groupBy(F.hour("ts").alias("hour_of_day"))
        .agg(
            *alias_columns(
                row_count=F.count("*"), total_activity=F.sum("total_activity")
            )
        )
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )


def get_top_internet_hours(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hours with the most internet activity across the network."""
    hourly_totals = facts.groupBy("ts").agg(
        *alias_columns(
            total_internet=F.sum("internet_activity"),
            avg_internet_share=F.avg("internet_share"),
        )
    )
    return get_top_n(
        hourly_totals, [settled("total_internet").desc(), "ts"], limit
    ).select(
        "rank_no",
        *alias_columns(
            time_key=time_key("ts"),
            activity_date=F.to_date("ts"),
            hour_of_day=F.hour("ts"),
        ),
        "total_internet",
        "avg_internet_share",
    )


def get_top_cells(
    facts: DataFrame,
    limit: int = 10,
    day: date | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the busiest cells for the whole period or one `day`, optionally restricted to the cells in `among`."""
    if day is not None:
        facts = filter_by_date(facts, day)
    totals = facts.groupBy("grid_id").agg(
        F.sum("total_activity").alias("total_activity")
    )
    if among is not None:
        totals = totals.join(among, "grid_id", "left_semi")
    ranked_df = get_top_n(totals, [settled("total_activity").desc(), "grid_id"], limit)
    return ranked_df.select("rank_no", "grid_id", "total_activity")


def get_top_cells_with_location(
    facts: DataFrame, grid_dim: DataFrame, limit: int = 10, day: date | None = None
) -> DataFrame:
    """Return the busiest mapped cells with their centroid and geometry."""
    ranked_df = get_top_cells(facts, limit, day, among=grid_dim.select("grid_id"))
    return ranked_df.join(grid_dim, "grid_id").select(
        *ranked_df.columns, "centroid_lon", "centroid_lat", "geometry_json"
    )


def compute_dashboard_kpis(facts: DataFrame) -> DataFrame:
    """Return one row of dashboard KPIs, computed in a single scan with grouping sets for hour of day and cell."""
    subtotals = (
        facts.withColumn("hour_of_day", F.hour("ts"))
        .groupingSets([["hour_of_day"], ["grid_id"]], "hour_of_day", "grid_id")
        .agg(F.count("*").alias("rows"), *[F.sum(name).alias(name) for name in TOTALS])
    )

    def subtotal_by(dimension: str, name: str = "total_activity") -> Column:
        return F.when(F.isnotnull(dimension), F.col(name))

    return subtotals.agg(
        *alias_columns(
            total_records=count_or_zero(F.sum(subtotal_by("hour_of_day", "rows"))),
            unique_grids=F.count("grid_id"),
            **{name: F.sum(subtotal_by("hour_of_day", name)) for name in TOTALS},
            average_hourly_activity=F.avg(subtotal_by("hour_of_day")),
            busiest_hour=argmax("hour_of_day", settled("total_activity")),
            busiest_hour_activity=F.max(subtotal_by("hour_of_day")),
            busiest_grid=argmax("grid_id", settled("total_activity")),
            busiest_grid_activity=F.max(subtotal_by("grid_id")),
        )
    )


def summarize_time_windows(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return total activity, active cells, peak hour of day and top cell for each time range in `windows`.

    Bounds are inclusive and default to the data's time range. `as_of` is an upper bound that cannot be combined with
    `from_ts` or `to_ts`. Windows that violate this, or that contain no facts, are omitted.

    Hours covered by the same set of windows form a segment (`stretch_start` to `stretch_end`). The facts are
    pre-aggregated per segment and cell before being joined to the windows, so overlapping windows don't multiply the
    scan or the shuffle.
    """
    hourly_totals = materialize(
        facts.groupBy("ts").agg(F.sum("total_activity").alias("total_activity"))
    )
    window_hours = materialize(_join_hours_to_windows(hourly_totals, windows))
    segment_lookup = F.broadcast(window_hours.select("ts", *_RANGE_COLUMNS).distinct())
    cell_stats = (
        between(facts, *get_time_bounds(window_hours))
        .join(segment_lookup, "ts")
        .groupBy(*_RANGE_COLUMNS, "grid_id")
        .agg(F.sum("total_activity").alias("total_activity"))
        .join(
            window_hours.select(*_RANGE_COLUMNS, "window_id").distinct(), _RANGE_COLUMNS
        )
        .groupBy("window_id", "grid_id")
        .agg(settled(F.sum("total_activity")).alias("total"))
        .groupBy("window_id")
        .agg(
            *alias_columns(
                active_grids=F.count("*"), top_grid=argmax("grid_id", "total")
            )
        )
    )
    window_cols = ["window_id", "effective_from", "effective_to"]
    return (
        window_hours.groupBy(*window_cols, F.hour("ts").alias("hour_of_day"))
        .agg(F.sum("total_activity").alias("total"))
        .groupBy(window_cols)
        .agg(
            *alias_columns(
                total_activity=F.sum("total"),
                peak_hour=argmax("hour_of_day", settled("total")),
            )
        )
        .join(cell_stats, "window_id")
        .select(*window_cols, "total_activity", "active_grids", "peak_hour", "top_grid")
    )


def network_summary(
    facts: DataFrame,
    from_ts: datetime | None = None,
    to_ts: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run `summarize_time_windows` for a single time range."""
    window = {"window_id": 1, "from_ts": from_ts, "to_ts": to_ts, "as_of": as_of}
    windows = create_small_df(
        facts.sparkSession, [window], INPUT_SCHEMAS["report_windows"]
    )
    return summarize_time_windows(facts, windows).drop("window_id")


def _join_hours_to_windows(hourly_totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per valid window and hour within it, using an equi-join on the dates that the window spans."""
    min_ts, max_ts = get_time_bounds(hourly_totals)
    window_days = (
        windows.filter(F.isnull("as_of") | (F.isnull("from_ts") & F.isnull("to_ts")))
        .select(
            "window_id",
            *alias_columns(
                effective_from=F.coalesce("from_ts", min_ts),
                effective_to=F.coalesce("to_ts", "as_of", max_ts),
            ),
        )
        .withColumns(
            {
                "start": F.greatest("effective_from", min_ts),
                "end": F.least("effective_to", max_ts),
            }
        )
        .filter(F.col("start") <= F.col("end"))
        .withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    )
    # The intersection of the windows that cover an hour uniquely identifies that set of windows.
    hour_window = W.partitionBy("ts")
    overlap = alias_columns(
        stretch_start=F.max("start").over(hour_window),
        stretch_end=F.min("end").over(hour_window),
    )
    return (
        window_days.join(hourly_totals.withColumn("day", F.to_date("ts")), "day")
        .filter(F.col("ts").between(F.col("start"), F.col("end")))
        .select(
            "window_id",
            "effective_from",
            "effective_to",
            "ts",
            "total_activity",
            *overlap,
        )
    )
