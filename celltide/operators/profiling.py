"""Data profiling for the raw feed, run before cleaning masks data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from celltide.functions.basics import count_or_zero, alias_columns
from celltide.functions.measures import missing_as_zero, nan_as_null, percent, settled
from celltide.functions.times import seconds_between
from celltide.operators.cleaning import is_rejected, clean_rows, primary_reject_reason
from celltide.operators.hourly import sum_by_hour
from celltide.plans.ranking import argmax, global_window
from celltide.plans.scratch import materialize
from celltide.schemas import RAW_COLUMNS, RAW_MEASURES

HOURS_PER_DAY = 24


def profile_files(raw_df: DataFrame) -> DataFrame:
    """Return counts, time coverage and a strict validation result for each source file."""
    time_count = F.count_distinct("datetime")
    return raw_df.groupBy("source_file").agg(
        *alias_columns(
            row_count=F.count("*"),
            cell_count=F.count_distinct("cellid"),
            time_count=time_count,
            first_ts=F.min("datetime"),
            last_ts=F.max("datetime"),
            has_24_times=time_count == HOURS_PER_DAY,
            verdict=primary_reject_reason("OK"),
        )
    )


def profile_column_quality(df: DataFrame) -> DataFrame:
    """Count the nulls, NaNs and negative values in every column in a single pass."""

    def build_column_stats(name: str, data_type) -> Column:
        null_count = F.count_if(F.isnull(name))
        zero = F.lit(0).cast("bigint")
        return F.struct(
            *alias_columns(
                column_name=F.lit(name),
                row_count=F.count("*"),
                null_count=null_count,
                nan_count=(
                    F.count_if(F.isnan(name))
                    if isinstance(data_type, FractionalType)
                    else zero
                ),
                negative_count=(
                    F.count_if(F.col(name) < 0)
                    if isinstance(data_type, NumericType)
                    else zero
                ),
                null_pct=percent(null_count, F.count("*")),
            )
        )

    column_stats = F.array(
        *[build_column_stats(field.name, field.dataType) for field in df.schema]
    )
    return df.agg(column_stats.alias("per_column")).select(F.inline("per_column"))


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Find duplicate records within and across files. NaN is treated as null, and 0.0 equals -0.0.

    Counting distinct files per record takes two shuffles, so only records with a duplicate hash are grouped by value.
    Those hashes are materialized and matched with a shuffle hash join, which avoids a sort, so a partition skewed by
    one heavily duplicated record is streamed and can be split.
    """
    normalized_df = raw_df.withColumns(
        {name: nan_as_null(name) for name in RAW_MEASURES}
    )
    row_hash = F.xxhash64(*RAW_COLUMNS)
    duplicate_hashes_df = materialize(
        normalized_df.groupBy(row_hash.alias("digest"))
        .count()
        .filter("count > 1")
        .select("digest")
    )
    return (
        normalized_df.join(
            duplicate_hashes_df.hint("shuffle_hash"),
            row_hash == duplicate_hashes_df["digest"],
            "left_semi",
        )
        .groupBy(RAW_COLUMNS)
        .agg(
            *alias_columns(
                extra_copies=F.count("*") - 1,
                file_count=F.count_distinct("source_file"),
            )
        )
        .filter("extra_copies > 0")
    )


def profile_feed(raw_df: DataFrame) -> DataFrame:
    """Summarize the feed in one row. Only records with all five measures count toward the busiest hour and cell."""
    dimensions = ["cellid", "countrycode", "datetime", "hour_of_day"]
    complete_total = nan_as_null(sum(map(F.col, RAW_MEASURES)))
    subtotals_df = (
        raw_df.withColumns({"hour_of_day": F.hour("datetime"), "total": complete_total})
        .groupingSets([[name] for name in dimensions], *dimensions)
        .agg(
            *alias_columns(
                is_hour=F.grouping("hour_of_day") == 0,
                rows=F.count("*"),
                complete=F.count("total"),
                total=settled(F.sum("total")),
            )
        )
    )

    def get_max_activity(dimension: str) -> Column:
        return F.max(F.when(F.isnotnull(dimension), F.col("total")))

    def get_grand_total(count_col: str) -> Column:
        return count_or_zero(F.sum(F.when(F.col("is_hour"), F.col(count_col))))

    return subtotals_df.agg(
        *alias_columns(
            row_count=get_grand_total("rows"),
            cell_count=F.count("cellid"),
            country_count=F.count("countrycode"),
            time_count=F.count("datetime"),
            min_cell=F.min("cellid"),
            max_cell=F.max("cellid"),
            first_ts=F.min("datetime"),
            last_ts=F.max("datetime"),
            complete_rows=get_grand_total("complete"),
            busiest_hour=argmax("hour_of_day", "total"),
            busiest_hour_activity=get_max_activity("hour_of_day"),
            busiest_cell=argmax("cellid", "total"),
            busiest_cell_activity=get_max_activity("cellid"),
        )
    )


def profile_country_codes(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct cells per country code, including rejected rows, and sum the activity of valid rows."""
    activity = F.when(
        ~is_rejected(), sum(map(missing_as_zero, RAW_MEASURES))
    ).otherwise(0.0)
    return (
        raw_df.filter(F.isnotnull("countrycode"))
        .groupBy("countrycode")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                cell_count=F.count_distinct("cellid"),
                total_activity=F.sum(activity),
            )
        )
    )


def compute_rows_per_key_histogram(raw_df: DataFrame) -> DataFrame:
    """Compute the distribution of raw row counts per (cell, timestamp) key."""
    return (
        raw_df.dropna(subset=["cellid", "datetime"])
        .groupBy("cellid", "datetime")
        .agg(F.count("*").alias("rows_per_key"))
        .groupBy("rows_per_key")
        .agg(F.count("*").alias("key_count"))
        .withColumn(
            "key_pct", percent("key_count", F.sum("key_count").over(global_window()))
        )
    )


def profile_cadence(raw_df: DataFrame) -> DataFrame:
    """Compute the distribution of intervals between the feed's consecutive distinct timestamps.

    Intervals are computed within each day, then from each day's last timestamp to the next day's first, which avoids
    a global sort of all timestamps.
    """
    timestamps_df = (
        raw_df.groupBy(F.window("datetime", "1 second"))
        .count()
        .select(F.col("window.start").alias("time"))
    )
    intraday_df = timestamps_df.select(
        *alias_columns(
            start="time",
            end=F.lead("time").over(W.partitionBy(F.to_date("time")).orderBy("time")),
        )
    )
    cross_day_df = (
        timestamps_df.groupBy(F.to_date("time"))
        .agg(*alias_columns(first=F.min("time"), last=F.max("time")))
        .select(
            *alias_columns(
                start="last", end=F.lead("first").over(global_window().orderBy("first"))
            )
        )
    )
    frequency_window = global_window().orderBy(F.desc("step_count"), "step_seconds")
    return (
        intraday_df.unionByName(cross_day_df)
        .filter(F.isnotnull("end"))
        .groupBy(seconds_between("start", "end").alias("step_seconds"))
        .agg(*alias_columns(step_count=F.count("*"), first_from=F.min("start")))
        .withColumns(
            {
                "is_hourly": F.col("step_seconds") == 3600,
                "is_mode": F.row_number().over(frequency_window) == 1,
            }
        )
    )


def check_grain_coverage(raw_df: DataFrame) -> DataFrame:
    """Report each date's coverage of 24 rows per cell, and whether aggregating over countries reduces its row count."""
    subtotals_df = (
        sum_by_hour(clean_rows(raw_df))
        .groupBy(F.to_date("ts").alias("activity_date"), "grid_id")
        .agg(
            *alias_columns(
                rows=F.sum("record_count"),
                hours=F.count("*"),
                hour_bits=F.bit_or(F.expr("1 << hour(ts)")),
            )
        )
        .groupingSets([["activity_date"], ["grid_id"]], "activity_date", "grid_id")
        .agg(
            *alias_columns(
                input_rows=F.sum("rows"),
                grain_rows=F.sum("hours"),
                cell_count=F.count("*"),
                hour_count=F.bit_count(F.bit_or("hour_bits")).cast("bigint"),
            )
        )
    )
    count_cols = ["input_rows", "grain_rows", "cell_count", "hour_count"]
    # Per-cell subtotals have a null date, so they form one group whose size is the distinct cell count over all dates.
    total_cells = F.sum(F.when(F.isnull("activity_date"), F.col("folded"))).over(
        global_window()
    )
    return (
        subtotals_df.groupBy("activity_date")
        .agg(
            *[F.max(name).alias(name) for name in count_cols],
            F.count("*").alias("folded")
        )
        .select(
            "activity_date",
            *count_cols,
            (HOURS_PER_DAY * total_cells).alias("max_rows")
        )
        .filter(F.isnotnull("activity_date"))
        .withColumns(
            {
                "coverage_pct": percent("grain_rows", "max_rows"),
                "reduced": F.col("grain_rows") < F.col("input_rows"),
            }
        )
    )


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition to check for skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_no")).agg(
        F.count("*").alias("row_count")
    )
