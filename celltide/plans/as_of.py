"""As-of (point-in-time) joins between requests and cell history."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from celltide.functions.times import hour_start, timestamp_literal
from celltide.plans.joins import LeftJoinType, salted_join

AS_OF_KEY = ["grid_id", "until"]


def last_rows(timeline: DataFrame) -> DataFrame:
    """Return the latest history row for each as-of key. This is the default resolver for `as_of_join`."""
    return timeline.filter("is_question").select(*AS_OF_KEY, "last_row.*")


def count_as_of_keys(requests: DataFrame) -> DataFrame:
    """Return the `count` of requests for each distinct as-of key (cell and cutoff hour `until`)."""
    return _with_cutoff_hour(requests).groupBy(AS_OF_KEY).count()


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    alias: str,
    how: LeftJoinType = "inner",
    resolver: Callable[[DataFrame], DataFrame] = last_rows,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each request to a struct named `alias`, computed from its cell's `history` rows with `ts <= as_of`.

    A null `as_of` means no upper bound. `history` has one row per `grid_id` and whole hour `ts`. The requests are
    deduplicated to their as-of keys (cell and cutoff hour `until`), which are unioned with the history and ordered by
    time. The work per cell is therefore linear in its hours, regardless of how many requests reference it.

    `resolver` reduces that timeline to one row per as-of key. Besides the history's columns, the timeline has
    `is_question` (true for as-of key rows), `row_no` (the running count of history rows) and `last_row` (the latest of
    them). Pass the materialized result of `count_as_of_keys` as `key_counts` to scan the requests only once.
    """
    key_counts = count_as_of_keys(requests) if key_counts is None else key_counts
    as_of_keys = key_counts.select(AS_OF_KEY).dropna()
    running_window = W.partitionBy("grid_id").orderBy("until")
    is_history = F.isnotnull("ts")
    history_row = F.when(is_history, F.struct(*history.drop("grid_id").columns))
    timeline = (
        history.withColumn("until", F.col("ts"))
        .unionByName(as_of_keys, allowMissingColumns=True)
        .withColumns(
            {
                "is_question": ~is_history,
                "row_no": F.count("ts").over(running_window),
                "last_row": F.last(history_row, ignorenulls=True).over(running_window),
            }
        )
        .filter("row_no > 0")
    )
    resolved_df = resolver(timeline)
    lookup_df = resolved_df.select(
        *AS_OF_KEY, F.struct(*resolved_df.drop(*AS_OF_KEY).columns).alias(alias)
    )
    return salted_join(
        _with_cutoff_hour(requests),
        lookup_df,
        AS_OF_KEY,
        "request_id",
        how,
        counted=key_counts,
    ).drop("until")


def _with_cutoff_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "until", F.coalesce(hour_start("as_of"), timestamp_literal(datetime.max))
    )
