"""Single-scan cleaning for the load jobs, producing hourly aggregates, rejected rows and row counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import count_or_zero, alias_columns
from celltide.functions.measures import missing_as_zero, nan_as_null
from celltide.functions.times import timestamp_literal
from celltide.operators.cleaning import is_rejected, get_rejected_rows
from celltide.operators.hourly import sum_by_hour
from celltide.plans.scratch import materialize
from celltide.schemas import MEASURES, RAW_MEASURES

NULL_COUNT_COLUMNS = [f"{name}_nulls" for name in RAW_MEASURES]


@dataclass(frozen=True)
class ValidatedAggregates:
    """Materialized `groups` of raw rows: one per cell and hour for valid rows, and one per distinct rejected row."""

    groups: DataFrame

    def sums(self) -> DataFrame:
        """Return the sums of valid rows per cell and hour, with the row count in `record_count`."""
        return self.groups.filter(F.isnotnull("grid_id")).drop(
            "refused", *NULL_COUNT_COLUMNS
        )

    def refused(self) -> DataFrame:
        """Return each distinct rejected row with its `reject_reason` and its occurrence count in `copies`."""
        rejected_df = self.groups.filter(F.isnull("grid_id")).select(
            "refused.*", F.col("record_count").alias("copies")
        )
        return get_rejected_rows(rejected_df)

    def counts(self, *by: str) -> DataFrame:
        """Return the input and rejected row counts, and the null count of each measure."""

        def sum_counts(count_col: Column | str) -> Column:
            return count_or_zero(F.sum(count_col))

        rejected_count = F.when(F.isnull("grid_id"), F.col("record_count"))
        return self.groups.groupBy(*by).agg(
            *alias_columns(
                raw_rows=sum_counts("record_count"),
                quarantined_rows=sum_counts(rejected_count),
            ),
            *[sum_counts(name).alias(name) for name in NULL_COUNT_COLUMNS],
        )


def sift(
    raw_df: DataFrame, by: Sequence[str] = (), counter_cols: Sequence[str] = ()
) -> ValidatedAggregates:
    """Validate raw rows and sum their measures and any `counter_cols` in one scan, separately for each `by` group.

    Rejected rows are preserved through the aggregation as a struct grouping key, with a null cell ID and a
    placeholder timestamp.
    """
    rejected = is_rejected()
    placeholder_ts = timestamp_literal(datetime(1970, 1, 1))
    flagged_df = raw_df.select(
        *by,
        *counter_cols,
        F.when(
            rejected,
            F.struct(*[name for name in raw_df.columns if name not in counter_cols]),
        ).alias("refused"),
        F.when(~rejected, F.col("cellid")).alias("grid_id"),
        F.coalesce(F.when(~rejected, F.col("datetime")), placeholder_ts).alias("ts"),
        *[
            missing_as_zero(name).alias(measure)
            for name, measure in zip(RAW_MEASURES, MEASURES, strict=True)
        ],
        *[
            nan_as_null(name).isNull().cast("int").alias(f"{name}_nulls")
            for name in RAW_MEASURES
        ],
    )
    return ValidatedAggregates(
        materialize(
            sum_by_hour(
                flagged_df,
                by=[*by, "refused"],
                counters=[*NULL_COUNT_COLUMNS, *counter_cols],
            )
        )
    )
