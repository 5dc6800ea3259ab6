"""Arithmetic on activity measures."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column, is_true

MEASURE_DECIMALS = 4
SCORE_DECIMALS = 6


def nan_as_null(measure: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(measure), as_column(measure))


def missing_as_zero(measure: ColumnOrName) -> Column:
    """Replace null and NaN with 0, treating them as no activity."""
    return F.coalesce(nan_as_null(measure), F.lit(0.0))


def any_negative(measures: Sequence[str]) -> Column:
    """Check whether any measure is negative. Null, NaN and -0.0 do not count as negative."""
    return is_true(F.least(*measures) < 0)


def settled(total: ColumnOrName) -> Column:
    """Round a sum to the feed's precision, so that summation order cannot affect comparisons."""
    return _fast_round(total, MEASURE_DECIMALS)


def round_score(score: ColumnOrName) -> Column:
    """Round a score for ranking, so that floating-point error cannot break a tie."""
    return _fast_round(score, SCORE_DECIMALS)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator as a percentage; null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percent change from the baseline; null if the baseline is null or 0."""
    return F.try_divide(as_column(value) - as_column(baseline), baseline) * 100


def service_totals() -> dict[str, Column]:
    """Return SMS, call and overall totals of the five canonical measures."""
    sms = F.col("sms_in") + F.col("sms_out")
    calls = F.col("call_in") + F.col("call_out")
    return {
        "total_sms": sms,
        "total_calls": calls,
        "total_activity": sms + calls + F.col("internet_activity"),
    }


def internet_share(
    internet: ColumnOrName = "internet_activity",
    total: ColumnOrName = "total_activity",
    style: Literal["fraction", "percent", "null_if_idle"] = "fraction",
) -> Column:
    """Return the internet share of total activity. A zero total gives 0, or null with the `null_if_idle` style."""
    match style:
        case "fraction":
            return ratio_or_zero(internet, total)
        case "percent":
            return ratio_or_zero(internet, total) * 100
        case "null_if_idle":
            return F.try_divide(internet, total)
    raise ValueError(f"Unknown share style {style!r}")


def _fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round arithmetically. Spark's `round` converts via a decimal string, which costs more than the aggregation."""
    return F.rint(as_column(value) * 10**decimals) / 10**decimals
