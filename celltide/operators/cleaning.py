"""Split raw data into valid rows and rejected rows to quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.basics import any_of, first_match, alias_columns
from celltide.functions.measures import (
    any_negative,
    missing_as_zero,
    nan_as_null,
    service_totals,
)
from celltide.functions.times import day_name
from celltide.schemas import MEASURES, RAW_COLUMNS, RAW_MEASURES


def rejection_rules() -> dict[str, Column]:
    """Map each reject reason to its condition, in priority order. Missing measures and countries are allowed."""
    return {
        "MISSING_CELL": F.isnull("cellid"),
        "MISSING_TIME": F.isnull("datetime"),
        "NEGATIVE_ACTIVITY": any_negative(RAW_MEASURES),
    }


def is_rejected() -> Column:
    """Return whether a raw row matches any rejection rule. The result is never null."""
    return any_of(rejection_rules().values())


def primary_reject_reason(default: str | None = None) -> Column:
    """Aggregate a group of raw rows to its highest-priority reject reason."""
    return first_match(
        [
            (F.bool_or(condition), reason)
            for reason, condition in rejection_rules().items()
        ],
        default,
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Return valid rows with canonical column names and missing measures filled with 0. Other columns pass through."""
    return (
        raw.filter(~is_rejected())
        .withColumns({name: missing_as_zero(name) for name in RAW_MEASURES})
        .withColumnsRenamed(
            dict(
                zip(
                    RAW_COLUMNS,
                    ["ts", "grid_id", "country_code", *MEASURES],
                    strict=True,
                )
            )
        )
    )


def curate_rows(raw: DataFrame) -> DataFrame:
    """Return cleaned rows with totals and calendar columns added, preserving the per-country grain."""
    return clean_rows(raw).select(
        "ts",
        "grid_id",
        "country_code",
        *MEASURES,
        *alias_columns(
            **service_totals(),
            activity_date=F.to_date("ts"),
            hour_of_day=F.hour("ts"),
            day_of_week=F.dayofweek("ts"),
            day_name=day_name("ts"),
        ),
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rejected rows with their `reject_reason`. Values are unchanged except that NaN becomes null."""
    reject_reason = first_match(
        [(condition, reason) for reason, condition in rejection_rules().items()]
    )
    return raw.filter(is_rejected()).withColumns(
        {
            **{name: nan_as_null(name) for name in RAW_MEASURES},
            "reject_reason": reject_reason,
        }
    )


def find_invalid_files(raw: DataFrame) -> DataFrame:
    """Return files that strict validation rejects entirely, with their primary `fault` and `faulty_rows` count."""
    return (
        raw.filter(is_rejected())
        .groupBy("source_file")
        .agg(*alias_columns(fault=primary_reject_reason(), faulty_rows=F.count("*")))
    )
