"""Column expressions for building human-readable messages."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column


def number_text(value: ColumnOrName, places: int = 4) -> Column:
    """Format a number to fixed decimal places, rounding half away from zero with a floating-point tolerance.

    The string is built from a scaled integer, which is several times faster than `format_string` or a decimal cast.
    """
    number, scale = as_column(value), 10**places
    scaled = (F.abs(number) * scale + 0.501).try_cast("bigint")
    int_part = F.call_function("div", scaled, F.lit(scale))
    frac_part = F.lpad((scaled % scale).cast("string"), places, "0")
    sign = F.when((number < 0) & (scaled > 0), "-").otherwise("")
    return F.coalesce(
        concat_text(sign, int_part, ".", frac_part), number.cast("string")
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns; null if any column is null."""
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ]
    )


def all_matches(rules: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return an array of the messages of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, message) for condition, message in rules])
    )
