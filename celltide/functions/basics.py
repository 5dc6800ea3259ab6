"""Shared helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN that returns the first matching rule's value; null conditions count as false."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so it is safe to negate or report."""
    return F.coalesce(condition, F.lit(False))


def count_or_zero(count: ColumnOrName) -> Column:
    """Replace a null count from an outer join or an empty sum with 0."""
    return F.coalesce(count, F.lit(0))


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]
