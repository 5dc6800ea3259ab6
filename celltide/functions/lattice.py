"""Grid coordinates of a cell. Cell IDs start at 1 in row-major order, and rows don't wrap around."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column

GRID_WIDTH = 100


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def lattice_row(grid_id: ColumnOrName, width: int = GRID_WIDTH) -> Column:
    """Return the cell's zero-based row index."""
    return floor_div(as_column(grid_id) - 1, width)


def lattice_column(grid_id: ColumnOrName, width: int = GRID_WIDTH) -> Column:
    """Return the cell's zero-based column index."""
    return F.pmod(as_column(grid_id) - 1, F.lit(width))
