"""Field parsers for the feed. Spark's casts accept more than the feed allows, so each is guarded by a regex."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column
from celltide.schemas import ACTIVITY_FILE_PATTERN, RAW_MEASURES

# NUMBER_FORMAT checks only the characters, which rules out NaN, Infinity, hex and spaces. The cast validates the rest.
INTEGER_FORMAT = r"-?[0-9]{1,18}"
NUMBER_FORMAT = r"[-+.eE0-9]+"
DATETIME_FORMAT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_activity_file(file_name: ColumnOrName) -> Column:
    """Check whether a file name matches the activity file pattern (case-sensitive)."""
    return as_column(file_name).like(ACTIVITY_FILE_PATTERN.replace("*", "%"))


def parse_integer(field: ColumnOrName) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign; null if invalid."""
    return _parse(field, INTEGER_FORMAT, "bigint")


def parse_number(field: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, fraction and exponent; null if invalid."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the string twice.
    return F.nanvl(_parse(field, NUMBER_FORMAT, "double") % math.inf, F.lit(None))


def parse_datetime(field: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp; null if invalid, including the nonexistent year 0."""
    return _parse(field, f"(?!0000){DATETIME_FORMAT}", "timestamp_ntz")


def _parse(field: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(field)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


# Parsers by field type, narrowest first, and the expected type of each required column.
PARSERS = {
    "integer": parse_integer,
    "double": parse_number,
    "timestamp": parse_datetime,
}
EXPECTED_TYPES = {
    "datetime": "timestamp",
    "CellID": "integer",
    "countrycode": "integer",
    **dict.fromkeys(RAW_MEASURES, "double"),
}
