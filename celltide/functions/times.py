"""Date and time expressions for timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestamp_diff` convert these through the session time zone, which shifts timestamps
in a daylight saving gap. The expressions here are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.basics import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Timezone-aware values are converted to UTC first."""
    if value is not None and value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(None if value is None else value.isoformat(" ")).cast("timestamp_ntz")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def time_key(ts: ColumnOrName) -> Column:
    """Format a timestamp as the warehouse's `yyyyMMddHH` time key."""
    numeric_key = (
        F.year(ts).cast("bigint") * 1_000_000
        + F.month(ts) * 10_000
        + F.dayofmonth(ts) * 100
        + F.hour(ts)
    )
    return F.lpad(numeric_key.cast("string"), 10, "0")


def from_time_key(key: ColumnOrName) -> Column:
    """Parse a `yyyyMMddHH` time key into a timestamp."""
    return F.to_timestamp_ntz(key, F.lit("yyyyMMddHH"))


def day_name(ts: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(F.to_date(ts), "EEEE")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, end) / 3600
