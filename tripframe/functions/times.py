"""Dates and wall-clock times.

Flight times are local to the airport and have no time zone. `date_format`, `date_trunc` and
`timestampdiff` convert such values through the session time zone, shifting any that fall in a DST
gap. The functions here are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    lit,
    make_dt_interval,
    month,
    substring,
    when,
    year,
)

from tripframe.functions.columns import ColumnOrName, as_column

_YEAR = r"(?!0000)\d{4}"
_TRIP_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_FLIGHT_TIME = rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{1,6}}"
_FETCH_TIME = rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d"
_EPOCH = datetime(1970, 1, 1)


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_trip_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-M-d date with optional zero padding; return null if invalid."""
    return _parse(text, _TRIP_DATE, "date")


def parse_flight_time(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss.f timestamp (1-6 fractional digits); return null if invalid."""
    return _parse(text, _FLIGHT_TIME, "timestamp_ntz")


def parse_fetch_time(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp; return null if invalid."""
    return _parse(text, _FETCH_TIME, "timestamp_ntz")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the year, month and day as the unpadded numbers used in request paths."""
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format the month as yyyy-MM."""
    return substring(date_of(timestamp).cast("string"), 1, 7)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time of day as HH:mm:ss."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring(as_column(timestamp).cast("string"), 1, 19)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a timestamp_ntz literal; plain `lit` would apply the Python process's time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Create an interval of `count` minutes for timestamp arithmetic and comparisons."""
    return make_dt_interval(mins=lit(count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock time from `start` to `end` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock time from `start` to `end` in whole minutes."""
    return (seconds_between(start, end) / 60).cast("long")


def time_slot(timestamp: ColumnOrName, slot_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return floor(
        seconds_between(timestamp_ntz_lit(_EPOCH), timestamp) / (60 * slot_minutes)
    )


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    seconds = (as_column(timestamp) - timestamp_ntz_lit(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds back to a timestamp; the inverse of `to_micros`."""
    return timestamp_ntz_lit(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * as_column(
        micros
    )
