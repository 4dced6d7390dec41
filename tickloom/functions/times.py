"""Timestamp arithmetic in epoch microseconds, so all windows and days are aligned to UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches a date, T or a space, a time with optional fractional seconds, then Z or a UTC offset.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for watermarks and streaming windows."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to ``ts``. Unlike interval addition, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def window_index(ts: ColumnOrName, window_size: timedelta) -> Column:
    """Return the index of the tumbling window containing ``ts``. Window 0 starts at the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(window_size))


def window_index_to_timestamp(index: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start timestamp of the window at ``index``."""
    return F.timestamp_micros(as_column(index) * to_micros(window_size))


def floor_time(ts: ColumnOrName, window_size: timedelta) -> Column:
    """Round ``ts`` down to the start of its tumbling window."""
    return window_index_to_timestamp(window_index(ts, window_size), window_size)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(window_index(ts, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a feed timestamp, returning null for unsupported formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_timestamp_seconds(ts: ColumnOrName) -> Column:
    """Format ``ts`` to match the rate feed: ``2024-01-31 08:00:05+00:00``."""
    return F.concat(_format_utc_datetime(ts), F.lit("+00:00"))


def format_timestamp_millis(ts: ColumnOrName) -> Column:
    """Format ``ts`` to match the asset feed: ``2024-01-31T08:00:05.000+00:00``."""
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(
        F.replace(_format_utc_datetime(ts), F.lit(" "), F.lit("T")),
        F.lit("."),
        millis,
        F.lit("+00:00"),
    )


def _format_utc_datetime(ts: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
