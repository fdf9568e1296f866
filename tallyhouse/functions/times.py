"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these columns via the session
time zone, which shifts timestamps that fall in a daylight-saving gap. The expressions here are
independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    hour,
    lit,
    make_dt_interval,
    rpad,
    split,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = date(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a plain date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(ts).cast("date")


def start_of_day(ts: Column | str) -> Column:
    """Truncate a timestamp or date to midnight, as ``timestamp_ntz``."""
    return date_of(ts).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(ts) + make_dt_interval(hours=hour(ts))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp or date."""
    return trunc(date_of(ts), "week")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing a timestamp or date."""
    return trunc(date_of(ts), "month")


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to exact microseconds since the Unix epoch."""
    midnight_micros = unix_date(date_of(ts)).cast("bigint") * to_micros(DAY)
    # Casting an interval truncates to seconds, so scale it first to preserve microseconds.
    return midnight_micros + ((_to_column(ts) - start_of_day(ts)) * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * _to_column(micros)


def to_instant(ts: Column | str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and return a ``timestamp``, as watermarks require."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))


def time_text(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    parts = split(_to_column(ts).cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat(parts[0], lit("."), fraction)
