"""Date and time arithmetic on ``timestamp_ntz`` values.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps around DST transitions. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
UNKNOWN_MONTH = "unknown"


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.substring_index(date_of(timestamp).cast("string"), "-", 2)


def month_or_unknown(timestamp: ColumnOrName) -> Column:
    """Like :func:`month_of`, but return ``unknown`` for a null timestamp."""
    return F.coalesce(month_of(timestamp), F.lit(UNKNOWN_MONTH))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an integer month index, where consecutive calendar months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Return the number of whole periods between two timestamps, rounded down."""
    micros = (seconds_between(start, end) * 1_000_000).cast("bigint")
    period_micros = F.lit(period // timedelta(microseconds=1))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return periods_between(midnight(EPOCH), timestamp, period)


def same_month(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check whether two timestamps fall in the same year and month."""
    return month_start(first) == month_start(second)


def same_month_after(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check whether ``second`` is at or after ``first`` and in the same month."""
    return (as_column(second) >= as_column(first)) & same_month(first, second)


def not_expired(expiry_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Check whether the expiry date is null or ``as_of`` is no later than 00:00 on that date."""
    expiry = as_column(expiry_date)
    return expiry.isNull() | (expiry.cast("timestamp_ntz") >= as_column(as_of))
