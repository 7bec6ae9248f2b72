"""Parse free text into typed values. Invalid input returns null instead of failing the job."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, as_column, is_true
from vouchlens.functions.text import empty_to_null, strip
from vouchlens.functions.times import EPOCH, interval, midnight

# Lowercase strings that parse as true.
TRUE_VALUES = ("true", "1", "yes")

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP = rf"\A({_DATE}(?:[T ]{_TIME_OF_DAY}|\z))(?:Z|{_OFFSET})?\z"
_STANDALONE_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_EMBEDDED_NUMBER = r"[+-]?(?:\d+(?:\.\d+)?|\.\d+)"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp as a UTC ``timestamp_ntz``.

    The format is ``YYYY-MM-DD``, optionally followed by ``T`` or a space, ``HH:MM:SS``, up to six
    fractional digits, and ``Z`` or an offset such as ``+07:00``. Values without a time zone are
    treated as UTC. Leading and trailing spaces are ignored.
    """
    trimmed = F.trim(text)
    local_ts = F.regexp_extract(trimmed, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    offset = F.substring(trimmed, -6, 6)
    utc_ts = F.convert_timezone(offset, F.lit("UTC"), local_ts)
    return F.when(offset.rlike(_OFFSET), utc_ts).otherwise(local_ts)


def parse_loose_timestamp(text: ColumnOrName) -> Column:
    """Like :func:`parse_timestamp`, but accept any format Spark can cast that starts with a date.

    This allows unpadded fields, times without seconds, nanoseconds, and offsets such as ``+0700``.
    """
    value = as_column(text)
    has_timezone = value.rlike(r":[\d.]++ *+[A-Z+-]")
    since_epoch = F.unix_micros(value.try_cast("timestamp_ltz")) * interval(
        timedelta.resolution
    )
    utc_ts = midnight(EPOCH) + since_epoch
    parsed = F.when(has_timezone, utc_ts).otherwise(value.try_cast("timestamp_ntz"))
    return F.when(value.rlike(r"\A *(?!0000)\d{4}-\d\d?-\d"), parsed)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return F.regexp_extract(text, rf"\A{_DATE}\z", 0).try_cast("date")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse up to 18 digits as a ``bigint``, allowing the ``.0`` that spreadsheet tools append."""
    return empty_to_null(F.regexp_extract(text, r"\A(-?\d{1,18})(?:\.0)?\z", 1)).cast(
        "bigint"
    )


def parse_flag(value: ColumnOrName) -> Column:
    """Return whether the value is in :data:`TRUE_VALUES`, ignoring case. Null returns false."""
    return is_true(F.lower(as_column(value).cast("string")).isin(*TRUE_VALUES))


def extract_number(text: ColumnOrName) -> Column:
    """Extract the first number from text such as ``bonus 21 days``; null if missing or not finite.

    Exponents apply only when the number is the entire string: ``1e3`` is 1000, ``1e3 days`` is 1.
    """
    number_text = F.regexp_extract(
        strip(text), f"{_STANDALONE_NUMBER}|{_EMBEDDED_NUMBER}", 0
    )
    number = empty_to_null(number_text).cast("double")
    return F.when(F.abs(number) < float("inf"), number)
