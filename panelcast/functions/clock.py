"""Parse, shift and format timezone-naive wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided on purpose: they convert through the
session time zone and shift timestamps that fall in a daylight saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    regexp_extract,
    rint,
    substring,
    timestamp_add,
    translate,
    trim,
    trunc,
    unix_date,
    when,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r":[0-5][0-9]"
_TIME = rf"[T ]{_HOUR_MINUTE}(?:{_SECOND}(?:\.[0-9]{{1,6}})?)?"
_ANY_TIMESTAMP = rf"\A({_DATE}(?:\z|{_TIME}))(?:Z|[+-]{_HOUR_MINUTE})?\z"
_ISO_TIMESTAMP = rf"\A({_DATE}T{_HOUR_MINUTE}{_SECOND})\.000Z\z"

_SPREADSHEET_EPOCH = datetime(1899, 12, 30)
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def time_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a ``datetime`` in the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse a date with an optional time and UTC offset, discarding the offset. Return null for other input."""
    return regexp_extract(trim(text), _ANY_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse the exact format produced by ``format_iso_timestamp``. Return null for other input."""
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def from_spreadsheet_days(days: Column) -> Column:
    """Convert days since 1899-12-30 to a timestamp, rounded to the second. Return null outside years 1 to 9999."""
    min_seconds = (datetime.min - _SPREADSHEET_EPOCH).total_seconds()
    max_seconds = (
        datetime.max.replace(microsecond=0) - _SPREADSHEET_EPOCH
    ).total_seconds()
    seconds = rint(days * _SECONDS_PER_DAY)
    elapsed = seconds.cast("bigint").cast("interval second")
    return when(
        seconds.between(min_seconds, max_seconds),
        time_literal(_SPREADSHEET_EPOCH) + elapsed,
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.000Z``. The suffix is a literal; no time zone conversion is applied."""
    return concat(
        translate(substring(timestamp.cast("string"), 1, 19), " ", "T"), lit(".000Z")
    )


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add wall-clock hours to a timestamp, treating every day as 24 hours."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock hours from ``start`` to ``end``."""
    return ((end - start).cast("bigint") / _SECONDS_PER_HOUR).cast("bigint")


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def datetime_to_epoch_day(moment: datetime) -> int:
    """Compute ``epoch_day`` for a Python ``datetime``."""
    return (moment - datetime(1970, 1, 1)).days


def month_start(timestamp: Column, month_offset: Column | int = 0) -> Column:
    """Truncate a timestamp to the start of its month, then add ``month_offset`` months."""
    return add_months(trunc(timestamp.cast("date"), "month"), month_offset).cast(
        "timestamp_ntz"
    )


def months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day and time."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_index(timestamp: Column) -> Column:
    """Encode a timestamp's month as ``year * 100 + month``."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def datetime_month_start(moment: datetime, month_offset: int) -> datetime:
    """Compute ``month_start`` for a Python ``datetime``."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)
