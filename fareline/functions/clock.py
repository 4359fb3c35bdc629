"""Column expressions for dates and timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` via the session
time zone, which shifts values in the daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_MONTH_PATTERN = r"\A\d{4}-\d\d\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def parse_month(text: Column) -> Column:
    """Parse a strict ``yyyy-MM`` string to the first day of the month, or null if invalid."""
    return F.when(text.rlike(_MONTH_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def day_of_minute_text(text: Column) -> Column:
    """Extract the date from a strict ``yyyy-MM-ddTHH:mm`` string, or null if invalid."""
    return F.when(text.rlike(_MINUTE_PATTERN), text.try_cast("date"))


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def second_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return F.regexp_replace(time.cast("string"), r"\.\d+|\D", "")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    micros = epoch_micros(time)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(3600 * MICROS_PER_SECOND)))


def micros_between(start: Column, end: Column) -> Column:
    """Return wall-clock microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function("div", end - start, _microsecond())


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return _epoch() + _microsecond() * micros


def utc_clock(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5
