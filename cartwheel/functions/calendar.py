"""Calendar expressions: shard day strings, Monday weeks, months, local days.

Everything is computed from dates or from integer microseconds, so no result
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# The property's local time is UTC-8; its day strings and local hours use it.
LOCAL_OFFSET_MICROS = -8 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column, strict: bool = True) -> Column:
    """Parse a ``YYYYMMDD`` day string into a date.

    With ``strict`` a malformed non-NULL string fails the job; otherwise it
    becomes NULL.
    """
    text = _col(c)
    parsed = F.when(
        text.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    )
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed event_date: "), text)),
    ).otherwise(parsed)


def format_day(c: str | Column) -> Column:
    """A date as a ``YYYYMMDD`` shard suffix."""
    return F.date_format(_col(c), "yyyyMMdd")


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def week_end(c: str | Column) -> Column:
    """Six days after the Monday on or before a date."""
    return F.date_add(week_start(c), 6)


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(_col(c)).cast("long")


def calendar_year(c: str | Column) -> Column:
    """Calendar year of a date (not the ISO week-numbering year)."""
    return F.year(_col(c)).cast("long")


def iso_year(c: str | Column) -> Column:
    """ISO week-numbering year: the calendar year of the Thursday of the date's week."""
    return F.year(F.date_add(week_start(c), 3)).cast("long")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def day_of_micros(c: str | Column, offset_micros: int = 0) -> Column:
    """Calendar date of epoch microseconds shifted by ``offset_micros``."""
    return F.date_from_unix_date(_floor_div(_col(c) + F.lit(offset_micros), MICROS_PER_DAY).cast("int"))


def local_day_of_micros(c: str | Column) -> Column:
    """The property's local (UTC-8) calendar date of epoch microseconds."""
    return day_of_micros(c, LOCAL_OFFSET_MICROS)


def local_hour_of_micros(c: str | Column) -> Column:
    """The property's local (UTC-8) hour of day, 0 to 23."""
    shifted = _col(c) + F.lit(LOCAL_OFFSET_MICROS)
    return _floor_div(F.pmod(shifted, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(c)) + F.lit(1)).cast("int")


def day_spine(start_day: str, end_day: str) -> Column:
    """Array of the ``YYYYMMDD`` days from start to end inclusive; empty when reversed."""
    a = F.to_date(F.lit(start_day), "yyyyMMdd")
    b = F.to_date(F.lit(end_day), "yyyyMMdd")
    days = F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))
    return F.transform(days, lambda d: F.date_format(d, "yyyyMMdd"))
