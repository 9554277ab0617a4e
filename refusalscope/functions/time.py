"""Calendar arithmetic on timestamps, independent of the session time zone.

Spark's ``year``, ``month`` and ``date_trunc`` read a timestamp in the session
time zone. The business rules here are stated in UTC (and, for local-hour
profiles, in Sao Paulo time), so every helper works from the instant's epoch
microseconds instead. All helpers are plain built-in expressions: they stay in
whole-stage code generation and the range filters push down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

BRAZIL_TIME_ZONE = "America/Sao_Paulo"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO text that carries its own zone."""
    return F.lit(text).cast("timestamp")


def year_start(year: int) -> Column:
    """The first instant of the UTC calendar ``year``."""
    return utc_instant(f"{year:04d}-01-01T00:00:00Z")


def in_utc_year(c: Column | str, year: int) -> Column:
    """``c`` lies in the UTC calendar year, as a range Parquet can push down.

    NULL times give NULL, which a filter drops.
    """
    c = _col(c)
    return (c >= year_start(year)) & (c < year_start(year + 1))


def wall_micros(c: Column | str, tz: str = "UTC") -> Column:
    """Epoch microseconds of the wall-clock reading of ``c`` in ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, whatever the session zone is.
    """
    c = _col(c)
    if tz == "UTC":
        return F.unix_micros(c)
    return F.unix_micros(F.from_utc_timestamp(c, tz))


def _floor_div(m: Column, d: int) -> Column:
    return ((m - F.pmod(m, F.lit(d))) / F.lit(d)).cast("long")


def day_number(c: Column | str, tz: str = "UTC") -> Column:
    """Days since 1970-01-01 of the calendar date of ``c`` in ``tz``."""
    return _floor_div(wall_micros(c, tz), MICROS_PER_DAY)


def utc_date(c: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of ``c`` in ``tz`` (UTC by default), as a DATE."""
    return F.date_from_unix_date(day_number(c, tz).cast("int"))


def utc_year(c: Column | str) -> Column:
    """UTC calendar year of ``c``."""
    return F.year(utc_date(c))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of ``c``, as a DATE."""
    return F.trunc(utc_date(c), "month")


def local_hour(c: Column | str, tz: str = "UTC") -> Column:
    """Hour of day 0-23 of ``c`` read in ``tz``."""
    return _floor_div(F.pmod(wall_micros(c, tz), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def iso_weekday(c: Column | str, tz: str = "UTC") -> Column:
    """Weekday of ``c`` in ``tz``: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(utc_date(c, tz)) + 1).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down, as a bigint."""
    return _floor_div(F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)), MICROS_PER_SECOND)


# Accepted text forms of a time: ISO-8601 date and time separated by 'T' or a
# space, an optional fraction of up to nine digits and an optional zone 'Z' or
# +HH:MM / -HH:MM. Anything else is not a time.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Typed timestamp of an ISO-8601 text; no zone means UTC; other forms give NULL.

    The text is normalised to carry an explicit zone before the cast, so the
    session time zone never enters. Impossible dates (month 13) give NULL.
    """
    t = _col(text)
    zoned = F.when(t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))
