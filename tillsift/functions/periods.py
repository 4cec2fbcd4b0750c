"""Calendar expressions that do not depend on the session's or the machine's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    make_timestamp_ltz,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

REPORT_YEAR = 2025
BUSINESS_ZONE = "America/Sao_Paulo"

# Durations in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def year_start(year: int, zone: str = "UTC") -> Column:
    """The first instant of a calendar year in a zone."""
    return make_timestamp_ltz(*map(lit, (year, 1, 1, 0, 0, 0, zone)))


def in_year(instant: str, year: int, zone: str = "UTC") -> Column:
    """Whether an instant lies in a year, as a range because ``year()`` does not reach the scan."""
    time = col(instant)
    return (time >= year_start(year, zone)) & (time < year_start(year + 1, zone))


def period_index(instant: Column | str, length: int) -> Column:
    """The number of whole periods of ``length`` microseconds from the epoch to an instant."""
    return floor(unix_seconds(instant) / (length // SECOND))


def utc_date(instant: Column | str) -> Column:
    """The calendar date of an instant in UTC."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def local_date(instant: Column | str, zone: str) -> Column:
    """The calendar date of an instant in a zone."""
    return utc_date(from_utc_timestamp(instant, zone))


def local_hour(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """The hour of the day, 0 to 23, of an instant in a zone."""
    return pmod(period_index(from_utc_timestamp(instant, zone), HOUR), 24)


def month_index(instant: Column | str) -> Column:
    """The UTC month of an instant as a running number, which is cheap to group and to subtract."""
    date = utc_date(instant)
    return F.year(date) * 12 + month(date) - 1


def month_label(number: Column) -> Column:
    """A :func:`month_no` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one instant to another; negative if ``end`` is the earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: Column | str, duration: Column | int) -> Column:
    """The instant ``duration`` microseconds later, whatever the clocks did in between."""
    return timestamp_micros(unix_micros(instant) + duration)
