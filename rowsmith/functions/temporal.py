"""UTC calendar helpers that do not depend on the session time zone.

Spark's ``year``, ``to_date`` and ``date_format`` read the session zone, so the same
job would give different partitions on two clusters. These helpers work from the
instant itself (microseconds since the epoch) and always answer in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding the instant (floor)."""
    micros = F.unix_micros(_col(c))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(utc_day_number(c))


def utc_year(c: str | Column) -> Column:
    """UTC calendar year of a timestamp as int; NULL stays NULL."""
    return F.year(utc_date(c)).cast("int")


def utc_month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_day_end(c: str | Column) -> Column:
    """The instant at which the UTC day of a timestamp ends (next midnight)."""
    return F.timestamp_micros((utc_day_number(c).cast("long") + 1) * F.lit(_MICROS_PER_DAY))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((diff - F.pmod(diff, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("long")


def render_utc(c: str | Column) -> Column:
    """A timestamp as UTC wall-clock text, ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    micros = F.unix_micros(_col(c))
    second = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # Only the date goes through Spark's calendar: a time of day could fall into an hour
    # that the session's zone skips or repeats.
    return F.concat(
        utc_date(c).cast("string"),
        F.format_string(" %02d:%02d:%02d.%06d", F.floor(second / 3_600_000_000), F.floor(second / 60_000_000) % 60,
                        F.floor(second / 1_000_000) % 60, second % 1_000_000),
    )
