"""Time expressions: epoch conversion, New York sessions and market phases.

All instants are Spark ``timestamp`` values (UTC micros).  Local wall time is
computed with ``from_utc_timestamp`` and read back as epoch micros, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NY = "America/New_York"
DAY_MICROS = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ns_to_ts(ns) -> Column:
    """Epoch nanoseconds to a UTC timestamp, truncated to microseconds.

    Integer arithmetic only: a double cannot hold epoch nanoseconds exactly.
    """
    n = col(ns).cast("decimal(20,0)")
    return F.timestamp_micros(F.floor(n / F.lit(1000)).cast("long"))


def local_micros(ts, tz: str = NY) -> Column:
    """Wall-clock time of ``ts`` in ``tz`` as epoch-style micros."""
    return F.unix_micros(F.from_utc_timestamp(col(ts), tz))


def local_ts(ts, tz: str = NY) -> Column:
    """Wall-clock time of ``ts`` in ``tz`` as ``timestamp_ntz``."""
    m = local_micros(ts, tz)
    return F.make_timestamp_ntz(
        F.year(F.date_from_unix_date(F.floor(m / DAY_MICROS).cast("int"))),
        F.month(F.date_from_unix_date(F.floor(m / DAY_MICROS).cast("int"))),
        F.dayofmonth(F.date_from_unix_date(F.floor(m / DAY_MICROS).cast("int"))),
        F.floor((m % DAY_MICROS) / 3_600_000_000).cast("int"),
        F.floor((m % 3_600_000_000) / 60_000_000).cast("int"),
        ((m % 60_000_000) / F.lit(1_000_000.0)).cast("decimal(16,6)"),
    )


def local_date(ts, tz: str = NY) -> Column:
    """Calendar date of ``ts`` in ``tz`` (the trading session for New York)."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / DAY_MICROS).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts`` regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / DAY_MICROS).cast("int"))


def local_seconds_of_day(ts, tz: str = NY) -> Column:
    return F.floor((local_micros(ts, tz) % DAY_MICROS) / 1_000_000)


def market_phase(ts, tz: str = NY) -> Column:
    """'regular' 09:30-16:00, 'extended' 04:00-20:00, else 'closed'; both ends inclusive."""
    s = local_seconds_of_day(ts, tz)
    return (F.when(s.between(9 * 3600 + 30 * 60, 16 * 3600), F.lit("regular"))
            .when(s.between(4 * 3600, 20 * 3600), F.lit("extended"))
            .otherwise(F.lit("closed")))


def wall_time_to_utc(local, tz: str = NY) -> Column:
    """A New York wall time (``timestamp_ntz`` or text) to a UTC instant."""
    return F.to_utc_timestamp(col(local).cast("timestamp_ntz").cast("string"), tz)


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / us).cast("long") * us)
