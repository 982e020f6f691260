"""UTC calendar arithmetic that does not depend on the session time zone.

Spark renders a timestamp in `spark.sql.session.timeZone` when it is cast to a
date or truncated. Feed and delivery times are instants, and every rule here is
stated in UTC, so these helpers work from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """An instant truncated to a whole number of seconds since the epoch (UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(
        F.floor(F.unix_micros(_c(ts)) / F.lit(step)).cast("long") * F.lit(step)
    )


def day_start(date: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(
        F.unix_date(_c(date)).cast("long") * F.lit(MICROS_PER_DAY)
    )


def utc_today() -> Column:
    """Today's UTC date."""
    return utc_date(F.current_timestamp())
