"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_start_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch at the start of a timestamp's UTC day."""
    return utc_day_number(ts).cast("bigint") * F.lit(MICROS_PER_DAY)
