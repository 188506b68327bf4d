"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_utc_wall_clock(ts: Column) -> Column:
    """A timestamp whose session-zone rendering shows ``ts`` in UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_text(ts: Column, fmt: str = RECORD_TIME_FORMAT) -> Column:
    """Format an instant as UTC text (fractions truncated by the pattern)."""
    return F.date_format(_as_utc_wall_clock(ts), fmt)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(_as_utc_wall_clock(ts))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def parse_utc_text(text: Column, fmt: str = RECORD_TIME_FORMAT) -> Column:
    """Parse UTC wall-clock text to an instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(end, start)
