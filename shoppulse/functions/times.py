"""Time derivations. Jobs run in a UTC session (see session.use_utc)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(ts)


def _zoned(ms: Column, tz: str) -> Column:
    instant = F.timestamp_millis(ms)
    return instant if tz == "UTC" else F.from_utc_timestamp(instant, tz)


def day_of(ms: Column, tz: str = "UTC") -> Column:
    """yyyy-MM-dd of an epoch-millisecond instant in zone tz."""
    return F.date_format(_zoned(ms, tz), DAY_FORMAT)


def hour_of(ms: Column, tz: str = "UTC") -> Column:
    """Zero-padded hour HH of an epoch-millisecond instant in zone tz."""
    return F.date_format(_zoned(ms, tz), "HH")


def time_of(ms: Column, tz: str = "UTC") -> Column:
    """HH:mm:ss of an epoch-millisecond instant in zone tz."""
    return F.date_format(_zoned(ms, tz), "HH:mm:ss")


def utc_day(ts: Column) -> Column:
    """yyyy-MM-dd of a timestamp in UTC."""
    return F.to_date(ts).cast("string")


def valid_day(text: Column) -> Column:
    """True when text is exactly yyyy-MM-dd and a real calendar date."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.coalesce(shaped & F.try_to_date(text, DAY_FORMAT).isNotNull(), F.lit(False))


def previous_day(text: Column) -> Column:
    """The calendar day before a yyyy-MM-dd date, as yyyy-MM-dd."""
    return F.date_sub(F.to_date(text, DAY_FORMAT), 1).cast("string")
