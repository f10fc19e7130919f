"""Event-time expressions.

Everything here is independent of the session time zone: instants are built
from epoch numbers and day boundaries from integer arithmetic.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001, "s": 1, "sec": 1, "second": 1,
          "seconds": 1, "m": 60, "min": 60, "minute": 60, "minutes": 60, "h": 3600, "hour": 3600,
          "hours": 3600, "d": 86400, "day": 86400, "days": 86400}


def seconds(duration: str | int | float) -> float:
    """Parses '5 minutes', '1h', '900s' or a number of seconds."""
    if isinstance(duration, (int, float)):
        return duration
    m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]*)\s*", duration)
    if not m:
        raise ValueError(f"bad duration {duration!r}")
    unit = m.group(2).lower() or "s"
    if unit not in _UNITS:
        raise ValueError(f"bad duration unit in {duration!r}")
    return float(m.group(1)) * _UNITS[unit]


def whole_seconds(duration: str | int | float) -> int:
    value = seconds(duration)
    if value != int(value):
        raise ValueError(f"{duration!r} is not a whole number of seconds")
    return int(value)


def millis(duration: str | int | float) -> int:
    return int(round(seconds(duration) * 1000))


def event_time(col: str | Column, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds to a timestamp (P7)."""
    c = F.col(col) if isinstance(col, str) else col
    if unit in ("s", "seconds"):
        return F.timestamp_seconds(c)
    if unit in ("ms", "millis", "milliseconds"):
        return F.timestamp_millis(c)
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def safe_event_time(col: str | Column) -> Column:
    """Epoch seconds to a timestamp, null where the instant is out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.try_multiply(c, F.lit(1_000_000)))


def epoch_seconds(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def local_day(epoch_s: str | Column, offset_seconds: int = 8 * 3600) -> Column:
    """Calendar date of an epoch-seconds instant at a fixed UTC offset (UTC+8 by default)."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.date_from_unix_date(F.floor((c + F.lit(offset_seconds)) / F.lit(86400)).cast("int"))


def format_utc(epoch_s: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss.S") -> Column:
    """Formats an epoch-seconds instant as UTC wall time, whatever the session zone."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    ntz = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.date_format(F.timestamp_add("SECOND", c, ntz), pattern)
