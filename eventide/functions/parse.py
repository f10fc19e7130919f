"""Strict field parsing for delimited lines and web-server log lines.

Rules shared by every landed feed: a line is split at every delimiter and
trailing empty pieces are dropped; numeric pieces must be an optional sign and
ASCII digits only, within range; text pieces are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_ZONE_PATTERN = r"\A[+-][0-9]{4}\z"

_CAST = {"long": "bigint", "int": "int", "epoch_s": "bigint"}


def pieces(text: str | Column, delimiter: str = ",") -> Column:
    """Splits at every delimiter, dropping trailing empty pieces."""
    c = F.col(text) if isinstance(text, str) else text
    escaped = "\\" + delimiter if delimiter in ".$|()[]{}^?*+\\" else delimiter
    return F.split(F.regexp_replace(c, escaped + r"+\z", ""), escaped)


def piece(parts: Column, index: int) -> Column:
    """Zero-based piece, null when the line is too short."""
    return F.get(parts, index)


def strict_integer(text: Column, kind: str = "long") -> Column:
    """The integer value of a piece, or null unless it is sign-and-digits within range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(_CAST[kind]))


def is_strict_integer(text: Column, kind: str = "long") -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast(_CAST[kind]).isNotNull(), F.lit(False))


def log_zone_seconds(zone: Column) -> Column:
    """'+0800' to 28800 seconds, '-0530' to -19800; null for anything else."""
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 4, 2).try_cast("int")
    return sign * (hours * 3600 + minutes * 60)


def log_local_epoch(local_time: Column) -> Column:
    """dd/MM/yyyy:HH:mm:ss read as if it were UTC, in epoch seconds; null unless a real date-time."""
    parsed = F.try_to_timestamp(F.concat(local_time, F.lit(" +0000")), F.lit("dd/MM/yyyy:HH:mm:ss Z"))
    return F.when(local_time.rlike(LOG_TIME_PATTERN), F.unix_seconds(parsed))
