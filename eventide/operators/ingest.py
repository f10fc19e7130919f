"""Ingest jobs: from a table of raw lines or messages to typed rows.

Every parser returns an :class:`Ingested` pair: the typed rows, and the
quarantined lines with their key and the reason they were refused.  Nothing
leaves the JVM; a strict mode fails the job on the first bad line through
``raise_error`` instead of a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parse import (LOG_ZONE_PATTERN, is_strict_integer, log_local_epoch,
                                      log_zone_seconds, piece, pieces)
from eventide.functions.time import safe_event_time


@dataclass
class Ingested:
    valid: DataFrame
    invalid: DataFrame


# Field layouts of the landed CSV feeds, in file order: (name, kind).
# kind is 'long', 'int', 'text' or 'epoch_s' (whole epoch seconds, typed as a timestamp).
BEHAVIOR_FIELDS = [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                   ("behavior", "text"), ("ts", "epoch_s")]
AD_CLICK_FIELDS = [("user_id", "long"), ("ad_id", "long"), ("province", "text"), ("city", "text"),
                   ("ts", "epoch_s")]
LOGIN_FIELDS = [("user_id", "long"), ("ip", "text"), ("login_state", "text"), ("ts", "epoch_s")]
ORDER_FIELDS = [("order_id", "long"), ("event_type", "text"), ("tx_id", "text"), ("ts", "epoch_s")]
RECEIPT_FIELDS = [("tx_id", "text"), ("channel", "text"), ("ts", "epoch_s")]

FEED_FIELDS = {"ad_click": AD_CLICK_FIELDS, "login": LOGIN_FIELDS, "order": ORDER_FIELDS,
               "receipt": RECEIPT_FIELDS}

_CAST = {"long": "bigint", "int": "int", "epoch_s": "bigint"}


def _strict(df: DataFrame, valid: Column, reason: Column, label: str) -> DataFrame:
    """Makes the validity flag itself fail the job on the first invalid line, so it cannot be pruned."""
    failing = F.raise_error(F.concat(F.lit(f"invalid {label} line: "), reason)).cast("boolean")
    return df.withColumn("_valid", F.coalesce(F.when(valid, F.lit(True)), failing))


def csv_checks(text: Column, fields: list[tuple[str, str]]) -> tuple[Column, Column, list[Column]]:
    """Validity, reason and typed values of a delimited line under a field layout."""
    parts = pieces(text, ",")
    values, checks = [], [(text.isNull(), "null line"),
                          (F.size(parts) < F.lit(len(fields)), f"fewer than {len(fields)} fields")]
    for i, (name, kind) in enumerate(fields):
        p = piece(parts, i)
        if kind == "text":
            values.append(p.alias(name))
            continue
        checks.append((~is_strict_integer(p, kind), f"bad {name}"))
        number = p.try_cast(_CAST[kind])
        values.append((safe_event_time(number) if kind == "epoch_s" else number).alias(name))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return reason.isNull(), reason, values


def parse_delimited(df: DataFrame, text_col: str, fields: list[tuple[str, str]], key_cols: list[str],
                    strict: bool = False, label: str = "csv") -> Ingested:
    """Parses one delimited text column into typed columns, keyed by ``key_cols``."""
    valid, reason, values = csv_checks(F.col(text_col), fields)
    checked = df.select(*key_cols, text_col, valid.alias("_valid"), reason.alias("reason"), *values)
    if strict:
        checked = _strict(checked, F.col("_valid"), F.col("reason"), label)
    good = checked.where("_valid").select(*key_cols, *[name for name, _ in fields])
    bad = checked.where(~F.col("_valid")).select(*key_cols, F.col(text_col).alias("line"), "reason")
    return Ingested(good, bad)


def ingest_behavior_feed(feed: DataFrame, strict: bool = False) -> Ingested:
    """Behaviour messages of the log topic to typed behaviour rows.

    A message delivered twice keeps its partition and offset, so those two
    columns identify it and repeats are dropped first.
    """
    msgs = feed.select("partition", "offset", F.col("value").cast("string").alias("value")) \
        .dropDuplicates(["partition", "offset"])
    return parse_delimited(msgs, "value", BEHAVIOR_FIELDS, ["partition", "offset"], strict, "behaviour")


def ingest_behavior(lines: DataFrame, key_cols: list[str] | None = None, text_col: str | None = None,
                    strict: bool = False) -> Ingested:
    """Plain behaviour CSV lines (for example from ``spark.read.text``) to typed rows; by default the last column is the text."""
    return parse_delimited(lines, text_col or lines.columns[-1], BEHAVIOR_FIELDS, key_cols or [], strict, "behaviour")


def landed_lines(raw_lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Landed lines of one feed, one row per (file, line_no) however often it was landed."""
    rows = raw_lines if feed is None else raw_lines.where(F.col("feed") == feed)
    return rows.dropDuplicates(["file", "line_no"])


def ingest_feed(raw_lines: DataFrame, feed: str, strict: bool = False) -> Ingested:
    """One landed CSV feed ('ad_click', 'login', 'order' or 'receipt') to typed rows."""
    lines = landed_lines(raw_lines.select("feed", "file", "line_no", "line"), feed)
    return parse_delimited(lines, "line", FEED_FIELDS[feed], ["file", "line_no"], strict, feed)


def ingest_ad_clicks(raw_lines: DataFrame, strict: bool = False) -> Ingested:
    return ingest_feed(raw_lines, "ad_click", strict)


def ingest_logins(raw_lines: DataFrame, strict: bool = False) -> Ingested:
    return ingest_feed(raw_lines, "login", strict)


def ingest_orders(raw_lines: DataFrame, strict: bool = False) -> Ingested:
    return ingest_feed(raw_lines, "order", strict)


def ingest_receipts(raw_lines: DataFrame, strict: bool = False) -> Ingested:
    return ingest_feed(raw_lines, "receipt", strict)


def feed_validity(raw_lines: DataFrame) -> DataFrame:
    """feed, file, line_no and whether the line passes its own feed's rule."""
    lines = landed_lines(raw_lines.select("feed", "file", "line_no", "line"))
    valid = F.lit(False)
    for feed, fields in reversed(list(FEED_FIELDS.items())):
        ok, _, _ = csv_checks(F.col("line"), fields)
        valid = F.when(F.col("feed") == feed, ok).otherwise(valid)
    return lines.select("feed", "file", "line_no", valid.alias("valid"))


def access_log_checks(line: Column) -> tuple[Column, Column, list[Column]]:
    """Validity, reason and typed request columns of one web-server log line."""
    parts = pieces(line, " ")
    local = log_local_epoch(piece(parts, 3))
    zone = piece(parts, 4)
    zone_ok = F.coalesce(zone.rlike(LOG_ZONE_PATTERN), F.lit(False))
    ts = safe_event_time(local - log_zone_seconds(zone))
    checks = [(F.size(parts) < 7, "fewer than 7 fields"),
              (local.isNull(), "bad time"),
              (~zone_ok, "bad zone")]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    values = [piece(parts, 0).alias("ip"), piece(parts, 1).alias("user_id"), ts.alias("ts"),
              piece(parts, 5).alias("method"), piece(parts, 6).alias("url")]
    return reason.isNull(), reason, values


def ingest_access_log(log: DataFrame, strict: bool = False) -> Ingested:
    """Web-server log lines ``IP USER - dd/MM/yyyy:HH:mm:ss ZONE METHOD URL`` to requests.

    The zone is honoured: 10:00:00 +0800 is 02:00:00 UTC.  Identical text on
    different lines gives separate rows, since ``seq`` identifies a line.
    """
    valid, reason, values = access_log_checks(F.col("line"))
    checked = log.select("seq", "line", valid.alias("_valid"), reason.alias("reason"), *values)
    if strict:
        checked = _strict(checked, F.col("_valid"), F.col("reason"), "log")
    good = checked.where("_valid").select("seq", "ip", "user_id", "ts", "method", "url")
    bad = checked.where(~F.col("_valid")).select("seq", "line", "reason")
    return Ingested(good, bad)
