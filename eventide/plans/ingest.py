"""Ingest jobs: landed CSV feeds, the behaviour topic and the access log to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import ingest
from eventide.sources.sinks import write_ingested
from eventide.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines", ["feed", "file", "line_no", "line"])


def ingest_behavior_feed(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Behaviour messages of the log topic to typed rows (valid messages only)."""
    feed = read_table(spark, folder, "behavior_feed", ["partition", "offset", "value"])
    return ingest.ingest_behavior_feed(feed, strict).valid


def ingest_ad_clicks(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Landed ad-click lines to typed clicks."""
    return ingest.ingest_ad_clicks(_raw(spark, folder), strict).valid


def ingest_logins(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Landed login lines to typed login attempts."""
    return ingest.ingest_logins(_raw(spark, folder), strict).valid


def ingest_orders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Landed order lines to typed order events."""
    return ingest.ingest_orders(_raw(spark, folder), strict).valid


def ingest_receipts(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Landed receipt lines to typed receipts."""
    return ingest.ingest_receipts(_raw(spark, folder), strict).valid


def ingest_access_log(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Web-server log lines to typed requests."""
    return ingest.ingest_access_log(read_table(spark, folder, "access_log", ["seq", "line"]), strict).valid


def landed_line_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its feed and whether it passes that feed's rule."""
    return ingest.feed_validity(_raw(spark, folder))


def ingest_landed_feeds(spark: SparkSession, folder: str, out: str, strict: bool = False) -> None:
    """Writes each landed feed to ``out/<feed>`` and its refused lines to ``out/<feed>_quarantine``."""
    raw = _raw(spark, folder)
    for feed in ingest.FEED_FIELDS:
        write_ingested(ingest.ingest_feed(raw, feed, strict), f"{out}/{feed}", f"{out}/{feed}_quarantine")


def _csv_sql(feed: str, fields: list[tuple[str, str]]) -> str:
    cols, conds = [], [f"len(a) >= {len(fields)}"]
    for i, (name, kind) in enumerate(fields, start=1):
        p = f"a[{i}]"
        if kind == "text":
            cols.append(f"{p} AS {name}")
            continue
        typ = "INTEGER" if kind == "int" else "BIGINT"
        conds.append(f"regexp_full_match({p}, '[+-]?[0-9]+') AND TRY_CAST({p} AS {typ}) IS NOT NULL")
        value = f"CAST({p} AS {typ})"
        cols.append(f"make_timestamp({value} * 1000000) AS {name}" if kind == "epoch_s" else f"{value} AS {name}")
    return (f"WITH l AS (SELECT DISTINCT file, line_no, line FROM raw_lines WHERE feed = '{feed}'), "
            f"p AS (SELECT file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM l) "
            f"SELECT file, line_no, {', '.join(cols)} FROM p WHERE line IS NOT NULL AND {' AND '.join(conds)}")


__all__ = []

# Reference statements in DuckDB SQL over the tables registered under their own names.
INGEST_AD_CLICKS_SQL = _csv_sql("ad_click", ingest.AD_CLICK_FIELDS)
INGEST_LOGINS_SQL = _csv_sql("login", ingest.LOGIN_FIELDS)
INGEST_ORDERS_SQL = _csv_sql("order", ingest.ORDER_FIELDS)
INGEST_RECEIPTS_SQL = _csv_sql("receipt", ingest.RECEIPT_FIELDS)
INGEST_BEHAVIOR_FEED_SQL = (
    _csv_sql("x", ingest.BEHAVIOR_FIELDS)
    .replace("SELECT DISTINCT file, line_no, line FROM raw_lines WHERE feed = 'x'",
             "SELECT DISTINCT partition AS file, \"offset\" AS line_no, value AS line FROM behavior_feed")
    .replace("SELECT file, line_no, CAST", "SELECT file AS partition, line_no AS \"offset\", CAST")
)

