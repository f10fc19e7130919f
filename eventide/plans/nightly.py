"""The nightly batch: all reports and ingest jobs of a data folder, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.plans import ads, behavior, logins, marketing, orders, pages
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.sources.versions import publish, read_output

REPORTS = {
    "hot_items": behavior.hot_items,
    "page_views": behavior.page_views,
    "running_unique_visitors": behavior.running_unique_visitors,
    "channel_counts": marketing.channel_counts,
    "hot_pages": pages.hot_pages,
    "late_page_hits": pages.late_page_hits,
    "ad_clicks_by_province": ads.ad_clicks_by_province,
    "blacklist_warnings": ads.blacklist_warnings,
    "login_fail_pairs": logins.login_fail_pairs,
}
#: Jobs whose rows go to one table per status.
ROUTED = {
    "order_pay_timeout": (orders.order_pay_timeout, ["paid", "timeout"]),
    "order_status": (orders.order_status, ["paid", "paid_late", "pay_without_create", "timeout"]),
    "tx_reconcile": (orders.tx_reconcile, ["matched", "unmatched_pay", "unmatched_receipt"]),
}


def ingested(spark: SparkSession, folder: str) -> dict[str, ingest.Ingested]:
    """Typed rows and quarantined lines of all six feeds; a line or message delivered twice counts once."""
    raw = read_table(spark, folder, "raw_lines", ["feed", "file", "line_no", "line"])
    return {
        "ingest_behavior_feed": ingest.ingest_behavior_feed(read_table(spark, folder, "behavior_feed", ["partition", "offset", "value"])),
        "ingest_access_log": ingest.ingest_access_log(read_table(spark, folder, "access_log", ["seq", "line"])),
        "ingest_ad_clicks": ingest.ingest_ad_clicks(raw),
        "ingest_logins": ingest.ingest_logins(raw),
        "ingest_orders": ingest.ingest_orders(raw),
        "ingest_receipts": ingest.ingest_receipts(raw),
    }


def nightly_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Runs every job, publishes its main and side outputs below ``out``, and counts what was written.

    Returns (output, rows) with one row per output, also for empty ones: the
    job's name, ``job.status`` for those routed by status, ``job.valid`` and
    ``job.invalid`` for ingested feeds.  All outputs become visible at once (see
    :func:`eventide.sources.versions.publish`); a rerun replaces the run before.
    Without ``out`` they go to a new folder below the checkpoint folder.
    """
    outputs = {name: job(spark, folder) for name, job in REPORTS.items()}
    outputs |= {name: job(spark, folder) for name, (job, _) in ROUTED.items()}
    for name, feed in ingested(spark, folder).items():
        outputs |= {f"{name}.valid": feed.valid, f"{name}.invalid": feed.invalid}
    written = publish(spark, out or scratch_path(spark, "nightly"), outputs, {name: "status" for name in ROUTED})

    tables = {name: (name, df) for name, df in outputs.items() if name not in ROUTED}
    tables |= {f"{name}.{status}": (f"{name}/status={status}", outputs[name].drop("status"))
               for name, (_, statuses) in ROUTED.items() for status in statuses}
    counts = [read_output(spark, f"{written}/{path}", df.schema).agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, (path, df) in tables.items()]
    return reduce(DataFrame.unionByName, counts)
