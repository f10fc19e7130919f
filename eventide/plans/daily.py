"""The managers' daily report over all areas of the shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_day
from eventide.operators.fraud import DAILY_LIMIT
from eventide.plans import logins, orders
from eventide.sources.tables import read_table

FIGURES = ["views", "visitors", "purchases", "buyers", "orders_created", "orders_paid", "orders_timed_out", "unmatched_pays",
           "unmatched_receipts", "ad_clicks", "ad_clicks_dropped", "login_alerts"]


def _day_of(timestamp: str):
    return local_day(F.unix_seconds(timestamp)).alias("day")


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "user_behavior", ["seq", "user_id", "behavior", "ts"])
    rows = rows.where(F.col("behavior").isin("pv", "buy")).distinct()
    users = rows.groupBy(local_day("ts").alias("day"), "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("seen"), F.count_if(F.col("behavior") == "buy").alias("bought"))
    return users.groupBy("day").agg(F.sum("seen").alias("views"), F.count_if(F.col("seen") > 0).alias("visitors"),
                                    F.sum("bought").alias("purchases"), F.count_if(F.col("bought") > 0).alias("buyers"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    created = orders.order_status(spark, folder).where("create_ts is not null")
    return created.groupBy(_day_of("create_ts")).agg(
        F.count("*").alias("orders_created"), F.count_if(F.col("status").isin("paid", "paid_late")).alias("orders_paid"),
        F.count_if(F.col("status") == "timeout").alias("orders_timed_out"))


def _mismatches(spark: SparkSession, folder: str) -> DataFrame:
    lone = orders.tx_reconcile(spark, folder).where("status <> 'matched'")
    return lone.withColumn("at", F.coalesce("pay_ts", "receipt_ts")).groupBy(_day_of("at")).agg(
        F.count_if(F.col("status") == "unmatched_pay").alias("unmatched_pays"),
        F.count_if(F.col("status") == "unmatched_receipt").alias("unmatched_receipts"))


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    """All clicks, and those beyond the daily cap; counting them needs no order among them."""
    clicks = read_table(spark, folder, "ad_clicks", ["seq", "user_id", "ad_id", "ts"]).distinct()
    groups = clicks.groupBy("user_id", "ad_id", local_day("ts").alias("day")).agg(F.count("*").alias("n"))
    return groups.groupBy("day").agg(F.sum("n").alias("ad_clicks"),
                                     F.sum(F.greatest(F.col("n") - DAILY_LIMIT, F.lit(0))).alias("ad_clicks_dropped"))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return logins.login_fail_pairs(spark, folder).groupBy(_day_of("last_fail_ts")).agg(F.count("*").alias("login_alerts"))


def daily_shop_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day (UTC+8) with anything to report; what did not happen is 0."""
    areas = [area(spark, folder) for area in (_traffic, _orders, _mismatches, _clicks, _alerts)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), areas)
    return rows.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES])


# Reference statement in DuckDB SQL over the tables registered under their own names.
DAILY_SHOP_REPORT_SQL = f"""
WITH b AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior),
c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_clicks),
n AS (SELECT CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
        row_number() OVER (PARTITION BY user_id, ad_id, CAST(floor((ts + 28800) / 86400) AS INTEGER) ORDER BY ts, seq) AS rn FROM c),
f AS (
  SELECT CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, behavior AS kind, user_id FROM b WHERE behavior IN ('pv', 'buy')
  UNION ALL SELECT CAST(create_ts + INTERVAL 8 HOUR AS DATE), status, NULL FROM ({orders.ORDER_STATUS_SQL}) WHERE create_ts IS NOT NULL
  UNION ALL SELECT CAST(coalesce(pay_ts, receipt_ts) + INTERVAL 8 HOUR AS DATE), status, NULL FROM ({orders.TX_RECONCILE_SQL})
    WHERE status <> 'matched'
  UNION ALL SELECT day, CASE WHEN rn > 100 THEN 'dropped click' ELSE 'click' END, NULL FROM n
  UNION ALL SELECT CAST(last_fail_ts + INTERVAL 8 HOUR AS DATE), 'alert', NULL FROM ({logins.LOGIN_FAIL_PAIRS_SQL}))
SELECT day, count(*) FILTER (WHERE kind = 'pv') AS views, count(DISTINCT user_id) FILTER (WHERE kind = 'pv') AS visitors,
  count(*) FILTER (WHERE kind = 'buy') AS purchases, count(DISTINCT user_id) FILTER (WHERE kind = 'buy') AS buyers,
  count(*) FILTER (WHERE kind IN ('paid', 'paid_late', 'timeout')) AS orders_created,
  count(*) FILTER (WHERE kind IN ('paid', 'paid_late')) AS orders_paid, count(*) FILTER (WHERE kind = 'timeout') AS orders_timed_out,
  count(*) FILTER (WHERE kind = 'unmatched_pay') AS unmatched_pays,
  count(*) FILTER (WHERE kind = 'unmatched_receipt') AS unmatched_receipts,
  count(*) FILTER (WHERE kind IN ('click', 'dropped click')) AS ad_clicks,
  count(*) FILTER (WHERE kind = 'dropped click') AS ad_clicks_dropped, count(*) FILTER (WHERE kind = 'alert') AS login_alerts
FROM f GROUP BY day
"""
