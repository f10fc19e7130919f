"""Row filters and the per-table normalisation every job starts from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# URL endings of static assets left out of page statistics (case-sensitive, at the very end).
STATIC_ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def only_behavior(df: DataFrame, value: str = "pv", col: str = "behavior") -> DataFrame:
    """Keeps rows whose behaviour equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(col) == F.lit(value))


def only_method(df: DataFrame, method: str = "GET", col: str = "method") -> DataFrame:
    """Keeps requests whose method equals ``method`` exactly."""
    return df.where(F.col(col) == F.lit(method))


def static_asset(url: str | Column, suffixes: Iterable[str] = STATIC_ASSET_SUFFIXES) -> Column:
    """True when the URL ends in one of the suffixes; '/a.css?v=1' and '/a.CSS' do not."""
    c = F.col(url) if isinstance(url, str) else url
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | c.endswith(suffix)
    return cond


def drop_static_assets(df: DataFrame, col: str = "url", suffixes: Iterable[str] = STATIC_ASSET_SUFFIXES) -> DataFrame:
    return df.where(~static_asset(col, suffixes))


def exclude_behavior(df: DataFrame, value: str = "UNINSTALL", col: str = "behavior") -> DataFrame:
    """Drops rows whose behaviour equals ``value`` exactly; a null passes."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def only_payments(orders: DataFrame, col: str = "tx_id") -> DataFrame:
    """Rows carrying a payment transaction (neither null nor empty), whatever their type."""
    return orders.where(F.col(col) != F.lit(""))


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for sources that redeliver identical rows under the same key."""
    return df.dropDuplicates(keys)


def page_views_of(behavior: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Views ('pv' exactly), one per seq, projected to seq, ts and ``extra`` columns."""
    cols = ["seq", "ts", *(extra or [])]
    return one_per_key(only_behavior(behavior).select(*cols), ["seq"])
