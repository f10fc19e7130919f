"""Reading the event tables of a data folder.

Each table is one Parquet data set named ``<folder>/<name>.parquet``.  Only
the columns an operator needs are selected, so the scan reads no others, and
filters placed after the read reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared field layouts of the event tables.
SCHEMAS = {
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "behavior_feed": "topic string, partition int, offset bigint, published_at timestamp, value string",
    "access_log": "seq bigint, line string",
    "marketing_events": "user_id bigint, behavior string, channel string, ts_ms bigint",
    "ad_clicks": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_events": "seq bigint, user_id bigint, ip string, login_state string, ts bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt_events": "seq bigint, tx_id string, channel string, ts bigint",
    "raw_lines": "feed string, file string, line_no bigint, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One event table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


class Landing(NamedTuple):
    """A folder in which every delivery of rows is made up of ``files_per_batch`` files."""

    path: str
    files_per_batch: int


def read_table_stream(spark: SparkSession, source: str | Landing, name: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of landed Parquet files of one table, read as a stream in landing order.

    A micro-batch reads one file, or one whole delivery of a :class:`Landing`:
    the files of a delivery have no order among themselves, and each micro-batch
    has its price, however few rows it reads.
    """
    if isinstance(source, Landing):
        source, max_files_per_trigger = source
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
