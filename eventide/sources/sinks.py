"""Result sinks: tables, quarantine, routing by status, console and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ingest import Ingested
from eventide.sources.versions import finish_version, finished_versions, next_version


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_ingested(result: Ingested, valid_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Typed rows to one table, refused lines with their key and reason to another."""
    write_table(result.valid, valid_path, mode)
    write_table(result.invalid, quarantine_path, mode)


def route_by_status(df: DataFrame, path: str, status_col: str = "status", mode: str = "overwrite") -> None:
    """Writes each status to its own output folder (``status=<value>``), in one pass.

    Only the statuses present are replaced, so a rerun over the same input
    leaves the same files.
    """
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(status_col).parquet(path)


def write_console(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Prints a result under an optional label (batch ``show``; streams use the console sink)."""
    if label:
        print(label)
    df.show(n, truncate=False)


def upsert_counts(batch: DataFrame, path: str, keys: list[str], value_cols: list[str], compact_every: int = 20) -> None:
    """Keeps the latest value per key readable outside the job.

    Each call appends its rows as one version of changes, without reading what
    is stored; a reader takes the newest value of each key.  Every
    ``compact_every`` calls the changes are merged into one whole version, so a
    reader never has more than that many to merge.  Nothing is overwritten: a
    job that dies while writing leaves a version that doesn't count, and
    applying the same batch twice changes nothing.
    """
    spark = batch.sparkSession
    changes = next_version(spark, path, "changes")
    batch.select(*keys, *value_cols).write.parquet(f"{path}/version={changes}")
    finish_version(spark, path, changes)
    if len(_current_versions(spark, path)) > compact_every:
        whole = next_version(spark, path, "whole")
        _latest(spark, path, keys).write.parquet(f"{path}/version={whole}")
        finish_version(spark, path, whole)


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """An upserted table: one row per key with its newest values."""
    return _latest(spark, path, keys)


def _current_versions(spark: SparkSession, path: str) -> list[str]:
    """The newest whole version and all changes since."""
    versions = finished_versions(spark, path)
    whole = [at for at, version in enumerate(versions) if "-whole-" in version]
    return versions[whole[-1] if whole else 0:]


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    folders = [f"{path}/version={version}" for version in _current_versions(spark, path)]
    rows = spark.read.option("basePath", path).parquet(*folders)
    values = [name for name in rows.columns if name not in (*keys, "version")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_newest"))
    return newest.select(*keys, "_newest.*")
