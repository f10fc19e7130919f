"""Idempotent micro-batch sinks and a helper to run a query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.versions import read_output


def batch_table_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                       partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch under ``batch_id=<n>``.

    A micro-batch replayed after a failure overwrites its own partition
    (dynamic partition overwrite), so every row lands exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id", *(partition_by or [])).parquet(path)
    return write


def multi_table_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str) -> Callable[[DataFrame, int], None]:
    """Writes several derived tables of each micro-batch, each idempotently by batch id."""
    writers = {name: batch_table_writer(f"{root}/{name}", fn) for name, fn in outputs.items()}

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers.values():
                w(df, batch_id)
        finally:
            df.unpersist()
    return write


@contextmanager
def sized_state(spark: SparkSession, per_core: int = 2) -> Iterator[None]:
    """Queries started within it split their state into at most ``per_core`` parts per core.

    Every micro-batch writes a file for each part of each operator's state, even
    for parts without new rows, so parts that no core is free for only cost time.
    The same holds for the tables that a micro-batch's own joins and counts are written to.
    A query keeps its parts for the life of its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), per_core * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start(stream_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Starts a configured ``writeStream`` with its checkpoint; ``available_now`` drains the input and stops."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_batches(spark, path: str, schema: str | None = None) -> DataFrame:
    """The rows written by :func:`batch_table_writer`, without the batch id.

    A sink that never received a row has no data files; with ``schema`` given
    it reads as an empty table of that schema.
    """
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_batches_before(spark, path: str, batch_id: int, schema: str) -> DataFrame:
    """What earlier micro-batches wrote.  A replayed batch sees the same rows as at its first try."""
    rows = read_output(spark, path, f"{schema}, batch_id long")
    return rows.where(F.col("batch_id") < batch_id).drop("batch_id")


def console_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None,
                   output_mode: str = "append") -> StreamingQuery:
    """Prints each micro-batch of a stream under an optional label (for watching a job, not for results)."""
    w = df.writeStream.outputMode(output_mode).format("console").option("truncate", "false")
    if label:
        w = w.queryName(label)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()
