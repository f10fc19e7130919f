"""Text files as tables of lines, each keyed by its file and line number.

Spark reads large files in ranges of bytes.  The lines of every range are
counted, the counts of a file's earlier ranges are added up, and so each line
gets its number without its file passing through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
BYTE_ORDER_MARK = "\ufeff"


def _with_ranges(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
                        F.col("_metadata.file_block_start").alias("_range"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) for all lines of the text files below ``path``; see :func:`number_lines`.

    The lines are kept in the shared checkpoint folder, since both steps have to see the same ranges.
    """
    checkpoint_root(spark)
    rows = _with_ranges(spark.read.options(**_OPTIONS).text(path)).withColumn("_id", F.monotonically_increasing_id())
    return number_lines(rows.checkpoint(), path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of files as they land below ``path``; each micro-batch is numbered by :func:`number_batch`."""
    reader = spark.readStream.format("text").options(**_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_ranges(reader.load(path))


def number_batch(batch: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The numbered lines of a micro-batch, and the cached rows that they need until they are written."""
    rows = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
    return number_lines(rows, path), rows


def number_lines(rows: DataFrame, path: str) -> DataFrame:
    """Numbers lines from 1 within each file, which is named by its path below ``path``.

    Only a line feed ends a line, and nothing follows the last one: carriage
    returns, padding and empty lines stay.  The reader swallows a byte-order
    mark at the start of a file; where a file is longer than its lines, it is
    put back.  A file with nothing but such a mark has no lines.
    """
    ranges = rows.groupBy("_path", "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"), F.max("_size").alias("_size"),
                                                 F.sum(F.octet_length("value") + 1).alias("_bytes"))
    file = Window.partitionBy("_path")
    earlier = F.coalesce(F.sum("_lines").over(file.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The last line may lack its line feed, so a missing byte more or less proves nothing; a mark has three.
    ranges = ranges.select("_path", "_range", (earlier - F.col("_first") + 1).alias("_shift"),
                           (F.max("_size").over(file) - F.sum("_bytes").over(file) >= 2).alias("_marked"))
    number = F.col("_id") + F.col("_shift")
    name = F.url_decode(F.replace(F.substring_index("_path", path.split(":", 1)[-1].rstrip("/") + "/", -1), F.lit("+"), F.lit("%2B")))
    line = F.when(F.col("_marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return rows.drop("_size").join(ranges, ["_path", "_range"]).select(name.alias("file"), number.alias("line_no"), line.alias("line"))
