"""Versions of tables in one folder, of which only the finished ones count.

Data files are written first, below a folder named for the version.  An empty
marker file then says that the version is complete; creating it is a single
step in every file system that Spark writes to.  A job that dies at any moment
leaves either a whole version or one that no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_finished"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """The names of all complete versions, oldest first."""
    fs, folder = _file_system(spark, f"{root}/{MARKERS}")
    return sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []


def next_version(spark: SparkSession, root: str, kind: str) -> str:
    """A new name that sorts after all complete versions, and that no other run can take."""
    done = finished_versions(spark, root)
    return f"{int(done[-1].split('-')[0]) + 1 if done else 1:010d}-{kind}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, root: str, version: str) -> None:
    fs, marker = _file_system(spark, f"{root}/{MARKERS}/{version}")
    fs.createNewFile(marker)


def publish(spark: SparkSession, root: str, outputs: dict[str, DataFrame], by_value: dict[str, str] | None = None) -> str:
    """Writes all outputs as one new version below ``root`` and returns its folder.

    Readers see either all of a run's outputs or those of the run before, and a
    rerun replaces them all.  An output named in ``by_value`` gets a table of
    its own for each value of that column (``<name>/<column>=<value>``), written
    in one pass.  Older versions stay until whoever owns the folder removes them.
    """
    version = next_version(spark, root, "run")
    for name, df in outputs.items():
        writer = df.write
        if by_value and name in by_value:
            writer = writer.partitionBy(by_value[name])
        writer.parquet(f"{root}/{version}/{name}")
    finish_version(spark, root, version)
    return f"{root}/{version}"


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete run, or None before the first."""
    done = finished_versions(spark, root)
    return f"{root}/{done[-1]}" if done else None


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table, also if it has no rows and hence no file."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
