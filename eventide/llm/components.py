"""Connected components of large graphs, and written cuts in a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.session import scratch_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """`frame`, written to the shared checkpoint folder and read again.

    What follows neither repeats the work nor depends on the executors that did it.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Up to this many ids are sent to all tasks, so that the texts they concern need not move.
BROADCAST_IDS = 1 << 20


def small_everywhere(ids: DataFrame) -> DataFrame:
    """Marks written `ids` for a broadcast if they are few enough; otherwise a join shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id, null included, is among `ids`."""
    ids = small_everywhere(written(ids.select("doc_id"), "ids"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the (a, b) edges; a component is named by its smallest node.

    Each round links every node's larger neighbours, and then its smaller
    ones, to the smallest of them.  Long chains halve, so rounds grow with the
    logarithm of a component's width.
    """
    def hooked(pairs: DataFrame) -> DataFrame:
        """(high, low) pairs, with each node's neighbours in `pairs` (node, near) tied to its smallest."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        return pairs.join(least, "node")

    current = written(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    mark = None
    while True:
        both = current.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            current.select(F.col("low").alias("node"), F.col("high").alias("near")))
        large = hooked(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        small = hooked(large)
        linked = small.select(F.col("node").alias("high"), F.col("least").alias("low")).unionByName(
            small.where("near <> least").select(F.col("near").alias("high"), F.col("least").alias("low")))
        current = written(linked.distinct(), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = current.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
