"""The prefix tree of conversations: how many share each beginning, and what sharing it would save.

Turns are reduced to hashes before anything is shuffled.  A beginning is named
by the exclusive or of its turns' hashes, each taken with its position, so that
it can be computed piece by piece: neither a conversation nor a group of equal
ones has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.llm.components import written
from eventide.llm.tree_totals import subtree_totals

#: Turns of one conversation that are taken in order within a task.
SLICE = 4096
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, words) for each row of (conv_id, turn, role, text); places count from 1 within a conversation.

    Turns are ordered by `turn`, null first, then by role and text.  Null roles
    and texts count as empty, repeated rows as turns of their own; rows without
    conv_id are left out.  (a, b) is a hash of role and text.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    # Rows sorted over all partitions have rising ids, dense within each partition.
    rows = written(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("_id"), F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit("b"), "text", "role").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turns")
    part = F.shiftright("_id", 33).alias("_part")
    parts = rows.groupBy("conv_id", part).agg(F.min("_id").alias("_first"), F.count("*").alias("_count"))
    earlier = F.coalesce(F.sum("_count").over(Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("conv_id", "_part", (earlier - F.col("_first") + 1).alias("_shift"))
    return rows.withColumn("_part", part).join(parts, ["conv_id", "_part"]).select("conv_id", (F.col("_id") + F.col("_shift")).alias("place"), "a", "b", "words")


def with_shared_heads(turns: DataFrame, donor: Column, n_turns: Column) -> tuple[DataFrame, DataFrame]:
    """Gives conversations the first `n_turns` turns of their `donor` in place of as many of their own.

    `turns` is as from `numbered_turns`; `donor` and `n_turns` are computed from
    conv_id.  A donor with fewer turns gives all it has, a missing one none.
    Returns the new turns, and (conv_id, length) of all conversations, emptied
    ones included.  Heads are meant to be a few turns long.
    """
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("_own")).withColumns({"_donor": donor, "_cut": n_turns.cast("long")})
    longest = convs.groupBy(F.col("_donor").alias("conv_id")).agg(F.max("_cut").alias("_most"))
    heads = turns.join(longest, "conv_id").where(F.col("place") <= F.col("_most")).groupBy(F.col("conv_id").alias("_donor")) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "a", "b", "words"))).alias("_head"))
    convs = convs.join(heads, "_donor", "left").withColumn("_head", F.slice(F.coalesce("_head", F.array()), F.lit(1), F.col("_cut").cast("int")))
    convs = written(convs.withColumn("_given", F.size("_head").cast("long")), "heads")
    given = convs.select("conv_id", F.inline("_head"))
    own = turns.join(convs.drop("_head"), "conv_id").where(F.col("place") > F.col("_cut")) \
        .select("conv_id", (F.col("place") - F.col("_cut") + F.col("_given")).alias("place"), "a", "b", "words")
    length = F.col("_given") + F.greatest(F.col("_own") - F.col("_cut"), F.lit(0))
    return given.unionByName(own), convs.select("conv_id", length.alias("length"))


def prefix_tree(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one at depth 0.

    `turns` (conv_id, place, a, b, words) holds places 1 to n of each
    conversation, `lengths` (conv_id, length) all conversations, also those
    without turns.  Returns conv_id (the smallest conversation that begins so),
    depth, parent_conv_id, n_convs, n_children, n_leaves (ends of the tree below
    or at the node), saved_tokens (words that are stored more than once, in the
    node's last turn and all below it) and ends_sha256, a digest of the
    conversations that end here.  No conversations give no rows.
    """
    reached = written(_beginnings(turns).join(lengths, "conv_id"), "beginnings")
    nodes = reached.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("place").alias("depth"),
                                        F.max("parent").alias("parent"), F.max("words").alias("words"))
    start = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = lengths.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        start.alias("node"), "n_convs", "conv_id", F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast(reached.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("words"))
    nodes = written(nodes.unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    sums = subtree_totals(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}),
                          ["n_leaves", "saved_tokens"])
    ends = reached.where("place = length").select("node", "conv_id").unionByName(lengths.where("length = 0").select(start.alias("node"), "conv_id"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(_end_digests(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """The node and the parent that each turn leads to: (depth, a, b)."""
    placed = turns.select("conv_id", "place", "words", F.floor((F.col("place") - 1) / SLICE).alias("_slice"),
                          F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    whole = placed.groupBy("conv_id", "_slice").agg(F.bit_xor("a").alias("_a"), F.bit_xor("b").alias("_b"))
    before = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = whole.select("conv_id", "_slice", *[F.bit_xor(name).over(before).alias(name) for name in ("_a", "_b")]).where("_slice > 0")
    here = Window.partitionBy("conv_id", "_slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("*", *[F.bit_xor(name).over(here).alias(f"to_{name}") for name in ("a", "b")]).join(earlier, ["conv_id", "_slice"], "left")
    to = {name: F.col(f"to_{name}").bitwiseXOR(F.coalesce(f"_{name}", F.lit(0))) for name in ("a", "b")}
    node = F.struct(F.col("place").alias("depth"), *[to[name].alias(name) for name in to])
    parent = F.struct((F.col("place") - 1).alias("depth"), *[to[name].bitwiseXOR(F.col(name)).alias(name) for name in to])
    return running.select("conv_id", "place", "words", node.alias("node"), parent.alias("parent"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conv_ids, in rising order, joined by commas.

    A digest has to read its ids one after the other, but they stream through
    the task and are never held together.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            keys = [tuple(key.values()) for key in batch.column(0).to_pylist()]
            ids = pc.cast(batch.column(1), pa.string()).to_pylist()
            done, start = [], 0
            for at in range(1, len(keys) + 1):
                if at < len(keys) and keys[at] == keys[start]:
                    continue
                joined = ",".join(ids[start:at]).encode()
                if keys[start] == node:
                    digest.update(b"," + joined)
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = keys[start], hashlib.sha256(joined)
                start = at
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([key[side] for key, _ in done], pa.int64()) for side in range(3)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([value for _, value in done], pa.string())], names=["depth", "a", "b", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    found = ordered.mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")
    return found.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")
