"""Totals of every subtree of a large forest, by parallel tree contraction.

Each round removes all leaves (rake) and takes about a quarter of the inner
nodes out of unbranched chains (compress), so that even a chain of millions of
nodes is gone after a few dozen joins.  The nodes that were taken out get their
totals afterwards, round by round in reverse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from eventide.llm.components import written


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): for each row of `nodes` (node, parent, *values) the sums over the node and all below it.

    `node` is unique and may be of any type with an order; `parent` is null for
    roots.  Null values count as 0, other columns are ignored, and an empty
    table gives no rows.
    """
    own = [F.coalesce(value, F.lit(0)).cast("long").alias(value) for value in values]
    nodes = nodes.select("node", "parent", *own)
    counts = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    alive = written(nodes.join(counts, "node", "left").fillna(0, ["children"]), "tree")
    ended, removed = [], []
    while not alive.isEmpty():
        ended.append(alive.where("children = 0").select("node", *values))
        rest = written(_raked(alive, values), "raked")
        chosen = (F.col("children") == 1) & F.col("parent").isNotNull() & _coin("node", len(ended)) & ~_coin("parent", len(ended))
        chosen = F.coalesce(chosen, F.lit(False))
        removed.append(rest.where(chosen).select("node", F.col("child").alias("below"), *values))
        alive = written(_spliced(rest, chosen, values), "tree")
    known = None
    for leaves, links in zip(reversed(ended), reversed(removed), strict=True):
        # A removed node hangs on one that outlived it, whose total is known by now.
        if known is not None:
            found = links.join(known.select(F.col("node").alias("below"), *[F.col(value).alias(f"_{value}") for value in values]), "below")
            found = found.select("node", *[(F.col(value) + F.col(f"_{value}")).alias(value) for value in values])
            leaves = reduce(DataFrame.unionByName, [leaves, written(found, "totals"), known])
        known = leaves
    return known if known is not None else nodes.select("node", *values)


def _coin(node: str, turn: int) -> Column:
    """A fair choice for each node and round, the same wherever it is asked for."""
    return F.xxhash64(F.lit(turn), node) % 2 == 0


def _raked(alive: DataFrame, values: list[str]) -> DataFrame:
    """The inner nodes with the totals of the leaves below them, how many other children stay, and one of these."""
    leaf = F.col("children") == 0
    below = alive.groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.when(leaf, F.col(value)).otherwise(0)).alias(f"_{value}") for value in values],
        F.count_if(~leaf).alias("_children"), F.max(F.when(~leaf, F.col("node"))).alias("child"))
    return alive.where(~leaf).join(below, "node").select(
        "node", "parent", *[(F.col(value) + F.col(f"_{value}")).alias(value) for value in values], F.col("_children").alias("children"), "child")


def _spliced(rest: DataFrame, chosen: Column, values: list[str]) -> DataFrame:
    """Without the chosen nodes: their parents get their values, and their only children get their parents."""
    out = rest.where(chosen)
    up = out.select(F.col("parent").alias("node"), F.lit(None).cast(rest.schema["parent"].dataType).alias("above"), *values)
    down = out.select(F.col("child").alias("node"), F.col("parent").alias("above"), *[F.lit(0).cast("long").alias(value) for value in values])
    news = up.unionByName(down).groupBy("node").agg(F.max("above").alias("above"), *[F.sum(value).alias(f"_{value}") for value in values])
    return rest.where(~chosen).join(news, "node", "left").select(
        "node", F.coalesce("above", "parent").alias("parent"),
        *[(F.col(value) + F.coalesce(f"_{value}", F.lit(0))).alias(value) for value in values], "children")
