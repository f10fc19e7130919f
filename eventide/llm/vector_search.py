"""Exact nearest neighbours by inner product.

Queries and vectors are dealt into tiles of bounded size.  Every query tile
meets every shard of the vectors in a task of its own, which multiplies them
as matrices and keeps each query's best few; these short lists are then merged
in a tree, a few shards at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Components are compared as whole numbers of this fraction.
SCALE = 256
#: Rows of a tile, on either side; a task holds one of each.
TILE_ROWS = 1 << 17
#: Lists merged at once.
FAN_IN = 16
_LAST = np.iinfo(np.int64).max
_HITS = "query long, query_id long, own long, shard long, best array<struct<less:long,vec_id:long>>"
_NO_HITS = pa.schema([(name, pa.int64()) for name in ("query", "query_id", "own", "shard")]
                     + [("best", pa.list_(pa.struct([("less", pa.int64()), ("vec_id", pa.int64())])))]).empty_table()


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best other rows for each row of `vectors` (vec_id, embedding) that `is_query` picks.

    A component x counts as floor(256 * x), and a score is the inner product of
    two such vectors.  Ties go to the smaller vec_id.  With fewer than `k`
    other rows, all are returned; an empty table gives no rows.  Rows take no
    part if their id or vector is null, or if a component is null or not
    finite.  Vectors of unequal length are compared as if the shorter one ended
    in zeros.  Rows that repeat a vec_id stay rows of their own: each of them
    is a query, and a candidate for the others.  Scores beyond 64 bits are held
    at the limit.  Other columns are ignored.

    Tiles are dealt by row position, so `vectors` should be a stored table,
    whose rows come in the same order when a lost task reads them again.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.withColumn("_asks", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & ~unfit) \
        .select("vec_id", "embedding", "_asks", F.monotonically_increasing_id().alias("_row"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("_asks")).first()
    shards = max(math.ceil(n_rows / tile_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    tiles = max(1, math.ceil(n_queries / tile_rows))

    def every(column: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(column)

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64("_row"), F.lit(count)).cast("int").alias(column)

    asked = rows.where("_asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("wanted"), "_row",
                                       dealt("tile", tiles), every("shard", shards))
    held = rows.select("vec_id", "embedding", every("tile", tiles), dealt("shard", shards))
    hits = asked.groupBy("tile", "shard").cogroup(held.groupBy("tile", "shard")).applyInArrow(_searcher(k + 1), _HITS)
    while True:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k + 1)
        hits = hits.groupBy("query", "query_id", "own", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(merged.alias("best"))
        shards = math.ceil(shards / FAN_IN)
        if shards == 1:
            break
    # A query finds itself too, unless k + 1 others are better.
    at = F.array_position("best", F.struct(F.col("own").alias("less"), F.col("query_id").alias("vec_id"))).cast("int")
    others = F.when(at > 0, F.concat(F.slice("best", F.lit(1), at - 1), F.slice("best", at + 1, F.lit(k)))).otherwise(F.slice("best", 1, k))
    return hits.select("query_id", F.posexplode(others).alias("rank", "hit")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors in whole steps, one a row; short ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, as floats while these hold every whole number that can occur."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width
    if most < 2 ** 24:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if most < 2 ** 53:
        return left @ right.T
    small = 2 ** 26 / math.sqrt(width)
    large_left, large_right = (np.abs(side).max(1, initial=0) > small for side in (left, right))
    out = np.zeros((len(left), len(right)), np.int64)
    out[np.ix_(~large_left, ~large_right)] = left[~large_left] @ right[~large_right].T
    out[large_left] = _long_products(left[large_left], right)
    out[:, large_right] = _long_products(left, right[large_right])
    return out


def _long_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    whole = np.frompyfunc(int, 1, 1)
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), np.int64)
    return np.clip(np.dot(whole(left), whole(right).T), 1 - _LAST, _LAST - 1).astype(np.int64)


def _searcher(keep: int, block: int = 512, step: int = 4096):
    """Finds each query's `keep` best rows of a shard, as (negative score, vec_id) in rising order."""

    def best_of(queries: np.ndarray, held: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        less, found = (np.full((len(queries), keep), _LAST) for _ in range(2))
        for start in range(0, len(held), step):
            scores = _products(queries, held[start:start + step])
            # Ids rise, so a later row with the same score as the last one kept comes after it.
            better = np.flatnonzero(scores.max(1) > -less[:, -1].astype(np.float64)) if scores.dtype != np.int64 else np.arange(len(queries))
            scores, lines = scores[better], np.arange(len(better))
            lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
            new_less, new_ids = [less[better]], [found[better]]
            for _ in range(min(keep, scores.shape[1])):
                top = scores.argmax(1)  # the first, hence the smallest id
                new_less.append(-scores[lines, top].astype(np.int64)[:, None])
                new_ids.append(ids[start + top][:, None])
                scores[lines, top] = lowest
            all_less, all_ids = np.hstack(new_less), np.hstack(new_ids)
            order = np.lexsort((all_ids, all_less))[:, :keep]
            less[better], found[better] = np.take_along_axis(all_less, order, 1), np.take_along_axis(all_ids, order, 1)
        return less, found

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return _NO_HITS
        queries, ids = _matrix(asked.column("wanted")), held.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        shard, ids = _matrix(held.column("embedding"))[order], ids[order]
        parts = [best_of(queries[at:at + block], shard, ids) for at in range(0, len(queries), block)]
        less, found = (np.concatenate([part[side] for part in parts] or [np.zeros((0, keep), np.int64)]) for side in (0, 1))
        own = [-_products(row[None], row[None])[0, 0] for row in queries]
        real = less < _LAST
        best = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(real.sum(1))]).astype(np.int32),
                                        pa.StructArray.from_arrays([less[real], found[real]], names=["less", "vec_id"]))
        return pa.table({"query": asked.column("_row"), "query_id": asked.column("query_id"), "own": pa.array(np.array(own, np.int64)),
                         "shard": pa.array(np.full(len(queries), key[1].as_py(), np.int64)), "best": best})

    return search
