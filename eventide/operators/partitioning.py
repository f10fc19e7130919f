"""Skew-proof building blocks for per-key ordered work.

Three patterns recur when a single key (a user, an ad, an hour) may hold a
large share of all rows, so that a window partitioned by that key alone would
put it into one task:

* :func:`time_split` cuts each key's timeline into fixed buckets and copies
  the few rows near a bucket edge into the neighbour bucket.  Any rule that
  only looks a bounded time back (or ahead) then runs per (key, bucket).
* :func:`rank_in_group` numbers rows of a group in (time, seq) order from
  per-slice counts, so no task sorts a whole group.
* :func:`prior_max_by_seq` gives each row the maximum of a column over all
  rows with a smaller ``seq`` (a running maximum in arrival order) from
  per-block maxima, so no task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_split(df: DataFrame, time_col: str, reach: int, split: int, direction: str = "back",
               part_col: str = "_part", home_col: str = "_home") -> DataFrame:
    """Adds a bucket column, copying edge rows so each bucket sees ``reach`` seconds beyond it.

    ``direction='back'``: a row also lands in the next bucket when it lies
    within ``reach`` of that bucket's start, so every row of a bucket sees
    all rows up to ``reach`` before it.  ``'forward'``: a row also lands in
    the previous bucket when it lies within ``reach`` of its own bucket's
    start.  ``home_col`` marks the copy in the row's own bucket; results are
    kept for home rows only.
    """
    if reach > split:
        raise ValueError("reach must not exceed the split length")
    t = F.col(time_col)
    part = F.floor(t / F.lit(split))
    if direction == "back":
        extra = F.when(t >= (part + 1) * F.lit(split) - F.lit(reach), F.array(part, part + 1))
    elif direction == "forward":
        extra = F.when(t <= part * F.lit(split) + F.lit(reach), F.array(part, part - 1))
    else:
        raise ValueError("direction must be 'back' or 'forward'")
    parts = F.coalesce(extra, F.array(part))
    return df.withColumn("_own", part).withColumn(part_col, F.explode(parts)) \
        .withColumn(home_col, F.col(part_col) == F.col("_own")).drop("_own")


def rank_in_group(df: DataFrame, group_cols: list[str], time_col: str, seq_col: str, slice_len: int,
                  rank_col: str = "rn") -> DataFrame:
    """Row number within each group in (time, seq) order, computed slice by slice.

    Rows are counted per (group, time slice); a running sum over that small
    table gives each slice its offset, and rows are numbered inside their
    slice only.  Group columns must not be null.
    """
    sl = F.floor(F.col(time_col) / F.lit(slice_len)).alias("_slice")
    sliced = df.withColumn("_slice", sl)
    counts = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = sliced.join(offsets, [*group_cols, "_slice"])
    inner = Window.partitionBy(*group_cols, "_slice").orderBy(time_col, seq_col)
    return joined.withColumn(rank_col, F.row_number().over(inner) + F.col("_before")).drop("_slice", "_before")


def prior_max_by_seq(df: DataFrame, seq_col: str, value_col: str, block: int = 1 << 20,
                     out_col: str = "prior_max") -> DataFrame:
    """Greatest ``value_col`` among rows with a strictly smaller ``seq``; null for the first.

    Rows are grouped in blocks of ``block`` consecutive seq values.  Each
    block's maximum goes into a table of one row per block; a running maximum
    over that table gives the maximum of all earlier blocks, and a running
    maximum inside each block does the rest.
    """
    b = F.floor(F.col(seq_col) / F.lit(block))
    blocked = df.withColumn("_block", b)
    per_block = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_block", F.max("_bmax").over(earlier).alias("_earlier"))
    inside = Window.partitionBy("_block").orderBy(seq_col).rangeBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_inside", F.max(value_col).over(inside))
    out = within.join(prefix, "_block", "left")
    return out.withColumn(out_col, F.greatest("_inside", "_earlier")).drop("_block", "_inside", "_earlier")


def first_of(cond: Column, value: Column) -> Column:
    """``value`` where ``cond`` holds, else null (for first/last with ignorenulls)."""
    return F.when(cond, value)
