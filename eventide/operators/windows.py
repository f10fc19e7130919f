"""Event-time window counts.

Windows are aligned to the epoch and half-open, ``[start, end)``, and are
named by their end.  Sliding windows are counted through panes: rows are
first counted per tumbling pane of ``gcd(size, slide)`` (a map-side partial
aggregation shrinks every hot key to one row per pane), and each pane count
is then added to every window that contains the pane.  A native sliding
``window()`` would instead copy each input row ``size / slide`` times before
aggregating, which at one-hour windows sliding by five seconds is 720 copies
of every row.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import millis


def _units(duration, unit_ms: int) -> int:
    ms = millis(duration)
    if ms % unit_ms:
        raise ValueError(f"{duration!r} is not a whole number of time units")
    return ms // unit_ms


def pane_windows(pane: Column, pane_len: int, size: int, slide: int) -> Column:
    """Array of the ends (in time units) of every sliding window that holds pane ``pane``.

    Pane p covers [p*g, (p+1)*g).  A window starting at s (a multiple of the
    slide) holds it when s <= p*g and (p+1)*g <= s + size.
    """
    g, m, r = pane_len, size // pane_len, slide // pane_len
    first = F.ceil((pane + F.lit(1 - m)) / F.lit(r)) * F.lit(r)
    last = F.floor(pane / F.lit(r)) * F.lit(r)
    starts = F.sequence(first.cast("long"), last.cast("long"), F.lit(r).cast("long"))
    return F.transform(starts, lambda s: s * F.lit(g) + F.lit(size))


def window_counts(df: DataFrame, keys: list[str], time_col: str, size, slide=None, unit: str = "s",
                  count_col: str = "cnt", end_col: str = "window_end", sweep_above: int = 4,
                  parts: int | None = None) -> DataFrame:
    """Rows per key per window, from an epoch column in seconds (``unit='s'``) or ms.

    One output row per key and window holding at least one row, with the
    window's exclusive end as a timestamp.  When a row falls in more than
    ``sweep_above`` windows the pane counts are swept (see
    :func:`sweep_window_counts`) instead of being copied into every window, by
    ``parts`` tasks if given.
    """
    unit_ms = 1000 if unit == "s" else 1
    size_u = _units(size, unit_ms)
    slide_u = _units(slide if slide is not None else size, unit_ms)
    to_ts = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    t = F.col(time_col)
    if size_u == slide_u:
        end = (F.floor(t / F.lit(size_u)) + 1) * F.lit(size_u)
        out = df.groupBy(*keys, end.alias("_end")).agg(F.count(F.lit(1)).alias(count_col))
        return out.select(*keys, to_ts(F.col("_end")).alias(end_col), count_col)
    if size_u % slide_u == 0 and size_u // slide_u > sweep_above:
        return sweep_window_counts(df, keys, time_col, size_u, slide_u, to_ts, count_col, end_col, parts=parts)
    g = gcd(size_u, slide_u)
    panes = df.groupBy(*keys, F.floor(t / F.lit(g)).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    ends = panes.select(*keys, F.explode(pane_windows(F.col("_pane"), g, size_u, slide_u)).alias("_end"), "_n")
    out = ends.groupBy(*keys, "_end").agg(F.sum("_n").alias(count_col))
    return out.select(*keys, to_ts(F.col("_end")).alias(end_col), count_col)


def native_window_counts(df: DataFrame, keys: list[str], ts_col: str, size: str, slide: str | None = None,
                         count_col: str = "cnt", end_col: str = "window_end") -> DataFrame:
    """The same counts with Spark's ``window()``; used on streams and as a cross-check."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    out = df.groupBy(w.alias("_w"), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return out.select(*keys, F.col("_w.end").alias(end_col), count_col)


def sweep_runs(runs: DataFrame, keys: list[str], values: list[str], span: int, parts: int | None = None) -> DataFrame:
    """Adds each run's values to every index of its run and returns the non-zero totals.

    ``runs`` holds keys, ``_lo`` and ``_hi`` (an inclusive run of integer
    indices, at most ``span`` long) and value columns.  Each run becomes a
    change at ``_lo`` and the opposite change after ``_hi``; a running sum
    over the changes gives the totals, and each stretch of equal totals is
    expanded once into its indices.  The sweep runs per key and bucket of
    ``span`` indices (a run crossing a bucket edge is cut in two), so no
    key's whole range is sorted in one task.  Returns keys, ``_j`` and the
    value columns, for indices where any total is positive.

    The totals can be many times the runs, and Spark sizes tasks by what they
    read.  ``parts`` sets the number of tasks for callers that sort the totals.
    """
    lo, hi = F.col("_lo"), F.col("_hi")
    ba, bz = F.floor(lo / F.lit(span)), F.floor(hi / F.lit(span))

    def piece(b, a, z):
        return F.struct(b.alias("b"), a.alias("lo"), z.alias("hi"))

    pieces = F.when(ba == bz, F.array(piece(ba, lo, hi))).otherwise(
        F.array(piece(ba, lo, bz * F.lit(span) - 1), piece(bz, bz * F.lit(span), hi)))
    cut = runs.select(*keys, *values, F.explode(pieces).alias("_r"))
    start = F.struct(F.col("_r.lo").alias("pos"), *[F.col(v).alias(v) for v in values])
    stop = F.struct((F.col("_r.hi") + 1).alias("pos"), *[(-F.col(v)).alias(v) for v in values])
    changes = cut.select(*keys, F.col("_r.b").alias("_b"), F.explode(F.array(start, stop)).alias("_c"))
    if parts:
        changes = changes.repartition(parts, *keys, "_b")
    deltas = changes.groupBy(*keys, "_b", F.col("_c.pos").alias("_pos")) \
        .agg(*[F.sum(f"_c.{v}").alias(v) for v in values])
    w = Window.partitionBy(*keys, "_b").orderBy("_pos")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(*keys, "_pos", *[F.sum(v).over(running).alias(v) for v in values],
                           F.lead("_pos").over(w).alias("_next"))
    positive = F.lit(False)
    for v in values:
        positive = positive | (F.col(v) > 0)
    return levels.where(positive).select(*keys, F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_j"),
                                         *values)


def sweep_window_counts(df: DataFrame, keys: list[str], time_col: str, size: int, slide: int, to_ts,
                        count_col: str = "cnt", end_col: str = "window_end", bucket_windows: int = 8,
                        parts: int | None = None) -> DataFrame:
    """Sliding-window counts by a sweep over pane counts, for a slide that divides the size.

    Window j ends at j * slide and holds panes j - m .. j - 1 (m = size /
    slide), so a pane p adds its count to the run of windows p + 1 .. p + m
    (see :func:`sweep_runs`).  The work is proportional to the panes plus the
    output rows, not to m times the panes.
    """
    m = size // slide
    panes = df.groupBy(*keys, F.floor(F.col(time_col) / F.lit(slide)).alias("_p")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    runs = panes.select(*keys, (F.col("_p") + 1).alias("_lo"), (F.col("_p") + F.lit(m)).alias("_hi"), "_n")
    out = sweep_runs(runs, keys, ["_n"], bucket_windows * m, parts)
    return out.select(*keys, to_ts(F.col("_j") * F.lit(slide)).alias(end_col), F.col("_n").alias(count_col))
