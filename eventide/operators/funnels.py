"""How far each key gets through a series of steps.

A key may hold a large share of all rows, so its timeline is cut into slices.
Each slice becomes a short table that says, for every step reached before it,
which step is reached after it; a key's slices are then read one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps_reached(events: DataFrame, keys: list[str], steps: list[Column], time_col: str, slice_len: int) -> DataFrame:
    """Per key: ``reached``, the number of ``steps`` passed in order; keys without any step's row are left out.

    A step counts at or after the one before it, so rows of equal time are in
    order.  Repeated rows change nothing, and null keys are keys of their own.
    A slice holds each time and step once, so ``slice_len`` bounds its size.
    """
    step = F.coalesce(*[F.when(condition, F.lit(number)) for number, condition in enumerate(steps, 1)])
    numbered = events.select(*keys, F.col(time_col).alias("_t"), step.alias("_step")).where("_step is not null")
    slices = numbered.groupBy(*keys, F.floor(F.col("_t") / F.lit(slice_len)).alias("_slice")) \
        .agg(F.sort_array(F.collect_set(F.struct("_t", "_step"))).alias("_seen"))
    before = F.array(*[F.lit(number) for number in range(len(steps) + 1)])
    after = F.aggregate("_seen", before, lambda states, row: F.transform(
        states, lambda state: F.when(state == row["_step"] - 1, row["_step"]).otherwise(state)))
    ordered = slices.select(*keys, F.struct("_slice", after.alias("after")).alias("_s")) \
        .groupBy(*keys).agg(F.sort_array(F.collect_list("_s")).alias("_slices"))
    return ordered.select(*keys, F.aggregate("_slices", F.lit(0), lambda state, s: F.get(s["after"], state)).alias("reached"))
