"""The partitioning helpers and sinks against plain formulations, on random rows built here."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from eventide.operators.partitioning import prior_max_by_seq, rank_in_group, time_split
from eventide.operators.windows import native_window_counts, window_counts
from eventide.sources.sinks import read_upserted, route_by_status, upsert_counts


def _random_events(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = [(seq, rng.choice([1, 1, 1, 2, 3]), rng.randrange(0, 5000), rng.random() < 0.5) for seq in range(n)]
    return spark.createDataFrame(rows, "seq long, k long, t long, flag boolean")


def test_rank_in_group_equals_row_number(spark):
    df = _random_events(spark)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "seq")))
    for slice_len in (1, 37, 10_000):
        split = rank_in_group(df, ["k"], "t", "seq", slice_len, "rn")
        assert sorted(split.select("seq", "rn").collect()) == sorted(plain.select("seq", "rn").collect())


def test_prior_max_equals_running_max(spark):
    rng = random.Random(5)
    rows = [(seq, rng.randrange(0, 10_000)) for seq in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "seq long, t long")
    plain = df.withColumn("pm", F.max("t").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    for block in (1, 64, 1 << 20):
        got = prior_max_by_seq(df, "seq", "t", block, "pm")
        assert sorted(got.select("seq", "pm").collect()) == sorted(plain.select("seq", "pm").collect())


def test_time_split_keeps_neighbours_within_reach(spark):
    df = _random_events(spark)
    plain = df.withColumn("prev", F.lag("seq").over(Window.partitionBy("k").orderBy("t", "seq"))) \
        .withColumn("prev_t", F.lag("t").over(Window.partitionBy("k").orderBy("t", "seq")))
    want = sorted((r.seq, r.prev) for r in plain.collect() if r.prev is not None and r.t - r.prev_t <= 20)
    parted = time_split(df, "t", 20, 50)
    w = Window.partitionBy("k", "_part").orderBy("t", "seq")
    got = parted.withColumn("prev", F.lag("seq").over(w)).withColumn("prev_t", F.lag("t").over(w)).where("_home")
    assert sorted((r.seq, r.prev) for r in got.collect() if r.prev is not None and r.t - r.prev_t <= 20) == want
    assert parted.where("_home").count() == df.count()


def test_pane_sweep_and_native_windows_agree(spark):
    df = _random_events(spark).withColumn("ts", F.timestamp_seconds("t"))
    native = native_window_counts(df, ["k"], "ts", "100 seconds", "5 seconds")
    for sweep_above in (1000, 1):  # panes copied into windows, or swept
        panes = window_counts(df, ["k"], "t", "100 seconds", "5 seconds", sweep_above=sweep_above)
        assert sorted(panes.collect()) == sorted(native.collect())
    assert sorted(window_counts(df, ["k"], "t", "60 seconds", "40 seconds").collect()) == \
        sorted(native_window_counts(df, ["k"], "ts", "60 seconds", "40 seconds").collect())


def test_upsert_is_idempotent_and_new_values_win(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 1, 5)], "h string, k long, v long")
    upsert_counts(first, path, ["h", "k"], ["v"])
    update = spark.createDataFrame([("a", 2, 25), ("c", 1, 1)], "h string, k long, v long")
    upsert_counts(update, path, ["h", "k"], ["v"])
    upsert_counts(update, path, ["h", "k"], ["v"])
    assert sorted(map(tuple, read_upserted(spark, path, ["h", "k"]).collect())) == [("a", 1, 10), ("a", 2, 25), ("b", 1, 5), ("c", 1, 1)]


def test_route_by_status_writes_one_folder_per_status(spark, tmp_path):
    path = str(tmp_path / "routed")
    df = spark.createDataFrame([(1, "paid"), (2, "timeout"), (3, "paid")], "order_id long, status string")
    route_by_status(df, path)
    route_by_status(df, path)
    back = spark.read.parquet(f"{path}/status=paid")
    assert sorted(r.order_id for r in back.collect()) == [1, 3]
    assert spark.read.parquet(path).count() == 3


def test_hourly_windows_are_listed_after_counting(spark):
    """Copying rows or pane counts into twelve windows each before they are counted would take twelve times the memory."""
    counts = window_counts(spark.range(10).select(F.col("id").alias("k"), F.lit(1748822400).alias("t")), ["k"], "t", "1 hour", "5 minutes")
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate") and counts.count() == 120
