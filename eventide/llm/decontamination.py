"""Finds benchmark passages in training texts.

The benchmark's word windows form a small table.  Its hashes are also packed
into a bit array inside the plan, so nearly all windows of a document are
ruled out where they are computed; only the rest are joined with the table,
on their full words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from eventide.llm.components import without_ids
from eventide.llm.text import ascii_lower, split_words, window_at

#: Everything but digits, letters and non-ASCII characters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: The window table is broadcast up to this size and joined by shuffle beyond it.
BROADCAST_BYTES = 64 << 20
#: The bit array looks at every third word of a window, which is nearly as telling as all.
PROBE_STEP = 3
#: The bit array has 64 bits for each window, and never more than 2 MB.
MAX_BITS = 1 << 24
WINDOWS = "array<struct<start:int,n:int,window:string>>"


def normal_words(text: Column) -> Column:
    return split_words(ascii_lower(text), GAP)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (n words, text) with the ids of the items that hold them.

    An item shorter than a window is one window; an item without words has
    none.  Items without an id count for hits but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.lit(window), F.size("words")))
    starts = F.explode(F.expr("sequence(1, size(words) - n + 1)")).alias("start")
    return (items.select("item_id", "words", "n", starts)
            .select("n", F.expr("array_join(slice(words, start, n), ' ')").alias("window"), "item_id")
            .groupBy("window", "n").agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def _bit_array(windows: DataFrame, bits: int) -> Column:
    """The windows' hashes as a constant array of longs, of a size fixed by `bits`."""
    slot = F.xxhash64(F.filter(F.split("window", " "), lambda _, at: at % PROBE_STEP == 0)).bitwiseAND(F.lit(bits - 1))
    rows = (windows.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("word")).collect())
    packed = [0] * (bits // 64)
    for row in rows:
        packed[row["at"]] = row["word"]
    return F.split(F.lit(",".join(map(str, packed))), ",").cast("array<bigint>")


def _listed_windows(packed: Column, bits: int, length: int) -> Column:
    """The windows of `length` words in column `words` whose bit is set: an array of (start, n, window)."""
    def slotted(start):
        hashed = F.xxhash64(*window_at("words", start, length)[::PROBE_STEP])
        return F.struct(start.alias("start"), hashed.bitwiseAND(F.lit(bits - 1)).alias("slot"))

    def is_set(at):
        word = F.get(packed, F.shiftright(at["slot"], 6).cast("int"))
        return F.getbit(word, at["slot"].bitwiseAND(F.lit(63)).cast("int")) == 1

    def as_window(at):
        text = F.concat_ws(" ", *window_at("words", at["start"], length))
        return F.struct(at["start"].alias("start"), F.lit(length).alias("n"), text.alias("window"))

    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    listed = F.transform(F.filter(F.transform(starts, slotted), is_set), as_window)
    return F.coalesce(listed, F.array().cast(WINDOWS))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items these come from.

    Returns doc_id, n_words, n_hit and items (sorted ids).  Null and empty
    texts have no words and no hits.  Rows equal in doc_id and text are one
    document.  An empty benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark, window)
    sizes = windows.groupBy("n").agg(F.count("*").alias("windows"),
                                     F.sum(F.length("window") + 24 * F.size("items") + 48).alias("bytes")).collect()
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"), normal_words(F.col("text")).alias("words"))
    found = F.array().cast(WINDOWS)
    if sizes:
        bits = min(MAX_BITS, 1 << math.ceil(math.log2(64 * sum(row["windows"] for row in sizes))))
        packed = _bit_array(windows, bits)
        found = F.concat(*[_listed_windows(packed, bits, row["n"]) for row in sizes])  # at most `window` lengths
        if sum(row["bytes"] for row in sizes) <= BROADCAST_BYTES:
            windows = F.broadcast(windows)
    candidates = texts.select("doc_id", "print", F.size("words").cast("long").alias("n_words"), F.explode_outer(found).alias("c"))
    verified = candidates.select("doc_id", "print", "n_words", "c.*").join(windows.drop("n"), "window", "left")
    spans = F.when(F.col("items").isNotNull(), F.struct("start", "n"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    return (verified.groupBy("doc_id", "print", "n_words")
            .agg(F.collect_set(spans).alias("spans"), F.collect_set("items").alias("lists"))
            .select("doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                    F.sort_array(F.array_distinct(F.flatten("lists"))).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without the documents that hold a whole benchmark window."""
    return without_ids(docs, find_contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct())
