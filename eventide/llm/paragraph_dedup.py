"""Finds paragraphs that repeat across documents, word for word or nearly so.

Lines are paragraphs; long ones are cut further where the words themselves say
so, which puts the cuts of a copied passage in the same places wherever it
stands.  Equal paragraphs are merged first.  The rest meet in bands of a
MinHash signature, are verified by exact Jaccard similarity, and form
components, of which the first paragraph in the corpus is kept.  A band first
ties its paragraphs to one of them.  Those that still lie in different
components are then compared with each other.

A passage copied into the middle of other text need not hold a whole
paragraph.  So runs of RUN words count as paragraphs too, wherever lines end:
of all runs in each PASSAGE words, the one with the smallest hash.  Two texts
that share PASSAGE words pick the same run there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventide.llm.components import connected_components, written
from eventide.llm.text import MIX_A, join_hashes, mix, word_hashes

SHINGLE, PERCENT = 5, 80
#: A line is cut after about one word in 32; paragraphs under 15 words are too common to tell anything.
CUT_EVERY, MIN_WORDS = 32, 15
#: Paragraphs that are 80 % alike meet with probability 1 - (1 - 0.8 ** 2) ** 4 = 0.98.
BANDS, ROWS = 4, 2
#: Texts that share this many words in a row always share a run; runs follow each other without gaps.
PASSAGE, RUN = 51, 26
BATCH_TEXTS = 500
#: Bits of a paragraph's parity sketch, kept in longs.
PARITY = 256
PARITIES = [f"parity{i}" for i in range(PARITY // 64)]


def _paragraphs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, their text numbers, first word, word count) of all paragraphs of MIN_WORDS words or more."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    words, number, end = word_hashes(encoded)
    if not len(words):
        return words, number, *[np.zeros(0, np.int64)] * 2
    line = np.concatenate([np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), part)
                           for text, part in zip(encoded, np.split(end, np.searchsorted(number, np.arange(1, len(texts)))), strict=True)])
    cut = np.append(True, (number[1:] != number[:-1]) | (line[1:] != line[:-1]) | (mix(words[:-1]) % CUT_EVERY == 0))
    first = np.flatnonzero(cut)
    count = np.diff(np.append(first, len(words)))
    kept = count >= MIN_WORDS
    return words, number, first[kept], count[kept]


def _shingles(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each paragraph in a row, and where each paragraph's begin."""
    sizes = count - SHINGLE + 1
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(begins, sizes) + np.repeat(first, sizes)
    return join_hashes(words, SHINGLE)[at], begins


def _prints(found: np.ndarray, begins: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """A hash of the words of each paragraph, from its shingles in `found`."""
    totals = np.append(np.uint64(0), np.cumsum(found * MIX_A + found))
    return mix(totals[begins + count - SHINGLE + 1] - totals[begins] + np.asarray(count).astype(np.uint64))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each `size` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def _runs(words: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, print) of the picked runs.  Of equal runs that overlap, as in a repeated phrase, the first stands."""
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prints = _prints(join_hashes(words, SHINGLE), np.arange(len(words) - RUN + 1), RUN)
    reach = PASSAGE - RUN + 1
    least = np.where(number[PASSAGE - 1:] == number[:len(words) - PASSAGE + 1], _least(prints, reach), np.uint64(0))
    first = np.flatnonzero(~_least(~np.pad(least, reach - 1), reach) == prints)
    first = first[np.argsort(prints[first], kind="stable")]
    again = (prints[first[1:]] == prints[first[:-1]]) & (np.diff(first) < RUN) & (number[first[1:]] == number[first[:-1]])
    first = np.sort(first[np.append(True, ~again)[:len(first)]])
    return first, prints[first]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(start, BATCH_TEXTS)
            words, number, first, count = _paragraphs(part.column(1).to_pylist())
            runs, run_prints = _runs(words, number)
            new = ~np.isin(runs, first[count == RUN])
            runs, run_prints = runs[new], run_prints[new]
            prints, bands = np.zeros(0, np.uint64), [np.zeros(0, np.int64)] * BANDS
            if len(first):
                found, begins = _shingles(words, first, count)
                least = [np.minimum.reduceat(mix(found + np.uint64(seed)), begins) for seed in range(BANDS * ROWS)]
                bands = [mix(least[b * ROWS] * MIX_A + least[b * ROWS + 1] + np.uint64(b)).view(np.int64) for b in range(BANDS)]
                prints = _prints(found, begins, count)
            places, sizes = np.append(first, runs), np.append(count, np.full(len(runs), RUN))
            ids = np.asarray(part.column(0).to_numpy(zero_copy_only=False), np.int64)[number[places]]
            offset = np.searchsorted(number, number[places])
            none = pa.nulls(len(runs), pa.int64())  # runs are compared word for word only
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (ids, places - offset, sizes, np.append(prints, run_prints).view(np.int64))),
                 *(pa.concat_arrays([pa.array(band, pa.int64()), none]) for band in bands)],
                ["doc_id", "first_word", "n_words", "print", *[f"band{b}" for b in range(BANDS)]])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(print, shingles) of all paragraphs of (doc_id, text) rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            words, _, first, count = _paragraphs(batch.slice(start, BATCH_TEXTS).column(1).to_pylist())
            if len(first):
                found, begins = _shingles(words, first, count)
                prints = _prints(found, begins, count).view(np.int64)
                sets = pa.ListArray.from_arrays(pa.array(np.append(begins, len(found)), pa.int32()), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(prints), sets], ["print", "shingles"])


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) pairs of prints whose shingles are similar enough."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.select(F.col("print").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("print").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .where(100 * shared >= percent * (F.size("shingles_a") + F.size("shingles_b") - shared)).select("a", "b"))


def _crossing(met: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of (print, band) rows that meet in a band, lie in different `parts` (print, part) and may be alike.

    Each shingle that only one paragraph has flips one bit of its parity
    sketch, so the bits that differ are never more than the shingles that do.
    """
    placed = met.join(parts, "print", "left").withColumn("part", F.coalesce("part", "print"))
    open_bands = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("band")
    sketches = [F.expr(f"aggregate(shingles, 0L, (bits, x) -> bits ^ if((x >> 6 & {len(PARITIES) - 1}) = {i}, 1L << int(x & 63), 0L))").alias(name)
                for i, name in enumerate(PARITIES)]
    rest = written(placed.join(open_bands, "band", "left_semi").join(sets.select("print", F.size("shingles").alias("n"), *sketches), "print"), "open")
    a, b = (rest.select("band", *[F.col(name).alias(f"{name}_{side}") for name in ("print", "part", "n", *PARITIES)]) for side in "ab")
    differ = " + ".join(f"bit_count({name}_a ^ {name}_b)" for name in PARITIES)
    return a.join(b, "band").where(f"""print_a < print_b and part_a <> part_b
        and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)
        and {100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)""").select(F.col("print_a").alias("a"), F.col("print_b").alias("b")).distinct()


def repeated_paragraphs(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per paragraph that also stands, at least nearly, in another document of (doc_id, text) rows.

    Returns doc_id, first_word and n_words (its place, which may overlap others), component_id (the
    smallest doc_id with a paragraph of the group), and removed: false for the
    group's first paragraph.  Null, blank and short texts have no rows.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = [f"band{b}" for b in range(BANDS)]
    kind = "doc_id long, first_word long, n_words long, print long, " + ", ".join(f"{band} long" for band in bands)
    places = written(docs.mapInArrow(_signatures, kind), "paragraphs")

    unique = places.groupBy("print").agg(F.count("*").alias("copies"), *[F.min(b).alias(b) for b in bands],
                                           F.min(F.when(F.col("band0").isNotNull(), F.col("doc_id"))).alias("doc"))
    met = unique.where("doc is not null").select("print", "doc", F.explode(F.array(*bands)).alias("band"))
    hubs = met.groupBy("band").agg(F.count("*").alias("n"), F.min("print").alias("hub")).where("n > 1").drop("n")
    tied = written(met.join(hubs, "band").where("print <> hub"), "bands")
    pairs = tied.select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct()

    needed = tied.select("print").union(tied.select("hub")).distinct()
    holders = unique.join(needed, "print", "left_semi").select(F.col("doc").alias("doc_id")).distinct()
    sets = written(docs.join(holders, "doc_id", "left_semi").mapInArrow(_shingle_rows, "print long, shingles array<long>")
                   .join(needed, "print", "left_semi").dropDuplicates(["print"])
                   .withColumn("shingles", F.array_distinct("shingles")), "shingles")
    parts = connected_components(_alike(pairs, sets, percent)).toDF("print", "part")
    crossing = _alike(_crossing(tied.select("print", "band"), sets, parts, percent), sets, percent)
    links = parts.toDF("a", "b").unionByName(crossing)

    groups = connected_components(links).toDF("print", "group")
    lone = unique.where("copies > 1").select("print").join(groups, "print", "left_anti").withColumn("group", F.col("print"))
    members = places.select("doc_id", "first_word", "n_words", "print").join(groups.unionByName(lone), "print")
    firsts = members.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.max("doc_id").alias("last"))
    firsts = firsts.where("component_id < last").drop("last")  # what repeats within one document only stays
    starts = (members.join(firsts, "group").where("doc_id = component_id").groupBy("group")
              .agg(F.first("component_id").alias("component_id"), F.min("first_word").alias("start")))
    kept = (F.col("doc_id") == F.col("component_id")) & (F.col("first_word") == F.col("start"))
    return members.join(starts, "group").select("doc_id", "first_word", "n_words", "component_id", (~kept).alias("removed"))
