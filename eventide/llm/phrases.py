"""Finds the fixed phrases of each language in a corpus.

Candidates grow by length: only pairs of frequent words are gathered, and only
runs of frequent pairs.  Two bitmaps of fixed size say which words and pairs
are frequent; they may let others pass, but never stop one.  The candidates
then go into double-array tries of bounded size, and every trie counts its
phrases at all places of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.llm.components import written
from eventide.llm.phrase_trie import PhraseTrie
from eventide.llm.text import BYTE_VALUES, MIX_A, MIX_B, mix

LONGEST = 4
#: Phrases in one trie (about 30 MB); each trie reads the corpus once.
TRIE_PHRASES = 1 << 19
#: Phrases whose counts travel together when the tasks' counts are added up.
SHARD = 4096
#: Bits of a filter (16 MB).
FILTER_BITS = 27
#: Bytes of text that are taken apart at once.
CHUNK = 1 << 20
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LETTERS = ~_BREAKS & ~np.isin(np.arange(256), [9, 32])


class Words(NamedTuple):
    """The words of a stretch of text in one language."""

    lang: str
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # of word and language
    pieces: np.ndarray  # the piece that each word stands in


def corpus_phrases(docs: DataFrame, least: int = 30, top: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The `top` phrases of 2 to 4 words of each language: (lang, rank, phrase, a, l, r, n, score).

    `docs` has text and lang.  Null texts are empty, null languages are called
    `und`, other columns are ignored, and repeated rows count again.  Only A-Z
    are lower-cased.  Phrases stay within pieces of text between `.,;:!?` and
    line ends; words are what lies between spaces and tabs.

    a is the number of times that a phrase occurs, at least `least`.  Its score
    is floor(2000000 a / (l + r)), where l and r count the two parts that it is
    cut into; the lowest-scoring cut holds, then the earliest.  Phrases are left
    out if a longer one around them occurs at least four fifths as often.  n is
    the number of words of the language.  Ties in score go to the more frequent
    phrase, then by text.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = written(_per_task(texts, _word_counts, "lang string, hash long, word binary, n long")
                    .groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least).withColumn("word", F.col("word").cast("string"))

    candidates = written(_candidates(texts, words, least), "candidates").withColumn("id", F.monotonically_increasing_id())
    counts = written(candidates.join(_occurrences(texts, candidates, trie_phrases), "id").select("words", "a"), "phrases")
    chosen = _without_fragments(_scored(counts, words)).join(
        words.select(F.col("hash").alias("first"), "lang"), F.col("words")[0] == F.col("first")).drop("first")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = written(chosen.withColumn("_place", F.rank().over(by_score)).where(F.col("_place") <= top).drop("_place"), "best")
    spelled = best.select("words", F.posexplode("words").alias("_at", "hash")).join(words.select("hash", "word"), "hash").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda part: part["word"]), " ").alias("phrase"))
    ranked = best.join(spelled, "words").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _per_task(texts: DataFrame, work: Callable[[Iterator[Words]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    return texts.mapInArrow(lambda batches: work(_taken_apart(batches)), schema)


def _taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = np.array([*batch.column(1).cast(pa.binary()).to_pylist(), None], object)[:-1]
        for lang in dict.fromkeys(langs):
            text = b"\n".join(texts[langs == lang]).translate(_LOWER)
            start = 0
            while start < len(text):
                end = (cut := _BREAK.search(text, start + CHUNK)) and cut.end() or len(text)
                yield _words(lang, text[start:end])
                start = end


def _words(lang: str, text: bytes) -> Words:
    codes = np.frombuffer(text, np.uint8)
    inside = _LETTERS[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(lang, text, starts, ends, np.zeros(0, np.uint64), starts)
    sizes, letters = ends - starts, np.flatnonzero(inside)
    place = letters - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), MIX_A))
    sums = np.add.reduceat(BYTE_VALUES[codes[letters]] * powers[place], np.cumsum(sizes) - sizes)
    name = np.frombuffer(lang.encode(), np.uint8)
    own = mix(np.array([np.sum(BYTE_VALUES[name] * np.cumprod(np.full(len(name), MIX_B)))], np.uint64))
    return Words(lang, text, starts, ends, mix(sums + sizes.astype(np.uint64)) ^ own, np.cumsum(_BREAKS[codes], dtype=np.int32)[starts])


def _word_counts(stretches: Iterator[Words]) -> Iterator[pa.RecordBatch]:
    for part in stretches:
        hashes, first, counts = np.unique(part.hashes, return_index=True, return_counts=True)
        spelled = [part.text[start:end] for start, end in zip(part.starts[first].tolist(), part.ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([part.lang] * len(hashes), pa.string()), hashes.view(np.int64), pa.array(spelled, pa.binary()),
                                          counts], names=["lang", "hash", "word", "n"])


def _filter(frequent: DataFrame, bit: Column) -> np.ndarray:
    """A bitmap of fixed size with the bits of all rows; at most 4,096 parts of 4 kB reach the driver."""
    spot = bit.bitwiseAND((1 << FILTER_BITS) - 1)
    parts = frequent.groupBy(F.shiftright(spot, 15).alias("part")).agg(F.bitmap_construct_agg(spot.bitwiseAND(32767)).alias("bits")).collect()
    out = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for part in parts:
        out[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    spots = (values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return bits[spots >> 3] >> (spots & 7).astype(np.uint8) & 1 == 1


def _candidates(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(words): the hashes of all phrases that can occur `least` times."""
    context = texts.sparkSession.sparkContext
    names = ["w0", "w1", "w2", "w3"]

    def gathered(runs: Callable[[Words], Iterator[tuple[np.ndarray, int]]]) -> DataFrame:
        """All runs (places, number of words) with their number of occurrences, if large enough."""
        def work(stretches: Iterator[Words]) -> Iterator[pa.RecordBatch]:
            for part in stretches:
                for places, size in runs(part):
                    columns = [part.hashes[places + at] for at in range(size)]
                    _, first, counts = np.unique(reduce(lambda key, column: mix(key * MIX_B + column), columns), return_index=True, return_counts=True)
                    columns = [column[first].view(np.int64) for column in columns] + [np.zeros(len(first), np.int64)] * (LONGEST - size)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(counts)], names=[*names, "n"])
        found = _per_task(texts, work, ", ".join(f"{name} long" for name in [*names, "n"]))
        return found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(*names)

    frequent_words = context.broadcast(_filter(words, F.col("hash")))

    def pairs_of(part: Words) -> Iterator[tuple[np.ndarray, int]]:
        known = _passes(frequent_words.value, part.hashes)
        yield np.flatnonzero(known[:-1] & known[1:] & (part.pieces[:-1] == part.pieces[1:])), 2

    pairs = written(gathered(pairs_of), "pairs")
    frequent_pairs = context.broadcast(_filter(pairs, F.shiftright("w0", 7).bitwiseXOR(F.col("w1"))))

    def runs_of(part: Words) -> Iterator[tuple[np.ndarray, int]]:
        known = _passes(frequent_pairs.value, part.hashes[:-1] >> np.uint64(7) ^ part.hashes[1:]) & (part.pieces[:-1] == part.pieces[1:])
        threes = known[:-1] & known[1:]
        yield np.flatnonzero(threes), 3
        yield np.flatnonzero(threes[:-1] & threes[1:]), 4

    return pairs.unionByName(gathered(runs_of)).select(F.array_remove(F.array(*names), 0).alias("words"))


def _occurrences(texts: DataFrame, candidates: DataFrame, trie_phrases: int) -> DataFrame:
    """(id, a): how often each of the candidates (id, words) occurs, counted by one trie after the other."""
    def build(group: pa.Table) -> pa.Table:
        lists = group.column("words").combine_chunks()
        phrases = np.zeros((group.num_rows, LONGEST), np.uint64)
        phrases[np.arange(LONGEST) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        trie = PhraseTrie.build(phrases)
        parts = [trie.words, trie.base, trie.check, trie.ends.astype(np.int64), group.column("id").to_numpy()]
        return pa.table({"trie": pa.array([0], pa.int32()), **{f"p{at}": pa.array([part.tobytes()], pa.binary()) for at, part in enumerate(parts)}})

    def counter(parts) -> Callable[[Iterator[Words]], Iterator[pa.RecordBatch]]:
        def work(stretches: Iterator[Words]) -> Iterator[pa.RecordBatch]:
            words, base, check, ends = (np.frombuffer(part, kind) for part, kind in zip(
                parts.value[:-1], (np.uint64, np.int32, np.int32, np.int64), strict=True))
            trie, counts = PhraseTrie(words, base, check, ends), np.zeros(len(base), np.int64)
            waiting = []
            for part in stretches:
                waiting += trie.visits(part.hashes, part.pieces, LONGEST)[1:]
                if sum(map(len, waiting)) > len(base):
                    counts += np.bincount(np.concatenate(waiting), minlength=len(base))
                    waiting = []
            if waiting:
                counts += np.bincount(np.concatenate(waiting), minlength=len(base))
            shards = np.pad(counts[ends], (0, -len(ends) % SHARD)).reshape(-1, SHARD)
            used = np.flatnonzero(shards.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([shards[at].tobytes() for at in used], pa.binary())], names=["shard", "counts"])
        return work

    def adder(parts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, sums = np.frombuffer(parts.value[-1], np.int64), {}
            for batch in batches:
                for shard, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    sums[shard] = sums.get(shard, 0) + np.frombuffer(counts, np.int64)
            for shard, counts in sums.items():
                own = ids[shard * SHARD:(shard + 1) * SHARD]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[:len(own)])], names=["id", "a"])
        return work

    n_tries = math.ceil(candidates.count() / trie_phrases)
    dealt = candidates.withColumn("trie", F.pmod(F.xxhash64("words"), F.lit(n_tries)).cast("int"))
    tries = written(dealt.groupBy("trie").applyInArrow(build, "trie int, " + ", ".join(f"p{at} binary" for at in range(5))), "tries") if n_tries else None
    found = []
    for row in tries.toLocalIterator() if n_tries else ():
        parts = texts.sparkSession.sparkContext.broadcast([bytes(part) for part in row[1:]])
        shards = _per_task(texts, counter(parts), "shard int, counts binary").repartition("shard")
        found.append(written(shards.mapInArrow(adder(parts), "id long, a long"), "counts"))
        parts.unpersist()
    return reduce(DataFrame.unionByName, found) if found else candidates.select("id", F.lit(0).cast("long").alias("a"))


def _scored(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Adds l, r and score of each phrase's weakest cut to (words, a)."""
    known = counts.unionByName(words.select(F.array("hash").alias("words"), F.col("n").alias("a")))
    known = known.select(F.col("words").alias("part"), F.col("a").alias("count"))
    cuts = counts.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    sides = cuts.select("words", "a", "cut", F.posexplode(F.array(F.slice("words", F.lit(1), F.col("cut")),
                                                                  F.slice("words", F.col("cut") + 1, F.lit(LONGEST)))).alias("side", "part"))
    both = sides.join(known, "part").groupBy("words", "a", "cut").agg(
        *[F.max(F.when(F.col("side") == side, F.col("count"))).alias(name) for side, name in enumerate("lr")])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return both.groupBy("words", "a").agg(weakest).select("words", "a", "weakest.l", "weakest.r", "weakest.score")


def _without_fragments(phrases: DataFrame) -> DataFrame:
    """Leaves out phrases that mostly occur within one longer phrase."""
    size = F.size("words")
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    around = phrases.where(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    return phrases.join(around, "words", "left").where("longer is null or 100 * longer < 80 * a").drop("longer")
