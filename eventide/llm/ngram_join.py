"""Links texts with nearly equal word shingles, by prefix filters under several token orders.

Sort the shingles of all texts by one global order.  Two sets that are similar
enough must then share a shingle among the first few of each.  That holds for
every order, so a pair has to pass the filter under three of them before it is
verified: rare shingles first, with three ways to break ties.

Large groups of near copies would still give all their pairs.  So each shingle
first ties its texts to the most typical text that has it, and the components
of the verified ties are found.  Only pairs that lie in different components
are then listed in full; no link that could join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventide.llm.components import connected_components, small_everywhere, written
from eventide.llm.text import join_hashes, mix, word_hashes

SHINGLE = 3
#: Similarity in hundredths.
PERCENT = 90
#: Slots of the frequency sketch, and how many blocks it is summed up in.
SLOTS, BLOCKS = 1 << 20, 64
BATCH_CHARS = 4 << 20
#: Bits of a set's parity sketch, kept in longs.
PARITY = 512
PARITIES = [f"parity{i}" for i in range(PARITY // 64)]
#: Texts in a block, about; a task holds two blocks.
BLOCK_TEXTS = 1000


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z in lower case.  Fewer words than `size` are one shingle."""
    hashes, number, _ = word_hashes([(text or "").encode("utf-8", "replace").lower() for text in texts])
    cuts = np.searchsorted(number, np.arange(len(texts) + 1))
    joined = join_hashes(hashes, size)
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end - start >= size:
            yield np.unique(joined[start:end - size + 1])
        else:
            yield join_hashes(hashes[start:end], int(end - start)) if end > start else np.zeros(0, np.uint64)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= BATCH_CHARS or i == len(texts) - 1:
                yield ids[start:i + 1], texts[start:i + 1]
                start, size = i + 1, 0


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts have the shingles of each slot: a sketch of fixed size over all rows of (id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for _, texts in _text_batches(batches):
            found = np.concatenate(list(shingle_sets(texts, size)))
            total += np.bincount((found % SLOTS).astype(np.int64), minlength=SLOTS)
        parts = [part.astype(np.int64).tobytes() for part in total.reshape(BLOCKS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                         ["block", "counts"])

    kind = "block int, counts binary"
    rows = docs.mapInArrow(count, kind).repartition(BLOCKS, "block").mapInArrow(add, kind).collect()
    out = np.zeros((BLOCKS, SLOTS // BLOCKS), np.int64)
    for row in rows:
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: its set's size and print, how typical it is, and its prefixes under three orders; the last two in 32 bits a token."""
    counts = shingle_frequencies(docs, size)
    classes = docs.sparkSession.sparkContext.broadcast(np.log2(counts + 1).astype(np.float16))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _text_batches(batches):
            rows = []
            for found in shingle_sets(texts, size):
                n = len(found)
                length = n - -(-percent * n // 100) + 1 if n else 0
                common = classes.value[(found % SLOTS).astype(np.int64)]
                rank = np.round(common * 2).astype(np.uint64) << np.uint64(58)
                prefixes = []
                for order in range(3):
                    key = rank | mix(found + np.uint64(order)) >> np.uint64(6)
                    prefixes.append(found[np.argpartition(key, length - 1)[:length]] if length < n else found)
                others = [np.unique(mix(prefix).astype(np.uint32)).view(np.int32) for prefix in prefixes[1:]]
                prints = (int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64))) if n else (0, 0)
                odd = np.packbits(np.bincount((found >> np.uint64(40)).astype(np.int64) % PARITY, minlength=PARITY) & 1)
                rows.append((n, *prints, float(common.astype(np.float32).mean()) if n else 0.0, prefixes[0].view(np.int64), *others, *odd.view(np.int64)))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2, *[pa.int64()] * len(PARITIES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["id", "n", "print1", "print2", "typical", "prefix", "prefix2", "prefix3", *PARITIES])

    return docs.mapInArrow(profile, "id long, n long, print1 long, print2 long, typical float, prefix array<long>, "
                                    "prefix2 array<int>, prefix3 array<int>, " + ", ".join(f"{name} long" for name in PARITIES))


TRAITS = ["n", *PARITIES]


def _plausible(percent: int) -> str:
    """Whether texts with TRAITS `x_a` and `x_b` can overlap enough.

    Each shingle that only one set has flips one bit of its parity sketch, so
    the bits that differ are never more than the shingles that differ.
    """
    differ = " + ".join(f"bit_count({name}_a ^ {name}_b)" for name in PARITIES)
    return f"""100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)
        and {100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)"""


def _side(frame: DataFrame, side: str, *more: str | Column) -> DataFrame:
    return frame.select(*more, F.col("id").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in TRAITS])


def _in_all_orders(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those (a, b) pairs that share a prefix token under the other two orders as well."""
    for side in "ab":
        pairs = pairs.join(firsts.select(F.col("id").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in ("prefix2", "prefix3")]), side)
    return pairs.where(F.arrays_overlap("prefix2_a", "prefix2_b") & F.arrays_overlap("prefix3_a", "prefix3_b")).select("a", "b")


def verify_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those (a, b) pairs of ids whose texts are similar enough, from the texts themselves.

    Texts that hang together over candidate pairs are checked in one place, so
    that each travels and is hashed once.  Where more than BLOCK_TEXTS hang
    together, they fall into blocks, and the pairs between two blocks are
    checked together.
    """
    def check(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for ids, part in _text_batches(iter(texts.select(["id", "text"]).to_batches())):
            sets.update(zip(ids, shingle_sets(part, size), strict=True))
        kept = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            x, y = sets[a], sets[b]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(len(x) > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
        return pairs.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = written(pairs, "pairs")
    parts = connected_components(pairs)
    bins = parts.count() // BLOCK_TEXTS + 1
    blocks = parts.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    place = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins)) - bins)
    places = written(parts.join(blocks, "component").select("node", place.alias("place"), F.pmod(F.xxhash64("node"), "blocks").alias("block")), "places")
    pairs = pairs.join(places.select(F.col("node").alias("a"), "place", F.col("block").alias("block_a")), "a") \
        .join(places.select(F.col("node").alias("b"), F.col("block").alias("block_b")), "b")
    needed = pairs.select(F.col("place").alias("at"), F.col("block_a").alias("row"), F.col("block_b").alias("column"), F.explode(F.array("a", "b")).alias("id"))
    texts = docs.join(small_everywhere(written(needed.distinct(), "needed")), "id").groupBy("at", "row", "column")
    return pairs.groupBy("place", "block_a", "block_b").cogroup(texts).applyInArrow(check, "a long, b long")


def similar_texts(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per (doc_id, text) row: doc_id, n_shingles and component_id, the smallest doc_id reachable over similar texts.

    Null and blank texts have no shingles and are linked with nothing.  Rows
    that repeat a doc_id count as one document; a null doc_id is left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    profiles = written(_profiles(docs, size, percent), "profiles")
    keys = ["n", "print1", "print2"]
    sets = profiles.where("n > 0").groupBy(*keys).agg(F.min("id").alias("set"))
    # A text's key sorts by how typical it is; should two texts share one, they only get more candidates.
    key = F.shiftleft((F.col("typical") * 16).cast("long"), 53) + F.shiftrightunsigned(F.xxhash64("id"), 11)
    firsts = written(profiles.where("n > 0").join(sets.select(F.col("set").alias("id")), "id", "left_semi")
                     .withColumn("key", key), "firsts")
    tokens = firsts.select("key", F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.count("*").alias("texts"), F.max("key").alias("hub")).where("texts > 1").drop("texts")
    shared = written(tokens.join(hubs, "token"), "tokens")
    ties = (shared.where("key <> hub").select("key", "hub").distinct()
            .join(_side(firsts, "a", "key"), "key").join(_side(firsts, "b", F.col("key").alias("hub")), "hub")
            .where(_plausible(percent)).select("a", "b"))
    linked = written(verify_pairs(_in_all_orders(ties, firsts), docs, size, percent), "links")

    parts = connected_components(linked)
    details = firsts.select("key", "id", *TRAITS).join(parts.withColumnRenamed("node", "id"), "id", "left")
    placed = shared.join(details.withColumn("part", F.coalesce("component", "id")), "key")
    open_tokens = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    rest = placed.where("key <> hub").join(open_tokens, "token")
    crossing = (_side(rest, "a", "token", F.col("part").alias("part_a")).join(_side(rest, "b", "token", F.col("part").alias("part_b")), "token")
                .where("a < b and part_a <> part_b and " + _plausible(percent)).select("a", "b").distinct())
    links = linked.unionByName(verify_pairs(_in_all_orders(crossing, firsts), docs, size, percent))

    parts = connected_components(links)
    found = sets.join(parts, F.col("set") == F.col("node"), "left").select(*keys, F.coalesce("component", "set").alias("component_id"))
    return profiles.join(found, keys, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")).distinct()
