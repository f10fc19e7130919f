"""Removes long byte strings that an earlier document already has.

Comparing every string with every other would need one index of the whole
corpus.  Instead equal strings are made to meet, in two steps.

First each text is cut into chunks where its own bytes say so.  A chunk that a
smaller doc_id has too goes as a whole, and takes no further part: the first
document with a string never loses it this way, so later ones still find it.

Each other window of LENGTH bytes is filed under its anchor, the smallest hash
of the short strings inside it, so equal windows always meet.  Anchors that
only one document has are dropped early.  The windows of the rest are sorted
like the suffixes of an index, which puts equal ones side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eventide.llm.components import written
from eventide.llm.text import BYTE_VALUES, MIX_A, mix

LENGTH, ANCHOR = 50, 16
#: Bytes between the cuts of a text, on average.
CHUNK = 256
#: Windows kept together in one row, at most.
ROW_WINDOWS = 64
#: The filter of shared anchors is a bit array of 32 MB at every input size; when it fills up, more rows pass.
BUCKET_BITS, FILTER_BITS = 8, 28
#: Bytes and rows that a task handles at a time.
BATCH_BYTES, BATCH_ROWS = 1 << 20, 512
SPANS = "doc_id long, begin long, end long"


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, where each begins, all bytes, chunks to leave out) of about BATCH_BYTES at a time.

    The chunks are (begin, end) pairs that a third column may list.
    """
    for batch in _small(batches):
        ids, texts = batch.column(0).to_pylist(), [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
        copied = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * len(ids)
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BATCH_BYTES or i == len(texts) - 1:
                part = texts[start:i + 1]
                begins = np.cumsum([0, *map(len, part)])
                chunks = [(at + span["begin"], at + span["end"]) for at, spans in zip(begins.tolist(), copied[start:i + 1], strict=False)
                          for span in spans or ()]
                yield np.array(ids[start:i + 1], np.int64), begins, np.frombuffer(b"".join(part), np.uint8), np.array(chunks, np.int64).reshape(-1, 2)
                start, size = i + 1, 0


def _hashes(data: np.ndarray) -> np.ndarray:
    """Of the string of ANCHOR bytes at each place."""
    hashes, power, size = BYTE_VALUES[data], int(MIX_A), 1
    while size < ANCHOR:  # of strings of 1, 2, 4, 8 and 16 bytes
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        power, size = power * power % (1 << 64), size * 2
    return mix(hashes)


def _copied_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end) of the chunks that a smaller doc_id has too.

    A chunk reaches LENGTH - 1 bytes into the next, so that each window lies in one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, begins, data, _ in _batches(batches):
            full = np.flatnonzero(np.diff(begins) >= LENGTH)
            if not len(full):
                continue
            hashes = _hashes(data)
            at = np.flatnonzero(hashes < np.uint64((1 << 64) // CHUNK))
            at = at[(at == 0) | (hashes[at] != hashes[at - 1])]  # not at each byte of a run of blanks
            at = at[at + LENGTH <= begins[np.searchsorted(begins, at, "right")]]
            at = np.union1d(at, begins[full])
            number = np.searchsorted(begins, at, "right") - 1
            end = np.minimum(np.append(at[1:], len(data)) + LENGTH - 1, begins[number + 1])
            whole = data.tobytes()
            digests = [blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(at.tolist(), end.tolist(), strict=True)]
            again = _later_copies(digests, ids[number])
            begin, end = at - begins[number], end - begins[number]
            for i in np.flatnonzero(again).tolist():  # known already, so these need not meet others
                digests[i] = b"%d:%d" % (ids[number[i]], begin[i])
            yield pa.RecordBatch.from_arrays([pa.array(ids[number]), pa.array(begin), pa.array(end), pa.array(digests, pa.binary()), pa.array(again)],
                                             ["doc_id", "begin", "end", "digest", "again"])

    first = F.min("doc_id").over(Window.partitionBy("digest"))
    chunks = docs.mapInArrow(cut, f"{SPANS}, digest binary, again boolean").withColumn("first", first)
    return chunks.where("again or doc_id > first").select("doc_id", "begin", "end")


def _later_copies(strings: list[bytes], doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document among `doc` has the same string."""
    least: dict[bytes, int] = {}
    for string, own in zip(strings, doc.tolist(), strict=True):
        if least.setdefault(string, own) > own:
            least[string] = own
    return np.array([least[string] for string in strings], np.int64) < doc


def _runs(begins: np.ndarray, data: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows, document number) of neighbouring windows with one anchor, outside of `chunks`."""
    nothing = np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    if len(data) < LENGTH:
        return nothing
    least, size, reach = _hashes(data), 1, LENGTH - ANCHOR + 1
    while 2 * size <= reach:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:len(least) - (reach - size)], least[reach - size:])
    at = np.arange(len(least))
    number = np.searchsorted(begins, at, "right") - 1
    valid = at + LENGTH <= begins[number + 1]
    if len(chunks):
        inside = np.zeros(len(data) + 1, np.int64)
        np.add.at(inside, chunks[:, 0], 1)
        np.add.at(inside, chunks[:, 1] - LENGTH + 1, -1)
        valid &= np.cumsum(inside)[:len(at)] == 0
    at, least, number = at[valid], least[valid], number[valid]
    if not len(at):
        return nothing
    new = np.append(True, (least[1:] != least[:-1]) | (np.diff(at) > 1) | (number[1:] != number[:-1])
                    | ((at[1:] - begins[number[1:]]) % ROW_WINDOWS == 0))
    first = np.flatnonzero(new)
    return least[first], at[first], np.diff(np.append(first, len(at))), number[first]


def _shared_anchors(docs: DataFrame) -> np.ndarray:
    """A bit for each anchor slot that more than one document uses."""
    buckets, slots = 1 << BUCKET_BITS, 1 << (FILTER_BITS - BUCKET_BITS)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, begins, data, chunks in _batches(batches):
            anchors, _, _, number = _runs(begins, data, chunks)
            order = np.lexsort((number, anchors))
            anchors, number = anchors[order], number[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (number[1:] != number[:-1]))[:len(anchors)]
            anchors = anchors[new]
            anchors = anchors[np.append([True, True], anchors[2:] != anchors[:-2])[:len(anchors)]]  # two of each are enough
            cuts = np.searchsorted(anchors >> np.uint64(64 - BUCKET_BITS), np.arange(buckets + 1))
            rest = (anchors >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)  # the 32 bits after those of the bucket
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([rest[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)])],
                ["bucket", "anchors"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, anchors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts.setdefault(bucket, []).append(anchors)
        for bucket, blobs in parts.items():
            anchors = np.sort(np.frombuffer(b"".join(blobs), np.uint32))
            shared = anchors[1:][anchors[1:] == anchors[:-1]]
            bits = np.zeros(slots, bool)
            bits[shared >> np.uint32(32 - FILTER_BITS + BUCKET_BITS)] = True
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["bucket", "anchors"])

    kind = "bucket int, anchors binary"
    out = np.zeros((buckets, slots // 8), np.uint8)
    for row in docs.mapInArrow(collect, kind).repartition(buckets, "bucket").mapInArrow(find, kind).collect():
        out[row["bucket"]] = np.frombuffer(row["anchors"], np.uint8)
    return out.reshape(-1)


def _earlier(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """The (doc_id, begin, end) byte spans of windows that a smaller doc_id has too; rows hold whole groups of an anchor."""
    sizes = np.array([len(text) - LENGTH + 1 for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
    row = np.repeat(np.arange(len(texts)), sizes)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begins[row] + inner].copy().view(f"S{LENGTH}")[:, 0]
    order = np.argsort(windows)
    new = np.flatnonzero(np.append(True, windows[order[1:]] != windows[order[:-1]]))
    least = np.repeat(np.minimum.reduceat(doc[row[order]], new), np.diff(np.append(new, len(order))))
    again = np.zeros(len(row), bool)
    again[order] = doc[row[order]] > least
    hit = np.flatnonzero(again)
    if not len(hit):
        hit = first = last = np.zeros(0, np.int64)
    else:
        gap = np.flatnonzero((np.diff(hit) > 1) | (np.diff(row[hit]) > 0))
        first, last = hit[np.append(0, gap + 1)], hit[np.append(gap, len(hit) - 1)]
    spans = (doc[row[first]], start[row[first]] + inner[first], start[row[first]] + inner[last] + LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["doc_id", "begin", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end) spans of bytes, which may overlap, that repeat a smaller doc_id's."""
    copied = written(_copied_chunks(docs), "copied-chunks")
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, begins, data, chunks in _batches(batches):
            anchors, first, windows, number = _runs(begins, data, chunks)
            slot = (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            kept = (shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
            anchors, first, windows, number = anchors[kept], first[kept], windows[kept], number[kept]
            whole, last = data.tobytes(), first + windows + LENGTH - 1
            texts = [whole[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            again = _later_copies(texts, ids[number])
            # Repeats within the batch are known already.  They travel as spans without bytes, dealt by document.
            known = np.flatnonzero(again)
            joined = np.append(False, (number[known[1:]] == number[known[:-1]]) & (first[known[1:]] <= last[known[:-1]]))[:len(known)]
            heads = known[~joined]
            tails = known[np.append(~joined[1:], True)[:len(known)]]
            new = np.flatnonzero(~again)
            at, end = np.append(new, heads), np.append(last[new], last[tails])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(anchors[new], mix(ids[number[heads]].view(np.uint64))).view(np.int64)), pa.array(ids[number[at]]),
                 pa.array(first[at] - begins[number[at]]), pa.array(end - begins[number[at]]),
                 pa.array([texts[i] for i in new.tolist()] + [None] * len(heads), pa.binary())], ["anchor", "doc_id", "begin", "end", "bytes"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch.column(4).is_null()
            yield batch.filter(known).select(["doc_id", "begin", "end"])
            batch = batch.filter(batch.column(4).is_valid())
            anchors = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if cut or (waiting and len(anchors) and waiting[-1].column(0)[-1].as_py() != anchors[0]):
                waiting.append(batch.slice(0, cut))
                yield from matched(waiting)
                waiting = []
            if len(anchors):
                waiting.append(batch.slice(cut))
        yield from matched(waiting)

    def matched(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if batches else None
        if table is not None and table.num_rows:
            yield _earlier(*(table.column(i).to_numpy() for i in (1, 2)), table.column(4).to_pylist())

    left_out = copied.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("copied"))
    met = docs.join(left_out, "doc_id", "left").select("doc_id", "text", "copied").mapInArrow(rows, f"anchor long, {SPANS}, bytes binary")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(match, SPANS).unionByName(copied)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per (doc_id, text) row: doc_id, n_bytes, kept (the remaining bytes) and spans (the removed runs).

    A doc_id names one document; rows without one are left out.  Null texts
    are empty.  Spans count bytes of UTF-8 and may cut a character.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            kept, spans, sizes = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, runs, parts, last = (text or "").encode("utf-8", "surrogatepass"), [], [], 0
                for span in found or ():
                    if runs and span["begin"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                for run in runs:
                    parts.append(data[last:run["begin"]])
                    last = run["end"]
                kept.append(b"".join([*parts, data[last:]]))
                spans.append(runs)
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                                             ["doc_id", "n_bytes", "kept", "spans"])

    return docs.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>")
