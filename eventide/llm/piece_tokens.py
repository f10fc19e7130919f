"""Encodes texts into the pieces of a SentencePiece BPE model, and back.

A batch's new words are joined into one text and indexed by a suffix array.
Binary search for every piece gives a range of suffixes: all places where it
occurs.  These edges, filed by position and length, are then relaxed: in each
round every word takes its best edge that joins two neighbouring symbols,
until none is left.  That is the order in which byte-pair merges apply, so the
result equals the model's own.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: The model's mark for a space.
SPACE = "▁"
#: Bytes of new words indexed at once, words kept per task, and characters of text handled at once.
INDEX_BYTES, KEPT_WORDS, BATCH_CHARS = 1 << 18, 400_000, 4 << 20
#: Longer words are merged one by one with a heap, as rounds over them would take quadratic time.
LONG_WORD = 256
NONE = np.iinfo(np.int64).max
_WORDS = re.compile(" *[^ ]+| +")


class PieceCoder:
    """The pieces of a model file, which needs byte pieces and no normalisation beyond marking spaces."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.first_byte = source.piece_to_id("<0x00>")
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        pieces = {i: source.id_to_piece(i).replace(SPACE, " ").encode() for i in plain}
        self.bytes_of = [pieces.get(i, b"") for i in ids]
        self.bytes_of[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.width = max(map(len, pieces.values()))
        order = sorted(plain, key=lambda i: pieces[i])
        self.needles = np.array([pieces[i] for i in order], f"S{self.width}")
        self.needle_ends = np.array([pieces[i].ljust(self.width, b"\xff") for i in order], f"S{self.width}")
        self.needle_ids = np.array(order, np.int32)
        self.needle_sizes = np.array([len(pieces[i]) for i in order])
        self.rank = np.full(len(ids) + 1, NONE)  # the last stands for "no piece"
        self.rank[sorted(plain, key=lambda i: (-source.get_score(i), i))] = np.arange(len(plain))
        self.known: dict[str, bytes] = {}

    def _edges(self, text: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The piece at (position, length), or -1, for all pieces that occur in `text`."""
        padded = np.concatenate([text, np.zeros(self.width, np.uint8)])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[chars]).view(f"S{self.width}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.needles), np.searchsorted(suffixes, self.needle_ends, "right")
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        edges = np.full((len(text) + 1) * (self.width + 1), -1, np.int32)
        edges[chars[order[at]] * (self.width + 1) + self.needle_sizes[which]] = self.needle_ids[which]
        return edges

    def _relax(self, edges: np.ndarray, start: np.ndarray, end: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols (start, end) of all words until no edge joins two neighbours."""
        done = []
        while len(start):
            size = end[1:] - start[:-1]
            fits = (word[1:] == word[:-1]) & (size <= self.width)
            joined = edges[start[:-1] * (self.width + 1) + np.where(fits, size, 0)]
            value = np.append(self.rank[joined], NONE)
            value[value != NONE] = (value[value != NONE] << 32) + np.flatnonzero(value != NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(value, first)
            active = np.repeat(best != NONE, np.diff(np.append(first, len(start))))
            done.append((start[~active], end[~active]))
            left = best[best != NONE] & 0xFFFFFFFF
            end[left] = end[left + 1]
            active[left + 1] = False
            start, end, word = start[active], end[active], word[active]
        starts, ends = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(starts)
        return starts[order], ends[order]

    def _relax_long(self, edges: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for a single long word, with a heap of its edges."""
        count, row = len(start), self.width + 1
        after, before, ends = list(range(1, count + 1)), list(range(-1, count - 1)), end.tolist()
        starts, alive, heap = start.tolist(), [True] * count, []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else count
            if right < count and ends[right] - starts[left] <= self.width:
                rank = int(self.rank[edges[starts[left] * row + ends[right] - starts[left]]])
                if rank != NONE:
                    heapq.heappush(heap, (rank, left, right, ends[right]))

        for left in range(count):
            offer(left)
        while heap:
            _, left, right, stop = heapq.heappop(heap)
            if alive[left] and alive[right] and after[left] == right and ends[right] == stop:
                ends[left], alive[right], after[left] = stop, False, after[right]
                if after[right] < count:
                    before[after[right]] = left
                offer(left)
                offer(before[left])
        kept = np.flatnonzero(alive)
        return start[kept], np.array(ends)[kept]

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new words, as bytes of int32 values, to `known`."""
        encoded = [word.encode("utf-8", "replace") for word in words]
        text = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
        sizes = np.array([len(word) for word in encoded])
        begins = np.cumsum(sizes + 1) - sizes - 1
        chars = np.flatnonzero((text & 0xC0) != 0x80)
        word = np.searchsorted(begins, chars, "right") - 1
        edges = self._edges(text, chars)
        inside = chars < begins[word] + sizes[word]
        stops = np.append(chars[1:], len(text))[inside]
        chars, word = chars[inside], word[inside]
        long = sizes[word] > LONG_WORD
        parts = [self._relax(edges, chars[~long], stops[~long], word[~long])]
        for number in np.flatnonzero(sizes > LONG_WORD):
            parts.append(self._relax_long(edges, chars[word == number], stops[word == number]))
        start, end = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(start)
        start, end = start[order], end[order]
        ids = np.where(end - start <= self.width, edges[start * (self.width + 1) + np.minimum(end - start, self.width)], -1)
        repeats = np.where(ids < 0, end - start, 1)  # characters without a piece are spelt in bytes
        out = np.repeat(ids, repeats)
        at = np.repeat(start, repeats) + np.arange(len(out)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        out = np.where(out < 0, text[at].astype(np.int32) + self.first_byte, out).astype(np.int32).tobytes()
        cuts = 4 * np.append(0, np.cumsum(repeats))[np.append(np.searchsorted(start, begins), len(start))]
        self.known.update((word, out[a:b]) for word, a, b in zip(words, cuts.tolist(), cuts[1:].tolist(), strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of int32 values."""
        split = [_WORDS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new, size = [], 0
        for word in {word for words in split for word in words}.difference(self.known):
            new.append(word)
            size += len(word) + 1
            if size >= INDEX_BYTES:
                self._learn(new)
                new, size = [], 0
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding puts in front goes."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def coder_for(model: bytes) -> PieceCoder:
    """One coder per Python worker, so that its known words serve the next tasks too."""
    return PieceCoder(model)


def _batches(column: pa.Array) -> Iterator[list[str]]:
    texts = ["" if text is None else text for text in column.to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS or i == len(texts) - 1:
            yield texts[start:i + 1]
            start, size = i + 1, 0


def _add_column(frame: DataFrame, source: str, name: str, kind, make) -> DataFrame:
    """`frame` with column `name`, made from batches of `source` in Arrow form."""
    frame = frame.drop(name) if name != source else frame
    kept = [field for field in frame.schema.fields if field.name != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch.column(batch.schema.get_field_index(source)))
            columns = [batch.column(batch.schema.get_field_index(field.name)) for field in kept]
            yield pa.RecordBatch.from_arrays([*columns, made], [*[field.name for field in kept], name])
    return frame.mapInArrow(run, StructType([*kept, StructField(name, kind)]))


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with `ids`, the piece ids of `text`; null and empty texts have none.

    `model` holds the bytes of the model file.  A column named `ids` is replaced.
    The model's space mark counts as a space, as it does for the model itself.
    """
    def make(column: pa.Array) -> pa.Array:
        encoded = [value for batch in _batches(column) for value in coder_for(model).encode(batch)]
        offsets = np.append(0, np.cumsum([len(value) // 4 for value in encoded])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
    return _add_column(docs, text, ids, ArrayType(IntegerType()), make)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """`docs` with `text`, spelt from piece ids; no ids give an empty text.  A column named `text` is replaced."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield series.map(lambda value: "" if value is None else coder_for(model).decode(np.asarray(value)))
    return docs.withColumn(text, decode(F.col(ids)))
