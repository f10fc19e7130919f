"""Finds credentials in texts through a trigram index.

Each rule's expression is turned into a Boolean query over trigrams that any
match must contain.  Every batch of texts gets an inverted index of just the
trigrams that the queries mention; intersecting and joining its postings gives
the few texts on which a rule's expression has to run.  A rule without
mandatory trigrams runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: A query is None (any text), or a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[bytes]] | None
#: Characters of text that are indexed at once.
BATCH_CHARS = 4 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  `group` is the part whose length must reach `least` for a match to count."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Formats that providers publish for their keys, and two general ones.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+]*://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(items, limit: int = 64) -> set[str] | None:
    """The strings that a sequence can match in full, if they are few; else None."""
    found = {""}
    for code, value in items:
        if code is codes.LITERAL:
            options = {chr(value)}
        elif code is codes.IN and all(kind is codes.LITERAL for kind, _ in value):
            options = {chr(letter) for _, letter in value}
        elif code is codes.SUBPATTERN:
            options = _strings(value[3], limit)
        elif code is codes.BRANCH:
            parts = [_strings(branch, limit) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif code is codes.MAX_REPEAT and value[1] is not codes.MAXREPEAT and value[1] <= 2:
            once = _strings(value[2], limit)
            options = None if once is None else {"".join([x] * n) for x in once for n in range(value[0], value[1] + 1)}
        else:
            options = None
        if options is None or len(found) * len(options) > limit:
            return None
        found = {left + right for left in found for right in options}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of `pattern` contains.

    Neighbouring parts that can only match a few strings are joined; each of
    their strings is an alternative.  The run with the best worst case is the
    query, so one mandatory run decides, wherever it stands.
    """
    runs: list[set[str]] = []
    run: list = []
    for item in [*parser.parse(pattern), None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        runs.append(_strings(run))
        run = [item] if item is not None and _strings([item]) is not None else []
    best: Query = None
    for strings in runs:
        if min(map(len, strings)) >= 3:
            query = frozenset(frozenset(text.lower().encode()[i:i + 3] for i in range(len(text.encode()) - 2)) for text in strings)
            if best is None or min(map(len, query)) > min(map(len, best)):
                best = query
    return best


def _postings(texts: list[str], trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each of `trigrams`, which of `texts` contain it in any ASCII case."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    joined = np.frombuffer(b"\0\0".join(encoded).lower(), np.uint8)
    ends = np.cumsum([len(text) + 2 for text in encoded])
    table = np.zeros(1 << 24, np.min_scalar_type(len(trigrams)))
    for number, gram in enumerate(trigrams, 1):
        table[int.from_bytes(gram, "big")] = number
    wide = joined.astype(np.uint32)
    keys = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
    marks = table[keys]
    at = np.flatnonzero(marks)
    found = np.zeros((len(trigrams) + 1, len(texts)), bool)
    found[marks[at], np.searchsorted(ends, at, "right")] = True
    return {gram: found[number] for number, gram in enumerate(trigrams, 1)}


def _candidates(query: Query, postings: dict[bytes, np.ndarray], count: int) -> np.ndarray:
    if query is None:
        return np.arange(count)
    hits = np.zeros(count, bool)
    for needed in query:
        hits |= np.logical_and.reduce([postings[gram] for gram in needed])
    return np.flatnonzero(hits)


def find_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """The (start, end, kind) of secrets in each text, by start and then by the rules' order."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = _postings(texts, sorted({gram for query in queries for needed in query or () for gram in needed}))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = rule.compiled().finditer
        for at in _candidates(query, postings, len(texts)):
            for match in search(texts[at]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[at].append((match.start(), order, match.end()))
    return [[(start, end, rules[order].kind) for start, order, end in sorted(spans)] for spans in found]


def in_batches(texts: list[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Cuts a list where the texts so far reach `chars`; one very long text is a batch of its own."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with `secrets`: an array of (start, end, kind), positions in code points, end exclusive.

    Null and empty texts have none.  A column named `secrets` is replaced.
    """
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts = series.fillna("").tolist()
            yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in spans]
                             for batch in in_batches(texts) for spans in find_secrets(batch, rules)], dtype=object)
    return docs.withColumn("secrets", scan(F.col(text)))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with each secret in `text` replaced by `[kind]`; overlapping secrets become one mask."""
    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            out = []
            for batch in in_batches(series.fillna("").tolist()):
                for value, spans in zip(batch, find_secrets(batch, rules), strict=True):
                    parts, last = [], 0
                    for start, end, kind in spans:
                        if start >= last:
                            parts += [value[last:start], f"[{kind}]"]
                        last = max(last, end)
                    out.append("".join([*parts, value[last:]]))
            yield pd.Series(out, dtype=object).where(series.notna().to_numpy(), None)
    return docs.withColumn(text, mask(F.col(text)))
