"""Phrase mining against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm.phrase_trie import PhraseTrie
from eventide.llm.phrases import corpus_phrases


def plain_phrases(rows, least, top):
    """All phrases by the definition: (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        around = Counter()
        for phrase, a in frequent.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    around[phrase[i:i + k]] = max(around[phrase[i:i + k]], a)
        ranked = []
        for phrase, a in frequent.items():
            if 100 * around[phrase] < 80 * a:
                score, k = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_texts():
    chosen = random.Random(3)
    words = ["New", "york", "the", "cat", "sat", "on", "mat", "ÄÖ", "É", "x" * 300, "10%", "a-b"]
    prose = [" ".join(chosen.choice(words) + chosen.choice(["", "", "", ",", ". ", "\t", "\r\n"]) for _ in range(chosen.randint(1, 60))) for _ in range(150)]
    texts = [None, "", " \t\n", "the", "once upon a time " * 40, "the the the the the " * 9, *prose, prose[0], prose[0], " ".join(prose)]
    return [(text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("top", "trie_phrases"), [(2000, 1 << 20), (15, 60)])
def test_phrases_equal_plain_counts_also_over_many_tries(spark, top, trie_phrases):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "text string, lang string, hash long").repartition(3)
    found = corpus_phrases(docs, least=8, top=top, trie_phrases=trie_phrases)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 8, top)


def test_no_texts_have_no_phrases(spark):
    assert corpus_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_trie_reaches_exactly_its_phrases():
    random_words = np.random.default_rng(2).integers(1, 1 << 63, 400, np.uint64)
    chosen = np.random.default_rng(4)
    phrases = {tuple(chosen.choice(random_words[:300], chosen.integers(2, 5))) for _ in range(5000)}
    phrases |= {(random_words[0], word) for word in random_words[:300]}
    rows = np.array([[*phrase, *[0] * (4 - len(phrase))] for phrase in phrases], np.uint64)
    trie = PhraseTrie.build(rows)
    assert len(set(trie.ends.tolist())) == len(phrases)
    text = np.concatenate([rows[rows > 0], random_words])
    pieces = np.arange(len(text)) // 7
    hits = Counter(np.concatenate(trie.visits(text, pieces, 4)).tolist())
    expected = Counter(tuple(text[i:i + k]) for i in range(len(text)) for k in (2, 3, 4)
                       if i + k <= len(text) and pieces[i] == pieces[i + k - 1])
    ends = dict(zip(map(lambda row: tuple(row[row > 0]), rows), trie.ends.tolist(), strict=True))
    assert all(hits[ends[phrase]] == expected[phrase] for phrase in phrases)
