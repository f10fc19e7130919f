"""The corpus operators on small made-up texts, against plain formulations."""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (components, decontamination, jobs, long_repeats, main_text, ngram_join, paragraph_dedup, piece_tokens,
                          quality, secret_scan, toxicity, url_filter)
from eventide.llm.text import mix, word_hashes

SCHEMA = "doc_id long, text string, lang string"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdeiorst") for _ in range(RANDOM.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Null, empty, blank and short texts, exact and near copies, a shared passage and a repetitive text."""
    base, passage = [prose(120) for _ in range(12)], prose(70)
    near = base[0].split()
    near[50] = "changed"
    texts = [None, "", " \n\t ", "one", "one", "Two words", *base, base[1], base[1], " ".join(near), base[2] + "\n" + passage,
             passage + "\n" + base[3], "so it goes " * 60, "ÄÖ é " + prose(30), prose(3000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, text, None) for i, text in corpus], SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def test_contamination_marks_every_word_of_benchmark_windows(spark, docs, corpus):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)) for i, text in corpus}
    items = [(1, " ".join(words[6][20:45]).upper()), (10, "Two-words"), (2, None), (3, "?!"), (None, " ".join(words[7][:10]))]
    expected = {}
    for i, own in words.items():
        hit, found = set(), set()
        for item, text in items:
            parts = re.findall(r"[a-z0-9]+", lowered(text))
            size = min(10, len(parts))
            for a in range(len(parts) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == parts[a:a + size]:
                        hit |= set(range(b, b + size))
                        found |= {str(item)} if item is not None else set()
        expected[i] = (len(own), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == expected
    kept = decontamination.drop_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, value in expected.items() if not value[1]}
    assert kept.columns == docs.columns
    assert decontamination.find_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_urls_follow_the_longest_host_rule_and_then_word_rules(spark):
    cases = {"http://a.example.net/en/x": ("example.net/en/", "allow"), "HTTP://A.Example.NET/de/x?y": ("net/", "block"),
             "https://notexample.com/de/": (None, "allow"), "https://example.com/de/1#x": ("example.com/de/", "block"),
             "http://x.org/fr/": ("org/fr/", "allow"), "http://free-bets.example.com/": ("*bets*", "block"),
             "http://alphabets.example.com/": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == cases


def test_quality_ledger_counts_repeats_and_ablates_by_bits(docs, corpus):
    ledger = quality.quality_ledger(docs).persist()
    for row in ledger.collect():
        text = dict(corpus)[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    rejected = {r.rule: r.rejected for r in quality.ablation(ledger, "v1").collect()}
    assert rejected.get("too_few_words") == ledger.where("n_words < 50").count()


def test_similar_texts_equal_brute_force_components(spark, docs, corpus):
    sets = {}
    for i, text in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_texts(docs.select("doc_id", "text")).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_long_repeats_go_byte_for_byte(docs, corpus):
    seen, expected = {}, {}
    for i, text in corpus:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                covered[at:at + 50] = b"\1" * 50
        expected[i] = bytes(byte for byte, gone in zip(data, covered, strict=True) if not gone)
    assert {r.doc_id: bytes(r.kept) for r in long_repeats.remove_repeats(docs).collect()} == expected


def test_repeated_paragraphs_are_found_inside_other_texts(docs):
    found = paragraph_dedup.repeated_paragraphs(docs.select("doc_id", "text")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.doc_id].add(row.component_id)
    assert groups[21] & groups[22]
    assert {5, 11, 25} & set(groups) == set()
    assert all(row.removed or row.doc_id == row.component_id for row in found)


def test_passages_over_50_words_are_found_wherever_they_stand(spark):
    rows = []
    for i in range(0, 120, 2):
        passage = prose(51).split()
        lines = "\n".join(" ".join(passage[k:k + 9]) for k in range(0, 51, 9))
        rows += [(i, f"{prose(40 + i)} {' '.join(passage)} {prose(60)}"), (i + 1, f"{prose(35)} {lines} {prose(20)}")]
    rows += [(200, "so it goes " * 60), (201, "and so it goes " + "so it goes " * 60)]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.component_id) for row in found if row.removed} == {(i + 1, i) for i in [*range(0, 120, 2), 200]}
    assert len(found) == len({(row.doc_id, row.first_word, row.n_words) for row in found})


def test_near_copies_are_linked_among_paragraphs_of_one_template(spark):
    hashes = word_hashes([word.encode() for word in VOCABULARY])[0]
    uncut = [word for word, cut in zip(VOCABULARY, mix(hashes) % paragraph_dedup.CUT_EVERY == 0, strict=True) if not cut]
    template = RANDOM.choices(uncut, k=36)
    rows = []
    for i in range(0, 80, 2):
        own = template + RANDOM.choices(uncut, k=8)
        rows += [(i, " ".join([*own, uncut[0]])), (i + 1, " ".join([*own, uncut[1]]))]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: i - i % 2 for i in range(80)}


def test_secrets_are_found_only_where_trigrams_allow_and_masked(spark):
    # Made-up credentials for this test.
    texts = ['PassWord = "hunter22x" and token:ab', "AKIA" + "Z9" * 8 + " AKIA12", "id " + "0a1b" * 6, None, "", "é secret=" + "k" * 9]
    kinds = [[kind for _, _, kind in spans] for spans in secret_scan.find_secrets([t or "" for t in texts])]
    assert kinds == [["assign"], ["access"], ["hex"], [], [], ["assign"]]
    assert secret_scan.trigram_query(r"[0-9a-f]+") is None
    frame = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame).collect()}
    assert masked[5] == "é [assign]" and masked[3] is None and masked[4] == ""


def test_toxicity_learns_words_and_scores_every_text(spark):
    rows = []
    for i in range(600):  # made-up insults mark the toxic texts
        toxic = i % 5 == 0
        rows.append((i, prose(30) + (" you grumblefoot " if toxic else " ") + prose(10), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame)
    scores = {r.doc_id: r.score for r in model.score(frame.select("doc_id", "text")).collect()}
    assert "grumblefoot" in model.lexicon
    assert min(scores[i] for i in range(0, 600, 5)) > max(scores[i] for i in range(600) if i % 5)
    assert model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).where("score between 0 and 1").count() == 2


def test_hundreds_of_rules_find_their_own_secrets():
    rules = tuple(secret_scan.Rule(f"k{i}", f"key{i:03d}[{chr(97 + i % 26)}]{{2}}zq{chr(97 + i // 26)}x{i:03d}") for i in range(300))
    texts = [f"made up: key{i:03d}{chr(97 + i % 26) * 2}zq{chr(97 + i // 26)}x{i:03d} end" for i in range(300)]
    assert [[kind for _, _, kind in spans] for spans in secret_scan.find_secrets(texts, rules)] == [[f"k{i}"] for i in range(300)]


def test_toxicity_without_labels_or_with_columns_named_like_features(spark, docs):
    nothing = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert {row.score for row in nothing.score(docs).collect()} == {0.0}
    named = docs.select("doc_id", "text", *[F.lit(7).alias(name) for name in toxicity.FEATURES])
    assert toxicity.with_features(named, frozenset()).select(*toxicity.FEATURES).distinct().collect() == [(7,) * len(toxicity.FEATURES)]


def test_url_verdicts_name_only_host_rules_as_rule(spark, tmp_path):
    urls = ["http://a.net/x", "https://example.net/en/casino", "http://shop.org/casino", "http://shop.org/fr/a", None, "no address"]
    spark.createDataFrame(enumerate(urls), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {row.page_id: (row.rule, row.verdict, row.word_rule) for row in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {0: ("net/", "block", None), 1: ("example.net/en/", "allow", None), 2: (None, "block", "*casino*"),
                   3: ("org/fr/", "allow", None), 4: (None, "allow", None), 5: (None, "allow", None)}


def test_main_text_keeps_the_article_only():
    page = ("<head><title>t</title></head><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, really.</div>"
            "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n line.<p>Two.</article><div class=comments><p>Nice, very nice!</p></div>")
    assert main_text.main_text(page) == "A & B\nOne bold line.\nTwo."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""


def test_main_text_survives_side_words_on_or_around_the_article():
    story = "<h1>Title</h1><p>" + "A long story, told in full. " * 20 + "</p>"
    whole = "Title\n" + ("A long story, told in full. " * 20).strip()
    for page in (f"<main class='has-sidebar'>{story}</main>", f"<article class='post tag-social'>{story}</article>",
                 f"<div class='has-sidebar'><main>{story}</main><div class='sidebar'>Top ten, today.</div></div>",
                 f"<div class='elementor-widget'>{story}</div><div class='share'>Share this.</div>"):
        assert main_text.main_text(f"<body>{page}</body>") == whole


def test_main_text_keeps_all_of_an_article_without_article_element():
    long = ("A long story, told in full. " * 40).strip()
    page = (f"<body><div><a href='/'>Home</a> <a href='/a'>About</a></div><h1>Title</h1><p>Intro.</p><section><p>{long}</p>"
            "<blockquote>Well said.</blockquote><table><tr><td>1<td>2</table><div>An aside.</div></section></body>")
    assert main_text.main_text(page) == f"Title\nIntro.\n{long}\nWell said.\n1\n2\nAn aside."


def test_main_text_follows_text_and_not_the_article_element():
    story = "".join(f"<p>{'Once more, the river rose; nobody slept. ' * 5}{i}</p>" for i in range(6))
    lines = re.sub("<p>", "", story).replace("</p>", "\n").strip()
    # Reader comments made up for the test.
    comments = "".join(f"<article class='comment-body'><p>I was there, and it was {word}.</p></article>" for word in ("wet", "cold", "loud"))
    for page in (f"<div>{story}</div>{comments}", f"<article>{story}</article>{comments}", f"<article>{story}{comments}</article>",
                 f"<div>{story}</div><section class='comments'><article><p>Me too, I think.</p></article></section>",
                 f"<form action='/'><div>{story}</div></form>", f"<div><div>{story}</div><div><p>Rain today.</p><p>Also new: shoes.</p></div></div>"):
        assert main_text.main_text(f"<body>{page}</body>") == lines
    own_header = f"<header>Daily</header><article><header><h1>The flood</h1><p>By A. Writer</p></header>{story}</article>"
    assert main_text.main_text(own_header) == f"The flood\n{lines}"


def test_pieces_equal_the_models_own_and_decode_exactly(spark, docs, corpus):
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=model)
    texts = [text or "" for _, text in corpus] + ["  a  b ", "\ta\nb\0", "漢字" * 300, "x" * 1000, " " * 40]
    coder = piece_tokens.PieceCoder(model)
    ids = [np.frombuffer(value, np.int32) for value in coder.encode(texts)]
    assert [value.tolist() for value in ids] == own.encode(texts)
    assert [coder.decode(value) for value in ids] == texts
    back = piece_tokens.decode_ids(piece_tokens.encode_texts(docs, model).drop("text"), model)
    assert {r.doc_id: r.text for r in back.collect()} == {i: text or "" for i, text in corpus}


def test_document_pieces_tell_whether_they_spell_the_text(spark, tmp_path):
    texts = {1: "Two  words\n", 2: None, 3: "", 4: "漢字 é", 5: "a▁b"}  # the model reads its space mark as a space
    spark.createDataFrame(texts.items(), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.exact for r in jobs.document_pieces(spark, str(tmp_path)).collect()} == {1: True, 2: True, 3: True, 4: True, 5: False}


def test_components_join_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for result in (ngram_join.similar_texts(none.select("doc_id", "text")), long_repeats.remove_repeats(none),
                   paragraph_dedup.repeated_paragraphs(none.select("doc_id", "text")), quality.quality_ledger(none)):
        assert result.count() == 0
