"""The corpus operators applied to whole tables, each `(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm import (conversation_trie, decontamination, long_repeats, main_text, ngram_join, paragraph_dedup, phrases, piece_tokens,
                          quality, secret_scan, toxicity, url_filter, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled, and the host rule or, failing that, the word rule that says so."""
    judged = url_filter.judge_urls(table(spark, folder, "pages"))
    by_word = F.startswith("rule", F.lit("*"))
    return judged.select("page_id", "host", "path", F.when(~by_word, F.col("rule")).alias("rule"), "verdict",
                         F.when(by_word, F.col("rule")).alias("word_rule"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents with the current policy's verdict."""
    ledger = quality.quality_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failures")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score.  A fixed quarter of the labels is held out to measure it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    scored = model.score(docs.withColumn("held_out", held_out))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials; the digest covers the three base kinds."""
    found = secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    extracted = main_text.with_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def piece_model(path: str | None = None) -> bytes:
    """The model file to encode with, by default the one in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, ready for training, and whether they spell its text exactly."""
    docs, model = table(spark, folder, "documents").select("doc_id", "text"), piece_model()
    decoded = piece_tokens.decode_ids(piece_tokens.encode_texts(docs, model), model, text="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return ngram_join.similar_texts(table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that repeats in the corpus, with the group it belongs to."""
    return paragraph_dedup.repeated_paragraphs(table(spark, folder, "documents").select("doc_id", "text"))


def long_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long strings that earlier documents have."""
    cut = long_repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most fixed phrases of each language."""
    return phrases.corpus_phrases(table(spark, folder, "documents"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """How many conversations share each beginning, and the words that storing it once would save.

    Conversations come in families of twenty that begin alike: each takes its
    first 0 to 3 turns, chosen by a hash of its id, from the family's first.
    """
    conv = F.col("conv_id")
    turns = conversation_trie.numbered_turns(table(spark, folder, "conversations"))
    return conversation_trie.prefix_tree(*conversation_trie.with_shared_heads(turns, conv - conv % 20, F.crc32(conv.cast("string")) % 4))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
