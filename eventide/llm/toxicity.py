"""Scores texts for toxicity with boosted trees over a few dense features.

The features measure a learned lexicon's density, how often its words stand
near a second-person word, capitals, punctuation and disguised spellings.
Isotonic regression on rows that the trees haven't seen turns their output
into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled rows that the model is fitted on, at most (about).
TRAINING_ROWS = 20_000
#: Words and word beginnings in the lexicon, and the labelled texts that each must occur in.
LEXICON_SIZE, LEXICON_SUPPORT = 60, 8
STEM = 5
#: Words between a lexicon word and a second-person word that count as near.
REACH = 6
#: English, German, French and Spanish words for the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos "
                          "usted ustedes ti tus".split())
#: Look-alike characters and the letters they stand for.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
FEATURES = ["lexicon_rate", "lexicon_hits", "near_you_rate", "capital_rate", "mark_rate", "exclaim_rate",
            "disguise_rate", "stretch_rate", "n_words"]

_GAP = re.compile(r"[\W_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def lexicon_entries(text: str) -> set[str]:
    """What a lexicon can hold of a text: its words, and `stem*` for the beginnings of longer words."""
    words = set(_GAP.sub(" ", text.lower()).split())
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


def measure(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of FEATURES; all zero for null and empty texts."""
    text = text or ""
    disguised = _DISGUISED.findall(text)
    words = _GAP.sub(" ", text.lower()).split()
    words += [word.lower().translate(DISGUISES) for word in disguised]
    listed = {word for word in set(words) if word in lexicon or word[:STEM] + "*" in lexicon}
    at = [i for i, word in enumerate(words) if word in listed] if listed else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - REACH):i + REACH + 1]) for i in at)
    n, chars = max(1, len(words)), max(1, len(text))
    marks = sum(map(text.count, ".,;:?!#*$%&|"))
    return (len(at) / n, float(len(at)), near / n, len(_CAPITALS.findall(text)) / chars, marks / chars, text.count("!") / n,
            len(disguised) / n, len(_STRETCHED.findall(text)) / n, float(len(words)))


def _features(lexicon: frozenset[str]):
    kind = ", ".join(f"{name} double" for name in FEATURES)

    @F.pandas_udf(kind)
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text, lexicon) for text in texts], columns=FEATURES)
    return features


def with_features(docs: DataFrame, lexicon: frozenset[str], text: str = "text") -> DataFrame:
    measured = docs.withColumn("_measured", _features(lexicon)(F.col(text)))
    return measured.withColumn("_features", array_to_vector(F.array(*[f"_measured.{name}" for name in FEATURES]))).drop("_measured")


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """The entries that speak most clearly for the label: (text, toxic) rows -> LEXICON_SIZE words and beginnings."""
    @F.pandas_udf("array<string>")
    def entries(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(lexicon_entries(text or "")))

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = (totals["toxic"] or 0) + 1, totals["all"] - (totals["toxic"] or 0) + 1
    counts = (labelled.select("toxic", F.explode(entries("text")).alias("entry")).groupBy("entry")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= LEXICON_SUPPORT))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("all") - F.col("toxic") + 0.5) / clean)
    best = counts.where(odds > 2).orderBy((F.col("toxic") * odds).desc(), "entry").limit(LEXICON_SIZE)
    return frozenset(row["entry"] for row in best.collect())


class ToxicityModel:
    """A lexicon, boosted trees and their calibration; without trees every text gets the same score."""

    def __init__(self, lexicon: frozenset[str], trees=None, curve=None, score: float = 0.0) -> None:
        self.lexicon, self.trees, self.curve, self.same_score = lexicon, trees, curve, score

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """`docs` with `score`, from 0 to 1; a column of that name is replaced."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.same_score))
        raw = self.trees.transform(with_features(docs.drop("score"), self.lexicon, text))
        raw = raw.withColumn("_raw", vector_to_array("_probability")[1])
        scored = self.curve.transform(raw).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")))
        return scored.drop("_features", "_margin", "_probability", "_class", "_raw", "_score")


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits on about `rows` of the (doc_id, text, toxic) rows, chosen by a hash of doc_id; a quarter of them calibrates.

    With too few rows for both, the score of every text is the share of toxic ones, or 0 without any.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    for_curve: Column = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    lexicon = learn_lexicon(chosen.where(~for_curve))
    measured = with_features(chosen, lexicon).select("toxic", "_features", for_curve.alias("_curve")).coalesce(8).persist()
    toxic, size, parts = measured.agg(F.avg("toxic"), F.count("*"), F.count_distinct("_curve")).first()
    if parts < 2:
        measured.unpersist()
        return ToxicityModel(lexicon, score=toxic if size else 0.0)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=15, maxDepth=3,
                          seed=1).fit(measured.where("not _curve"))
    trees.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    held = trees.transform(measured.where("_curve")).select("toxic", vector_to_array("_probability")[1].alias("_raw"))
    curve = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score").fit(held)
    measured.unpersist()
    return ToxicityModel(lexicon, trees, curve)
