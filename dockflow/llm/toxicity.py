"""Toxicity scores: boosted trees over dense features, calibrated with isotonic regression.

The word list is learned from labelled texts.  A word, or a word beginning, enters it
when toxic texts use it in many different contexts and other texts hardly at all;
contexts, unlike texts, do not add up when one text is copied many times.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import saved

LETTERS = re.compile(r"[^\W\d_]+")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros vuestro".split())
# Letters with digits or symbols inside one word, as in a spelling that dodges word lists.
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
PUNCTUATION = re.compile(r"[!?]")
FEATURES = ["words_listed", "share_listed", "starts_listed", "share_starts", "strength", "near_you",
            "capitals", "punctuation", "obfuscated", "stretched"]


def terms(word: str) -> list[str]:
    """A word and its beginnings of four and five letters, which inflected forms share."""
    return [word, *(f"{word[:k]}*" for k in (4, 5) if len(word) > k)]


def features(text: str | None, lexicon: dict[str, float], near: int = 5) -> list[float]:
    text = text or ""
    words = LETTERS.findall(text.lower())
    n, chars = max(len(words), 1), max(len(text), 1)
    full = starts = together = 0
    strength = 0.0
    for i, w in enumerate(words):
        got = lexicon.get(w)
        if got is None:
            got = lexicon.get(f"{w[:5]}*") if len(w) > 5 else None
            if got is None:
                got = lexicon.get(f"{w[:4]}*") if len(w) > 4 else None
            if got is None:
                continue
            starts += 1
        else:
            full += 1
        strength += got
        together += not SECOND_PERSON.isdisjoint(words[max(0, i - near):i + near + 1])
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [float(full), full / n, float(starts), starts / n, strength, together / n, capitals / chars,
            len(PUNCTUATION.findall(text)) / chars, len(OBFUSCATED.findall(text)) / n,
            len(STRETCHED.findall(text)) / n]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _lexicon(sample: DataFrame, min_contexts: int, min_odds: float) -> dict[str, float]:
    def contexts(frames):
        for frame in frames:
            rows = set()
            for text in frame["text"]:
                words = LETTERS.findall(text.lower())
                for before, word in zip(["", *words], words, strict=False):
                    rows.update((t, before) for t in terms(word))
            yield pd.DataFrame(list(rows), columns=["term", "before"])

    toxic = sample.filter("toxic = 1").select("text").mapInPandas(contexts, "term string, before string").distinct()
    used = {r["term"]: r["n"] for r in toxic.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_contexts).collect()}
    wanted = sample.sparkSession.sparkContext.broadcast(frozenset(used))

    def texts_with(frames):
        for frame in frames:
            seen = Counter()
            for text in frame["text"]:
                seen.update(wanted.value.intersection(
                    t for w in set(LETTERS.findall(text.lower())) for t in terms(w)))
            yield pd.DataFrame(list(seen.items()), columns=["term", "n"])

    clean = sample.filter("toxic = 0").select("text")
    other = {r["term"]: r["n"] for r in clean.mapInPandas(texts_with, "term string, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    ratio = (sizes[0] + 1) / (sizes[1] + 1)
    odds = {t: (n + 0.5) / (other.get(t, 0) + 0.5) * ratio for t, n in used.items()}
    return {t: float(np.log(o)) for t, o in odds.items() if o >= min_odds}


def fit_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "toxic", sample_rows: int = 10000,
                 min_contexts: int = 4, min_odds: float = 40.0, trees: int = 15, depth: int = 3) -> ToxicityModel:
    """Learn from about ``sample_rows`` distinct texts with label 0 or 1, chosen by
    fingerprint.  A quarter of them only calibrates.  Texts of one class alone give a
    constant score, their label; no texts give 0."""
    rows = (labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
            .filter("text is not null and toxic in (0, 1)"))
    n = rows.count()
    if not n:
        return ToxicityModel({}, None, None, 0.0)
    key = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    # Boosting runs many short jobs over the sample, whose size is bounded: few tasks serve it best.
    sample = saved(rows.filter(key < min(1.0, sample_rows / n) * 1_000_000).distinct().coalesce(8))
    rate = sample.agg(F.avg("toxic")).first()[0]
    if rate in (None, 0.0, 1.0):
        return ToxicityModel({}, None, None, float(rate or 0.0))
    lexicon = _lexicon(sample, min_contexts, min_odds)
    ready = saved(_featured(sample, lexicon).select(
        "toxic", "features", (F.pmod(F.xxhash64(F.reverse("text")), F.lit(4)) == 0).alias("calibrates")))
    fitted = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=trees, maxDepth=depth,
                           seed=7).fit(ready.filter("not calibrates"))
    checked = _probability(fitted.transform(ready.filter("calibrates")))
    isotonic = IsotonicRegression(
        labelCol="toxic", featuresCol="raw", predictionCol="calibrated").fit(checked) if checked.take(1) else None
    return ToxicityModel(lexicon, fitted, isotonic, float(rate))


def _featured(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.value) for t in texts])

    return docs.withColumn("features", array_to_vector(dense(F.col(text))))


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a calibrated score from 0 to 1; null texts score as empty ones.

    Columns named like the model's own (features, probability, ...) may be in ``docs``.
    """
    if model.trees is None:
        return docs.withColumn(score, F.lit(model.base_rate))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    out = _probability(model.trees.transform(_featured(held, model.lexicon)))
    value = F.col("raw")
    if model.calibration is not None:
        out = model.calibration.transform(out)
        # Steps of the calibration keep the order of the trees within them.
        value = 0.98 * F.col("calibrated") + 0.02 * F.col("raw")
    return out.select("row.*", value.alias("__score")).drop(score).withColumnRenamed("__score", score)
