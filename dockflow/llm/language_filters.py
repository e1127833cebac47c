"""Language identification with one bit-sliced Bloom filter for all languages.

A slot of the filter holds one bit per language.  The slots of a character n-gram,
combined with AND, give every language that uses it in one lookup; bits counted per
language over a text and corrected for the filter's false positives decide.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import mix

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], np.uint64)


def char_ngrams(text: str | None, n: int) -> np.ndarray:
    """Fingerprints of the n-grams of the lower-cased letters, words set off by spaces."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = min(n, len(codes))
    h = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        h += codes[i:len(codes) - n + 1 + i] * _STEPS[i % len(_STEPS)]
    return mix(h)


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # (words of 64 languages or fewer, slots)
    n: int

    def places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.uint64(self.slots.shape[1] - 1)
        return grams & size, (grams >> np.uint64(32)) & size

    def add(self, grams: np.ndarray, language: int) -> None:
        word, bit = divmod(language, 8 * self.slots.itemsize)
        for place in self.places(grams):
            np.bitwise_or.at(self.slots[word], place, self.slots.dtype.type(1 << bit))

    def shares(self) -> np.ndarray:
        """Per language, the share of n-grams outside it that seem to be in it."""
        if not hasattr(self, "_shares"):
            bits = np.unpackbits(self.slots.view(np.uint8).reshape(*self.slots.shape, -1), axis=2, bitorder="little")
            fill = bits.mean(axis=1).reshape(-1)[: len(self.languages)]
            self._shares = np.minimum(fill ** 2, 0.99)
        return self._shares

    def counts(self, grams: np.ndarray) -> np.ndarray:
        a, b = self.places(grams)
        found = self.slots[:, a] & self.slots[:, b]
        bits = np.unpackbits(found.view(np.uint8).reshape(*found.shape, -1), axis=2, bitorder="little")
        return bits.sum(axis=1, dtype=np.int64).reshape(-1)[: len(self.languages)]

    def decide(self, text: str | None) -> tuple[str, float]:
        grams = char_ngrams(text, self.n)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        wrong = self.shares()
        real = np.clip((self.counts(grams) - len(grams) * wrong) / (1 - wrong), 0, None)
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / real.sum()) if real.sum() else 1 / len(real)


def fit_filter(docs: DataFrame, *, text: str = "text", lang: str = "lang", n: int = 4,
               sample_rows: int = 3000, slots: int = 1 << 20, contrast: float = 0.3,
               min_texts: int = 2) -> LanguageFilter:
    """Fill the filter from about ``sample_rows`` distinct texts of each language.

    An n-gram enters the filter of each language in which it is at least ``contrast``
    times as frequent as where it is most frequent, so quoted foreign passages do not
    blur the languages, and in which ``min_texts`` texts hold it.  ``slots`` is a power
    of two.  Rows without a language are left out; without any, the filter knows none.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((1, slots), np.uint8), n)
    # A text's fingerprint decides whether it is in the sample, so no sort is needed.
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, sample_rows / v))])
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def grams(frames):
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                each = [np.unique(char_ngrams(t, n)) for t in texts]
                found, count = np.unique(np.concatenate(each), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": found.view(np.int64), "n": count})

    held = (sample.mapInPandas(grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_texts))
    rate = F.col("n") / F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, float(min(v, sample_rows)))])[F.col("lang")]
    rated = held.select("lang", "gram", rate.alias("rate"))
    top = rated.groupBy("gram").agg(F.max("rate").alias("top"))
    chosen = rated.join(top, "gram").filter(F.col("rate") >= contrast * F.col("top")).select("lang", "gram").toPandas()
    languages = sorted(sizes)
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                if len(languages) <= 8 * np.dtype(t).itemsize or t is np.uint64)
    words = -(-len(languages) // (8 * np.dtype(kind).itemsize))
    out = LanguageFilter(languages, np.zeros((words, slots), kind), n)
    for language, rows in chosen.groupby("lang"):
        out.add(rows["gram"].to_numpy(np.int64).view(np.uint64), languages.index(language))
    return out


def identify_languages(docs: DataFrame, model: LanguageFilter, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the best language and its share of all
    languages' corrected counts.  A text that is null or has no letter gives ``und``, 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decide(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("__found", decide(F.col(text)))
            .withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found"))
