"""Find benchmark passages, also reworded ones, inside documents.

An item is looked for wherever a stretch of a document holds enough of its words, so
neither the text around an item nor the size of the benchmark can hide it.  A longest
common subsequence of words then says how much of the item the stretch holds, and near
misses must also hold the item's answer, its last sentence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import WORD, saved

# Words that a region has besides twice its item's, words between regions, and words searched at once.
MARGIN, STRIDE, STRETCH = 44, 12, 504
SENTENCE_END = re.compile(r"[.!?\n]+")


def common_words(item: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[str, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = rest = (1 << len(item)) - 1
    for w in words:
        at = rest & places.get(w, 0)
        if at:
            rest = (rest + at | rest - at) & full
    return len(item) - rest.bit_count()


def answer(text: str) -> list[str]:
    """Words of the last sentence that has any."""
    return next((w for s in reversed(SENTENCE_END.split(text.lower())) if (w := WORD.findall(s))), [])


def holds(words: list[str], sentence: list[str]) -> bool:
    """Whether all words of ``sentence`` stand in order, within twice its length."""
    return any(w == sentence[0] and common_words(sentence, words[p:p + 2 * len(sentence)]) == len(sentence)
               for p, w in enumerate(words))


@dataclass
class ItemIndex:
    ids: list
    items: list[list[str]]
    answers: list[list[str]]
    lengths: np.ndarray
    holders: dict[str, np.ndarray]  # items of each word, as often as they hold it

    def sharing(self, words: list[str], share: float) -> np.ndarray:
        """Items of whose words at least ``share`` are among ``words``."""
        found = [self.holders[w] for w in self.holders.keys() & set(words)]
        if not found:
            return np.empty(0, np.int64)
        return np.flatnonzero(np.bincount(np.concatenate(found), minlength=len(self.items)) / self.lengths >= share)

    def matches(self, text: str | None, same: float, reworded: float) -> list[tuple]:
        """(item id, share of its words in order, first word, last word) per item in the text."""
        words = WORD.findall((text or "").lower())
        reach = 2 * int(self.lengths.max()) + MARGIN
        best: dict[int, tuple] = {}
        for begin in range(0, len(words), STRETCH):
            some = words[begin:begin + STRETCH + reach]
            starts = np.arange(0, min(STRETCH, len(some)), STRIDE)
            for i in self.sharing(some, reworded).tolist():
                item, own = self.items[i], set(self.items[i])
                places = [p for p, w in enumerate(some) if w in own]
                size = 2 * len(item) + MARGIN
                first, last = np.searchsorted(places, starts), np.searchsorted(places, starts + size)
                # No subsequence is longer than the number of the item's words in the region.
                for r in np.flatnonzero((last - first) / len(item) >= reworded):
                    share = common_words(item, [some[p] for p in places[first[r]:last[r]]]) / len(item)
                    start = int(starts[r])
                    if share >= same or share >= reworded and holds(some[start:start + size], self.answers[i]):
                        start += begin
                        best[i] = max(best.get(i, (0.0,)), (share, -start, min(start + size, len(words))))
        return [(self.ids[i], share, -start, end) for i, (share, start, end) in best.items()]


def build_index(items: list[tuple]) -> ItemIndex | None:
    """Index (item id, text) pairs by their words; None if no text has any."""
    items = [(i, t, w) for i, t in items if (w := WORD.findall((t or "").lower()))]
    if not items:
        return None
    holders: dict[str, list[int]] = {}
    for n, (_, _, words) in enumerate(items):
        for w in words:
            holders.setdefault(w, []).append(n)
    return ItemIndex([i for i, _, _ in items], [w for _, _, w in items], [answer(t) for _, t, _ in items],
                     np.array([len(w) for _, _, w in items]), {w: np.array(n) for w, n in holders.items()})


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", same: float = 0.8, reworded: float = 0.6,
               block: int = 2000) -> DataFrame:
    """(doc_id, item_id, overlap, first_word, last_word) for each benchmark item in a row of ``docs``.

    ``overlap`` is the share of the item's words that the document holds in order; it is
    at least ``same``, or at least ``reworded`` where the item's last sentence is there in
    full.  The benchmark is indexed ``block`` items at a time, so what tasks receive is
    bounded; every block reads all documents.  Items and texts without words (null, empty)
    match nothing.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    held = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    blocks = max(1, -(-items.count() // block))
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    schema = (f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id "
              f"{benchmark.schema[item_id].dataType.simpleString()}, overlap double, first_word int, last_word int")
    out = spark.createDataFrame([], schema)
    for b in range(blocks):
        index = build_index([(r["id"], r["text"]) for r in items.filter(F.col("block") == b).collect()])
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(frames, shared=shared):
            for frame in frames:
                found = [(d, *m) for d, t in zip(frame["doc_id"], frame["text"], strict=True)
                         for m in shared.value.matches(t, same, reworded)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "overlap", "first_word", "last_word"])

        out = out.unionByName(held.mapInPandas(search, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows whose id has a benchmark item in it; null ids stay."""
    found = saved(find_leaks(docs, benchmark, doc_id=doc_id, **options).select(F.col("doc_id").alias("__leak")).distinct())
    return docs.join(found, F.col(f"`{doc_id}`") == F.col("__leak"), "left_anti")
