"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets form one class, so copies cost nothing beyond their
count.  Classes that share a band of MinHash values are compared value by value: a pair
is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance.  What survives only decides which classes are
verified together; links come from the exact sets.  Large buckets and groups are dealt
to pairs of blocks, so no task holds more than two blocks of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import WORD, mix, saved, whole_groups, word_ngrams
from dockflow.llm.components import connected_components

BANDS, ROWS = 16, 4
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def minhashes(grams: np.ndarray) -> np.ndarray:
    """Smallest value of each of 64 hash functions over a non-empty set."""
    out = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(grams), 4096):
        out = np.minimum(out, (grams[a:a + 4096, None] * _SEEDS).min(0))
    return (out >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float, n: int = BANDS * ROWS) -> np.ndarray:
    """For i compared values, the fewest matches that keep a pair.

    With a uniform prior the similarity given m matches of i is Beta(m+1, i-m+1), whose
    tail above the threshold is a sum of binomial terms.
    """
    def tail(m: int, i: int) -> float:
        return sum(comb(i + 1, j) * threshold ** j * (1 - threshold) ** (i + 1 - j) for j in range(m + 1))

    return np.array([next((m for m in range(i + 1) if tail(m, i) >= tolerance), i) for i in range(n + 1)])


def surviving(values: np.ndarray, a: np.ndarray, b: np.ndarray, least: np.ndarray, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows (a, b) that still may reach the threshold after all values."""
    matches = np.zeros(len(a), np.int64)
    for at in range(0, values.shape[1], step):
        matches += (values[a, at:at + step] == values[b, at:at + step]).sum(1)
        keep = matches >= least[min(at + step, values.shape[1])]
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def dealt(df: DataFrame, node: str, size: Column, block: int) -> DataFrame:
    """Deal each group to cells, one per pair of its blocks of about ``block`` rows."""
    blocks = F.ceil(size / block).cast("int")
    return (df.withColumn("own", F.pmod(F.xxhash64(node), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cell", F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
            .select("*", F.col("cell.low").alias("low"), F.col("cell.high").alias("high")).drop("cell", "other"))


def _pairs(group: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within equal neighbouring groups; a cell of two blocks pairs across them only."""
    at = np.arange(len(group))
    for d in range(1, len(group)):
        at = at[at + d < len(group)]
        at = at[group[at] == group[at + d]]
        if not len(at):
            return
        a = at[(low[at] == high[at]) | (own[at] != own[at + d])]
        yield a, a + d


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of n rows is linked to through the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                  n: int = 5, tolerance: float = 1e-5, block: int = 512) -> DataFrame:
    """One row per row of ``docs``: (doc_id, class_id, n_links, n_copies).

    ``n_links`` counts the other rows whose n-gram sets have a Jaccard similarity of at
    least ``threshold``, ``n_copies`` those with an equal set.  ``class_id`` is the
    smallest doc_id that a chain of such links leads to.  Words are runs of letters,
    digits and underscores in lower case; a text of fewer than ``n`` words is one n-gram.
    Texts without words, null counted as empty, are linked to equal texts only.  Rows
    with a null doc_id take part; a class of them alone has a null class_id.
    """
    return _classified(docs, doc_id, text, threshold, n, tolerance, block).select(
        "doc_id", "class_id", "n_links", "n_copies")


def _classified(docs: DataFrame, doc_id: str, text: str, threshold: float, n: int, tolerance: float, block: int) -> DataFrame:
    """The result of ``similar_texts`` with the key of each text and the root of its class."""
    def digests(frames):
        for frame in frames:
            rows = []
            for one in frame["text"]:
                grams = np.unique(word_ngrams(WORD.findall(one.lower()), n))
                if len(grams):
                    rows.append((blake2b(grams.tobytes(), digest_size=16).digest(), minhashes(grams).tobytes()))
                else:
                    rows.append((blake2b(one.encode("utf-8", "surrogatepass"), digest_size=16, person=b"text").digest(), None))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_key": frame["text_key"],
                                "node": [r[0] for r in rows], "values": [r[1] for r in rows]})

    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.xxhash64(whole).alias("text_key"))
    kind = docs.schema[doc_id].dataType.simpleString()
    members = saved(keyed.mapInPandas(digests, f"doc_id {kind}, text_key long, node binary, values binary"))
    classes = saved(members.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"),
        F.min("text_key").alias("text_key"), F.min("values").alias("values")))

    width = 4 * ROWS
    bands = (classes.filter("values is not null").select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("values", i * width + 1, F.lit(width))))).alias("band")))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    candidates = dealt(bands.join(shared, "band").join(classes.select("node", "values"), "node"),
                       "node", F.col("size"), block)
    least = least_matches(threshold, tolerance)

    def prune(frames):
        for f in whole_groups(frames, ["band", "low", "high"]):
            values = np.frombuffer(b"".join(f["values"]), np.uint32).reshape(len(f), -1)
            group = f.groupby(["band", "low", "high"], sort=False).ngroup().to_numpy()
            found = [surviving(values, a, b, least) for a, b in _pairs(
                group, f["own"].to_numpy(), f["low"].to_numpy(), f["high"].to_numpy())]
            if found:
                root = _roots(len(f), *map(np.concatenate, zip(*found, strict=True)))
                moved = np.flatnonzero(root != np.arange(len(f)))
                nodes = f["node"].to_numpy()
                yield pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})

    edges = (candidates.select("band", "low", "high", "own", "node", "values")
             .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
             .mapInPandas(prune, "a binary, b binary"))
    groups = saved(connected_components(edges))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))

    # Only classes with a possible partner need their texts again.
    wanted = groups.join(sizes, "root").join(classes.select("node", "copies", "text_key"), "node")
    texts = (keyed.select("text_key", "text").join(wanted.select("text_key").distinct(), "text_key", "left_semi")
             .groupBy("text_key").agg(F.first("text").alias("text")))
    cells = dealt(wanted.join(texts, "text_key"), "node", F.col("size"), block)

    def verify(frames):
        for f in whole_groups(frames, ["root", "low", "high"]):
            for _, g in f.groupby(["root", "low", "high"], sort=False):
                links, root = exact_links([np.unique(word_ngrams(WORD.findall(t.lower()), n)) for t in g["text"]],
                                          g["copies"].to_numpy(), g["own"].to_numpy(),
                                          g["low"].iloc[0] != g["high"].iloc[0], threshold)
                nodes = g["node"].to_numpy()
                yield pd.DataFrame({"node": nodes, "links": links, "linked": nodes[root]})

    checked = saved(cells.select("root", "low", "high", "own", "node", "copies", "text")
                    .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
                    .mapInPandas(verify, "node binary, links long, linked binary"))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    final = connected_components(checked.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    names = (classes.join(final, "node", "left").join(links, "node", "left")
             .select("node", "copies", "first", F.coalesce("root", "node").alias("root"),
                     F.coalesce("links", F.lit(0)).alias("links")))
    first = names.groupBy("root").agg(F.min("first").alias("class_id"))
    named = names.join(first, "root").select(
        "node", "root", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
    return members.select("doc_id", "text_key", "node").join(named, "node").drop("node")


def exact_links(sets: list[np.ndarray], copies: np.ndarray, own: np.ndarray, across: bool,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per set, the copies of the other sets it is linked to, and its root among them.

    With ``across`` only sets of different blocks are compared.
    """
    size = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(size)[:-1]))
    marked = np.zeros(flat.max() + 1, np.int32)
    links, a, b = np.zeros(len(sets), np.int64), [], []
    for i in range(len(sets) - 1):
        mine = flat[starts[i]:starts[i] + size[i]]
        marked[mine] = 1
        rest = starts[i + 1]
        common = np.add.reduceat(marked[flat[rest:]], starts[i + 1:] - rest)
        marked[mine] = 0
        linked = common >= threshold * (size[i] + size[i + 1:] - common) - 1e-9
        if across:
            linked &= own[i + 1:] != own[i]
        j = np.flatnonzero(linked) + i + 1
        links[i] += copies[j].sum()
        links[j] += copies[i]
        a.append(np.full(len(j), i))
        b.append(j)
    root = _roots(len(sets), np.concatenate(a), np.concatenate(b)) if a else np.zeros(len(sets), int)
    return links, root


def drop_similar_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                       n: int = 5, tolerance: float = 1e-5, block: int = 512) -> DataFrame:
    """``docs`` without near-duplicates: of each class the row with the smallest doc_id stays.

    Null ids come last.  Rows that share an id but not a class are judged one by one; of
    rows with equal id and text one stays.
    """
    rows = (_classified(docs, doc_id, text, threshold, n, tolerance, block)
            .groupBy("root", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("__rows")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("__id"),
                           F.col("text_key").alias("__text"), "__rows"))
    keep = saved(rows.groupBy("root").agg(first.alias("first")).select("first.__id", "first.__text", "first.__rows"))
    kept = docs.join(keep, F.col(f"`{doc_id}`").eqNullSafe(F.col("__id"))
                     & (F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))) == F.col("__text")))
    return (kept.filter("__rows = 1").unionByName(kept.filter("__rows > 1").dropDuplicates(["__id", "__text"]))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
