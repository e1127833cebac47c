"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Texts with equal fingerprints count once.  Fingerprints that differ in at most ``bits``
bits agree in some of their segments, so they meet in the bucket of those segments.
There a table holds each fingerprint's Hamming distances to many fixed reference
fingerprints.  By the triangle inequality two fingerprints differ in at least as many
bits as their distances to any reference do; pairs that this rules out are dropped, and
the differing bits of the rest are counted.  Large buckets are dealt to pairs of blocks,
and a task passes on one link per fingerprint, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockflow.llm.common import mix, saved, whole_groups
from dockflow.llm.components import connected_components
from dockflow.llm.ngram_join import dealt

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
REFERENCES = mix(np.arange(1, 25, dtype=np.uint64))
SEED = 42


def fingerprint(text: bytes | None, n: int = 4) -> int:
    """SimHash of UTF-8 text: a bit is set if over half the hashes of its word n-grams set it.

    Words end at ASCII white space and A-Z count as a-z.  Repeated n-grams count each
    time; fewer than ``n`` words are one n-gram, no words give zero.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    n = min(n, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts, (ends[n - 1:] - 1).tolist(), strict=False)], ">u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a:a + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def segment_masks(bits: int, segments: int) -> list[int]:
    """Masks of every choice of segments that fingerprints ``bits`` apart can have in common."""
    edges = [64 * i // segments for i in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, segments - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_roots(codes: np.ndarray, cell: np.ndarray, own: np.ndarray, across: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint a row of its cell that links of at most ``bits`` bits lead to.

    Cells are neighbouring rows, sorted by distance to the first reference; cells marked
    ``across`` hold two blocks and link only between them.
    """
    table = np.bitwise_count(codes ^ REFERENCES[:, None]).astype(np.int8)
    root, at = np.arange(len(codes)), np.arange(len(codes))
    for d in range(1, len(codes)):
        at = at[at + d < len(codes)]
        # Along a cell the distance to the first reference only grows: what is too far stays so.
        at = at[(cell[at] == cell[at + d]) & (table[0][at + d] - table[0][at] <= bits)]
        if not len(at):
            break
        a = at[(~across[at] | (own[at] != own[at + d])) & (root[at] != root[at + d])]
        for distances in table[1:]:
            a = a[np.abs(distances[a] - distances[a + d]) <= bits]
        a = a[np.bitwise_count(codes[a] ^ codes[a + d]) <= bits]
        join_roots(root, a, a + d)
    return root


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let the rows ``a`` and ``b`` of each pair, and all that share their roots, have one root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def fingerprint_links(codes: DataFrame, *, bits: int = 4, segments: int = 6, block: int = 4096) -> DataFrame:
    """Edges (a, b) that connect all distinct ``code`` values at most ``bits`` bits apart,
    directly or through others.  More ``segments`` (over ``bits``) give more but smaller buckets."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(segment_masks(bits, segments))])
    buckets = codes.select("code", F.explode(keys).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    first = F.bit_count(F.col("code").bitwiseXOR(F.lit(int(REFERENCES.view(np.int64)[0]))))
    cells = (dealt(buckets.join(shared, "bucket"), "code", F.col("size"), block)
             .select("bucket", "low", "high", "own", "code", first.alias("far"))
             .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "far"))

    def link(frames):
        for f in whole_groups(frames, ["bucket", "low", "high"]):
            code, low, high = f["code"].to_numpy(), f["low"].to_numpy(), f["high"].to_numpy()
            bucket = f["bucket"].to_numpy()
            new = (np.diff(bucket, prepend=bucket[:1]) != 0) | (np.diff(low, prepend=low[:1]) != 0) | (
                np.diff(high, prepend=high[:1]) != 0)
            root = linked_roots(code.view(np.uint64), np.cumsum(new), f["own"].to_numpy(), low != high, bits)
            moved = np.flatnonzero(root != np.arange(len(f)))
            yield pd.DataFrame({"a": code[moved], "b": code[root[moved]]})

    return cells.mapInPandas(link, "a long, b long")


def fingerprint_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n: int = 4, bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: (doc_id, code, component_id).

    ``code`` is the text's fingerprint; ``component_id`` is the smallest doc_id that a
    chain of fingerprints at most ``bits`` bits apart leads to.  Texts without words, null
    ones too, have fingerprint zero and are linked like any other.  Rows with a null
    doc_id take part; a group of them alone has a null component_id.
    """
    def codes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t, n) for t in batch.column(1).to_pylist()], pa.int64())],
                names=["doc_id", "code"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
                 .mapInArrow(codes, f"doc_id {kind}, code long"))
    firsts = saved(rows.groupBy("code").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(firsts.select("code"), bits=bits))
    named = firsts.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(smallest, "root").select("code", "component_id"), "code")
            .select("doc_id", "code", "component_id"))
