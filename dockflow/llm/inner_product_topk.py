"""Exact search for the largest inner products.

Candidates are packed into blocks of similar length, longest first.  Vectors are
rotated onto the axes of greatest energy, so the first few axes carry most of an inner
product and Cauchy-Schwarz bounds what the remaining ones can add.  A block, and then a
vector, that cannot reach a query's current k-th score is left out unread.  Scores come
from the integer vectors, so the rotation only decides what is skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from dockflow.llm.common import saved

NONE = np.iinfo(np.int64).min


def scaled_vectors(df: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, v) with v = floor(scale * x); rows with a null id, a null vector or a null or
    non-finite component take no part.  Of rows with equal ids the greatest vector counts."""
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (df.filter(F.col(vec_id).isNotNull() & x.isNotNull() & fine)
            .select(F.col(vec_id).cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
            .groupBy("id").agg(F.max("v").alias("v")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as padded with zeros."""
    if all(len(v) == width for v in column):
        return np.array(column.tolist(), np.float64).reshape(len(column), width)
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, by falling singular value."""
    def products(frames):
        total = np.zeros((width, width))
        for frame in frames:
            m = _matrix(frame["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"axis": np.arange(width), "row": list(total)})

    rows = (vectors.select("v").mapInPandas(products, "axis int, row array<double>")
            .select("axis", F.posexplode("row").alias("other", "x"))
            .groupBy("axis", "other").agg(F.sum("x").alias("x")).toPandas())
    gram = np.zeros((width, width))
    gram[rows["axis"], rows["other"]] = rows["x"]
    values, axes = np.linalg.eigh(gram)
    return axes[:, np.argsort(-values)]


class Best:
    """The k highest scores of each query so far, ties to smaller ids."""

    def __init__(self, n: int, k: int) -> None:
        self.k, self.scores, self.ids = k, np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)

    def floor(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched, place = np.unique(query, return_inverse=True)
        q = np.concatenate([place, np.repeat(np.arange(len(touched)), self.k)])
        s = np.concatenate([scores, self.scores[touched].ravel()])
        i = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((i, -s.astype(np.float64), q))
        q, s, i = q[order], s[order], i[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < self.k
        self.scores[touched[q[keep]], rank[keep]] = s[keep]
        self.ids[touched[q[keep]], rank[keep]] = i[keep]


def search_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, axes: np.ndarray, k: int, head: int, step: int = 1024) -> Best:
    """Best scores of ``queries`` among ``vectors``, which fall in length.

    ``floor`` holds scores that a result must reach to matter.
    """
    best = Best(len(queries), k)
    q_turned, v_turned = queries @ axes, vectors @ axes
    q_rest = np.sqrt((q_turned[:, head:] ** 2).sum(1))
    v_rest = np.sqrt((v_turned[:, head:] ** 2).sum(1))
    q_length, v_length = np.sqrt((queries ** 2).sum(1)), np.sqrt((vectors ** 2).sum(1))
    for a in range(0, len(vectors), step):
        b = a + step
        need = np.maximum(best.floor(), floor) - 0.5  # scores are whole: half a unit covers rounding
        alive = np.flatnonzero(q_length * v_length[a] >= need)
        if not len(alive):
            break  # every later vector is shorter
        bound = q_turned[alive, :head] @ v_turned[a:b, :head].T + np.outer(q_rest[alive], v_rest[a:b])
        near = bound >= need[alive, None]
        qi, vi = alive[near.any(1)], np.flatnonzero(near.any(0)) + a
        # Whole numbers below 2**53 multiply and add exactly as doubles.
        scores = queries[qi] @ vectors[vi].T
        scores[query_ids[qi][:, None] == ids[vi]] = -np.inf
        least = need[qi] + 0.5
        if len(vi) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        x, y = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if len(x):
            best.add(qi[x], ids[vi[y]], scores[x, y].astype(np.int64))
    return best


def top_inner_products(vectors: DataFrame, *, k: int = 20, every: int = 20, block: int = 4096,
                       head_share: float = 0.5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each id divisible by ``every`` the ``k`` other
    vectors with the highest inner product, or all if there are fewer.

    ``vectors`` holds (id long, v array<long>), see ``scaled_vectors``.  Query blocks
    meet candidate blocks, never single rows; each pair of blocks sends on k rows a query.
    Shorter vectors, empty ones too, count as filled up with zeros.
    """
    spark = vectors.sparkSession
    vectors = saved(vectors)
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)  # empty vectors count as zeros
    axes, head = _axes(vectors, width), max(1, round(width * head_share))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    sized = vectors.withColumn("length", length)
    longest = sized.orderBy(F.desc("length"), "id").limit(block // 4).toPandas()
    seeds = spark.sparkContext.broadcast((axes, _matrix(longest["v"], width), longest["id"].to_numpy()))

    def packed(frames, queries: bool):
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            while len(rest) >= block:
                yield pack(rest.iloc[:block], queries)
                rest = rest.iloc[block:]
        if rest is not None and len(rest):
            yield pack(rest, queries)

    def pack(rows: pd.DataFrame, queries: bool) -> pd.DataFrame:
        m, ids = _matrix(rows["v"], width), rows["id"].to_numpy(np.int64)
        out = {"ids": [ids.tobytes()], "rows": [m.astype(np.int64).tobytes()]}
        lengths = np.sqrt((m ** 2).sum(1))
        if queries:
            turned, known, known_ids = seeds.value
            floor = search_block(m, ids, np.full(len(m), NONE), known, known_ids, turned, k, head).floor()
            out["floor"] = [floor.tobytes()]
            # A vector shorter than this cannot reach the floor of any query in the block.
            out["need"] = [float(np.where(floor > 0, (floor - 0.5) / np.maximum(lengths, 1.0), 0.0).min())]
        else:
            out["longest"] = [float(lengths.max())]
        return pd.DataFrame(out)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "ids binary, rows binary"
    asked = (sized.filter(F.pmod("id", F.lit(every)) == 0).select("id", "v")
             .mapInPandas(lambda f: packed(f, True), f"{kind}, floor binary, need double"))
    # Ranges of length keep each block's longest vector close to its shortest.
    offered = saved(sized.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
                    .select("id", "v").mapInPandas(lambda f: packed(f, False), f"{kind}, longest double")
                    .withColumn("lane", F.spark_partition_id()))
    # One length per lane: query blocks are sent only to lanes with vectors long enough for them.
    lanes = F.array(*[F.struct(F.lit(r.lane).alias("lane"), F.lit(r.longest).alias("longest"))
                      for r in offered.groupBy("lane").agg(F.max("longest").alias("longest")).collect()])
    a = asked.select(F.col("ids").alias("query_ids"), F.col("rows").alias("queries"), "floor", "need", F.explode(
        F.transform(F.filter(lanes, lambda x: x["longest"] >= F.col("need")), lambda x: x["lane"])).alias("lane"))

    def search(frames):
        turned = seeds.value[0]
        for frame in frames:
            for r in frame.itertuples(index=False):
                ids, query_ids = np.frombuffer(r.ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                found = search_block(
                    np.frombuffer(r.queries, np.int64).reshape(-1, width).astype(np.float64), query_ids,
                    np.frombuffer(r.floor, np.int64),
                    np.frombuffer(r.rows, np.int64).reshape(-1, width).astype(np.float64), ids, turned, k, head)
                real = found.scores != NONE
                yield pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(1)),
                                    "vec_id": found.ids[real], "score": found.scores[real]})

    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (offered.join(a, "lane").filter("longest >= need").select("ids", "rows", "query_ids", "queries", "floor")
            .mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
