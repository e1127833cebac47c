"""Helpers shared by the corpus operators: table reads, checkpoints, word fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import checkpoint_root

WORD = re.compile(r"\w+")

# Odd multiplier of the polynomial fingerprint and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost
    executor costs a read and not the lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


class _Powers:
    """Powers of the fingerprint base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit fingerprints over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return h ^ (h >> np.uint64(32))


def word_ngrams(words: list[str], n: int) -> np.ndarray:
    """64-bit fingerprints of every run of ``n`` words, in text order.

    A text of fewer words is one run; a text without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(" ".join(words).encode("utf-8", "surrogatepass"), np.uint8)
    up, down = _powers.upto(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    gaps = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(raw)]))
    n = min(n, len(words))
    starts, ends = starts[: len(starts) - n + 1], ends[n - 1:]
    return mix((total[ends] - total[starts]) * down[starts])


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``keys`` so that no group is cut between two frames."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        same = np.ones(len(frame), bool)
        for k in keys:
            same &= (frame[k] == frame[k].iloc[-1]).to_numpy()
        cut = len(frame) - int(same.sum())
        if cut or (rest and any(rest[-1][k].iloc[-1] != frame[k].iloc[0] for k in keys)):
            if not cut:
                yield pd.concat(rest, ignore_index=True)
                rest = [frame]
                continue
            yield pd.concat([*rest, frame.iloc[:cut]], ignore_index=True)
            rest = [frame.iloc[cut:]]
        else:
            rest.append(frame)
    if rest:
        yield pd.concat(rest, ignore_index=True)
