"""Sample distinct segmentations of texts into the pieces of a SentencePiece model.

The ways to cut a text form a lattice with a probability for every step.  A best-first
search over perturbed probabilities (the Gumbel top-k trick) returns k different
segmentations, drawn without replacement: it samples one path, queues the best
continuations that the path passed by, and follows the best of those next.

In place of a Gumbel value g the code holds exp(-g), an exponential variable: smaller is
better, and what a passed-by step is worth given its path is a plain sum.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from dockflow.llm.common import mix

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_STEP, _FOLD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_TABLE_BITS = 20


class Pieces:
    """The pieces of a model, their weights, and fast lookup of all pieces in a text."""

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.unknown = sp.unk_id()
        names = [sp.id_to_piece(i) for i in range(size)]
        self.raw = [n.replace(SPACE, " ").encode() for n in names]
        self.byte_ids = np.full(256, self.unknown, np.int32)
        plain = []
        for i, name in enumerate(names):
            if sp.is_byte(i):
                value = int(name[1:-1], 16)
                self.raw[i], self.byte_ids[value] = bytes([value]), i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                plain.append(i)
        scores = np.array([sp.get_score(i) for i in plain])
        # Merge ranks are no log-probabilities: by Zipf's law rank r has about -log r.
        if len(scores) and (scores == np.round(scores)).all():
            scores = -np.log(2.0 - scores)
        self.floor = float(scores.min()) - 2 if len(scores) else -10.0
        self.longest = max((len(names[i]) for i in plain), default=1)
        keys = np.array([self._key(names[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array(plain, np.int32)[order], scores[order]
        self.slots = np.full(1 << _TABLE_BITS, -1, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(self.keys))

    @staticmethod
    def _key(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_STEP) + ord(c) + 1) % (1 << 64)
        return h

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(31))) * _FOLD) >> np.uint64(64 - _TABLE_BITS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are pieces, and the places of those in ``ids`` and ``scores``."""
        place = self.slots[self._slot(keys)]
        hit = np.flatnonzero(place >= 0)
        place = place[hit]
        other = np.flatnonzero(self.keys[place] != keys[hit])  # two pieces can share a slot
        place[other] = np.minimum(np.searchsorted(self.keys, keys[hit[other]]), len(self.keys) - 1)
        real = self.keys[place] == keys[hit]
        return hit[real], place[real]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; its first space is the one that encoding adds."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")[1:]


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers first[i] .. first[i] + count[i] - 1 of every i in turn, and where each i begins."""
    begins = np.cumsum(count) - count
    return np.repeat(first - begins, count) + np.arange(int(count.sum())), begins


def _exponential(keys: np.ndarray) -> np.ndarray:
    """An exponential variable for every 64-bit key."""
    return -np.log((mix(keys) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)


class Lattice:
    """All steps through the words of some texts; step e leads from ``at[e]`` to ``to[e]``.

    A word is a run of spaces and what follows it; pieces do not run past one.  Each
    different word is laid out once, however often the texts hold it.
    """

    def __init__(self, pieces: Pieces, texts: list[str]) -> None:
        number: dict[str, int] = {}
        tokens = [[number.setdefault(w, len(number)) for w in WORD.findall(
            SPACE + t.replace(SPACE, "\0").replace(" ", SPACE))] for t in texts]
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        length = np.fromiter(map(len, number), np.int64, len(number))
        ends = np.cumsum(length)
        token = np.fromiter(chain.from_iterable(tokens), np.int64, self.bounds[-1])
        self.begins, self.ends = (ends - length)[token], ends[token]
        self.codes = codes = np.frombuffer("".join(number).encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(codes)
        rest = np.repeat(ends, length) - np.arange(n)

        wide = codes.astype(np.uint64) + np.uint64(1)
        alive, key = np.arange(n), wide
        at, to, place = [], [], []
        for size in range(1, pieces.longest + 1):
            if size > 1:
                longer = np.flatnonzero(rest[alive] >= size)
                alive = alive[longer]
                key = key[longer] * _STEP + wide[alive + (size - 1)]
            hit, found = pieces.find(key)
            if size == 1:  # a character that is no piece is written as its bytes
                odd = np.setdiff1d(alive, hit, assume_unique=True)
                at, to, place = [odd], [odd + 1], [np.full(len(odd), -1)]
            at.append(alive[hit])
            to.append(alive[hit] + size)
            place.append(found)
        at, to, place = np.concatenate(at), np.concatenate(to), np.concatenate(place)
        weight = np.append(pieces.scores, pieces.floor)[place]

        # Log of the summed weight of all ways to the word's end, from the end backwards.
        left = rest[at]
        order = np.lexsort((at, left)) if left.max() > 1 << 15 else np.argsort(left.astype(np.int64) * n + at)
        at, to, place, weight, left = at[order], to[order], place[order], weight[order], left[order]
        total = np.zeros(n + 1)
        log_p = np.empty(len(at))
        new = np.flatnonzero(np.diff(at, prepend=-1))
        sizes = np.flatnonzero(np.diff(left, prepend=-1))
        groups = np.searchsorted(new, np.append(sizes, len(at)))
        for i, a in enumerate(sizes):
            b = sizes[i + 1] if i + 1 < len(sizes) else len(at)
            begins = new[groups[i]:groups[i + 1]]
            ways = weight[a:b] + np.where(to[a:b] - at[a:b] == left[a], 0.0, total[to[a:b]])
            top = np.maximum.reduceat(ways, begins - a)
            count = np.diff(np.append(begins, b))
            total[at[begins]] = here = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, count)), begins - a))
            log_p[a:b] = ways - np.repeat(here, count)
        order = np.argsort(at, kind="stable")
        self.at, self.to, self.log_p = at[order], to[order], log_p[order]
        self.piece = np.append(pieces.ids, np.int32(-1))[place[order]]
        self.rate = np.exp(-self.log_p)
        # A step's place in its word, for draws that do not depend on the layout.
        self.place = ((np.repeat(length, length) - rest)[self.at] * 256 + self.to - self.at).astype(np.uint64)
        self.first = np.searchsorted(self.at, np.arange(n + 1))

    def _walk(self, token: np.ndarray, here: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Draw a path from a position of each token to its end, all tokens at once.

        Gives the tokens, the steps that could be taken, how far each draw was from the
        best of its position, whether it was taken and where positions begin; in text order.
        """
        parts = []
        while len(here):
            count = self.first[here + 1] - self.first[here]
            step, begins = _spread(self.first[here], count)
            draw = _exponential(np.repeat(seed, count) + self.place[step]) * self.rate[step]
            gap = draw - np.repeat(np.minimum.reduceat(draw, begins), count)
            fresh = np.zeros(len(step), bool)
            fresh[begins] = True
            best = gap == 0
            parts.append((np.repeat(token, count), step, gap, best, fresh))
            here = self.to[step[best]]
            on = here < self.ends[token]
            here, token, seed = here[on], token[on], seed[on]
        if not parts:
            return tuple(np.empty(0, t) for t in (np.int64, np.int64, float, bool, bool))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(c[order] for c in columns)

    def sample(self, k: int, seeds: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """Per text up to k distinct paths as (steps, log probability, log inclusion probability).

        A text's draws depend on its seed alone, not on the texts around it.
        """
        found: list[list] = [[] for _ in range(len(self.bounds) - 1)]
        # worth, tie break, steps so far, their log probability, next token and position in it
        queues: list[list] = [[(float(w), 0, np.empty(0, np.int64), 0.0, int(a), -1)] for w, a in
                              zip(_exponential(seeds), self.bounds[:-1], strict=True)]
        for turn in range(1, k + 1):
            turns = [(t, heapq.heappop(q)) for t, q in enumerate(queues) if q]
            if not turns:
                break
            begin = np.array([x[4] for _, x in turns])
            text = np.array([t for t, _ in turns])
            end = self.bounds[text + 1]
            token, starts = _spread(begin, end - begin)
            here = self.begins[token]
            inside = np.array([x[5] for _, x in turns])
            cut = (inside >= 0) & (begin < end)
            here[starts[cut]] = inside[cut]
            token, step, behind, taken, fresh = self._walk(
                token, here, mix(np.repeat(mix(seeds[text] + np.uint64(turn)), end - begin)
                                 + (token - np.repeat(self.bounds[text], end - begin)).astype(np.uint64)))
            cuts = np.searchsorted(token, np.stack((begin, end)))
            log_p = self.log_p[step]
            sums = np.concatenate(([0.0], np.cumsum(np.where(taken, log_p, 0.0))))
            place = np.flatnonzero(fresh)
            before = np.repeat(sums[place], np.diff(np.append(place, len(step))))
            for i, (t, (worth, _, past, so_far, _, _)) in enumerate(turns):
                a, b = cuts[0, i], cuts[1, i]
                prefix = so_far + before[a:b] - sums[a]
                with np.errstate(over="ignore", invalid="ignore"):
                    passed = worth + np.exp(-prefix) * behind[a:b]
                own = taken[a:b]
                passed[own] = np.inf
                path = step[a:b][own]
                room = k - len(found[t])
                near = np.argpartition(passed, room)[:room] if len(passed) > room else np.arange(len(passed))
                for e in near[np.isfinite(passed[near])]:
                    s, word = step[a + e], int(token[a + e])
                    position = place[np.searchsorted(place, a + e, "right") - 1]
                    kept = path[: int(np.count_nonzero(own[: position - a]))]
                    after = int(self.to[s])
                    done = after == self.ends[word]
                    heapq.heappush(queues[t], (
                        float(passed[e]), (len(found[t]) << 40) + int(e), np.concatenate((past, kept, [s])),
                        float(prefix[e] + self.log_p[s]), word + done, -1 if done else after))
                found[t].append((np.concatenate((past, path)), float(so_far + sums[b] - sums[a])))
        # The best path left out sets the bar that the others had to clear.
        return [[(steps, p, _log_inclusion(p, q[0][0] if q else np.inf)) for steps, p in got]
                for got, q in zip(found, queues, strict=True)]

    def ids(self, steps: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Piece ids of a path, characters outside the model as byte pieces."""
        out = self.piece[steps]
        odd = np.flatnonzero(out < 0)
        if not len(odd):
            return out
        parts, last = [], 0
        for i in odd:
            code = int(self.codes[self.at[steps[i]]])
            char = (chr(code) if code else SPACE).encode("utf-8", "surrogatepass")
            parts += [out[last:i], pieces.byte_ids[np.frombuffer(char, np.uint8)]]
            last = i + 1
        return np.concatenate([*parts, out[last:]])


def _log_inclusion(log_p: float, bar: float) -> float:
    """Log of 1 - exp(-p * bar), the chance that a path of probability p clears the bar."""
    rate = log_p + np.log(bar)
    return rate if rate < -30 else float(np.log(-np.expm1(-np.exp(min(rate, 50.0)))))


def batches(texts: list[str], chars: int = 200_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``chars`` characters, at least one text each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sample_segmentations(docs: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text",
                         k: int = 2) -> DataFrame:
    """``docs`` with ``pieces`` (k arrays of piece ids), ``log_prob``, ``log_inclusion`` and ``reads_back``.

    Segmentations of one row differ; a text with fewer than k ways gives all of them.  Draws
    are seeded with ``key``: equal keys and texts give equal results.  ``log_inclusion``
    is the log of the probability that a segmentation is among the k, for weighting.
    Each segmentation is decoded again; ``reads_back`` tells whether that gives the text.
    Null counts as empty, whose one segmentation is the space that encoding adds.
    Columns named like the new ones are replaced.  A NUL character reads back as U+2581.
    """
    new = ("pieces", "log_prob", "log_inclusion", "reads_back")
    held = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*held.schema.fields, T.StructField("pieces", T.ArrayType(T.ArrayType(T.IntegerType()))),
                           *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in new[1:3]],
                           T.StructField("reads_back", T.ArrayType(T.BooleanType()))])

    def sample(arrived):
        pieces = Pieces(shared.value)
        for batch in arrived:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            seeds = batch.column("__seed").to_numpy().view(np.uint64)
            rows = batch.select([c for c in batch.schema.names if c != "__seed"])
            for a, b in batches(texts):
                lattice = Lattice(pieces, texts[a:b])
                found = lattice.sample(k, seeds[a:b])
                ids = [lattice.ids(steps, pieces) for ways in found for steps, _, _ in ways]
                counts = [len(ways) for ways in found]
                probs, inclusions = ([x[i] for ways in found for x in ways] for i in (1, 2))
                same = [pieces.decode(x.tolist()) == texts[t] for t, x in
                        zip(np.repeat(np.arange(a, b), counts).tolist(), ids, strict=True)]
                outer = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                inner = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in ids]))), pa.int32())
                lists = pa.ListArray.from_arrays(outer, pa.ListArray.from_arrays(inner, pa.array(np.concatenate(ids), pa.int32())))
                part = rows.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.ListArray.from_arrays(outer, pa.array(probs, pa.float64())),
                     pa.ListArray.from_arrays(outer, pa.array(inclusions, pa.float64())),
                     pa.ListArray.from_arrays(outer, pa.array(same, pa.bool_()))],
                    names=[*part.schema.names, *new])

    return held.withColumn("__seed", F.xxhash64(F.col(key))).mapInArrow(sample, schema)


def decode_pieces(df: DataFrame, model: bytes, *, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``df`` with the texts that arrays of piece ids stand for."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<string>")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Pieces(shared.value)
        for column in columns:
            yield column.map(lambda ways: None if ways is None else [known.decode(w.tolist()) for w in ways])

    return df.withColumn(into, decode(F.col(pieces)))
