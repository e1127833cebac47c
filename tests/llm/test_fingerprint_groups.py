"""Fingerprint groups against a plain search of all pairs.  All rows are made up for these tests."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from dockflow.llm.fingerprint_groups import fingerprint, fingerprint_groups, fingerprint_links


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(codes: list[int], bits: int) -> list[int]:
    """Smallest place that links lead to from each code."""
    root = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if root[i] != root[j] and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice((3, 60, 200)))
        for _ in range(6):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows) + 3, draw.choice((" ", "\n ", "\t")).join(copy)))
    return [*rows, (1, None), (2, ""), (90, " \t\n"), (91, "É Ünï ÀB c 🙂 x"), (91, "É Ünï ÀB c 🙂 x"),
            (None, "one text without an id"), (92, "ONE text without an ID"), (None, "another, and alone"), (93, "word " * 70_000)]


def test_groups_equal_a_search_of_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, code string, root int")
    codes = [plain_fingerprint(t) for _, t in rows]
    roots = plain_roots(codes, 4)
    smallest = {r: min((d for (d, _), q in zip(rows, roots, strict=True) if q == r and d is not None), default=None) for r in roots}
    want = sorted(((d, c, smallest[r]) for (d, _), c, r in zip(rows, codes, roots, strict=True)), key=str)
    got = fingerprint_groups(docs).collect()
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=str) == want
    assert len({r[2] for r in got}) < len({r[1] for r in got})  # some groups hold different fingerprints
    assert fingerprint_groups(docs.limit(0)).collect() == []


def test_links_of_large_buckets(spark):
    draw = random.Random(7)
    codes = {0}
    for _ in range(400):  # chains of codes a few bits apart, most of them in the same buckets
        codes.add(draw.choice(sorted(codes)) ^ sum(1 << b for b in draw.sample(range(64), draw.choice((3, 4, 5, 6)))))
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    edges = fingerprint_links(spark.createDataFrame([(c,) for c in signed], "code long"), block=16).collect()
    place = {c: i for i, c in enumerate(signed)}
    root = list(range(len(codes)))
    for a, b in edges:
        low, high = sorted((root[place[a]], root[place[b]]))
        root = [low if r == high else r for r in root]
    assert root == plain_roots(codes, 4)


def test_fingerprint_of_bytes():
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"A b\tC d") == fingerprint(b"a  b c d ") != fingerprint(b"a b c e")
