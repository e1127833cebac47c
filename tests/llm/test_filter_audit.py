"""Filter orders against a plain loop over documents and permutations.  All rows are made up for these tests."""

import re
from itertools import permutations

from dockflow.llm.filter_audit import audit_orders, failure_cells

PROSE = " ".join(f"word{i}" for i in range(250))
DOCUMENTS = [
    (1, PROSE, "en"), (2, PROSE, "de"), (2, PROSE, "en"), (3, PROSE + " 100%", "en"), (4, "short", "en"), (5, "short", "en"),
    (6, "SHORT & LOUD", "en"), (7, "same same same " * 100, "en"), (8, "same Same same\n" * 100, "fr"), (9, None, "fr"), (10, "", None),
    (None, PROSE, "en"), (None, "short", None), (11, "X" * 10 + "x" * 323, "fr"), (12, PROSE + " A" * 70, "fr"), (12, PROSE + " A" * 70, "fr")]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (4, 1, 0), (5, 1, 0), (7, None, 1), (12, 1, None), (None, 1, 1), (99, 1, 1)]


def plain_audit() -> dict:
    good = {d for d, quality, _ in LABELS if d and quality == 1}
    toxic = {d for d, _, bad in LABELS if d and bad == 1}
    docs = []
    for doc_id, text, lang in DOCUMENTS:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in DOCUMENTS)}
        docs.append((lang or "", {f for f, yes in fails.items() if yes}, doc_id in good, doc_id in toxic))
    found, shapley = {}, {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                before = [d for d in docs if d[0] == part and f in d[1] and d[1] & set(order[:step - 1])]
                left = [d for d in left if f not in d[1]]
                found[part, order, step] = [len(left), len(gone), len(before), sum(d[0] == part and d[1] == {f} for d in docs),
                                            sum(d[2] for d in gone), sum(d[3] for d in gone)]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_orders_equal_a_plain_loop(spark):
    docs = spark.createDataFrame([(*d, 0, "x") for d in DOCUMENTS], "doc_id long, text string, lang string, mask int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = audit_orders(failure_cells(docs, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit()
    assert len(got) == 4 * 120 * 5
    assert audit_orders(failure_cells(docs.limit(0), labels)).collect() == []
