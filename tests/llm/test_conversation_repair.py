"""Conversation repairs against a search of all edits.  All turns are made up for these tests."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from dockflow.llm.conversation_repair import cheapest_edits, repair_report

FINAL = re.compile(r"(s?(ua)+)?")


def every_repair(rows: list[tuple[str, int]]) -> tuple[int, str, str]:
    """(cost, audit, roles) by trying edits in order of cost; rows are (role initial, fault)."""
    queue, seen = [(0, "", "", 0)], set()
    while queue:
        cost, audit, roles, i = heappop(queue)
        if i == len(rows) and FINAL.fullmatch(roles):
            return cost, audit, roles
        ending = (i, roles[-1:])
        if ending in seen or not any(FINAL.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        seen.add(ending)
        for new in "ua":
            heappush(queue, (cost + 2, audit + "I", roles + new, i))
        if i < len(rows):
            role, fault = rows[i]
            heappush(queue, (cost + 3, audit + "D", roles, i + 1))
            if fault < 2:
                heappush(queue, (cost + fault, audit + "K", roles + role, i + 1))
                for new in "ua":
                    heappush(queue, (cost + fault + 2, audit + "R", roles + new, i + 1))
    raise AssertionError


def test_search_finds_the_least_cost_and_audit():
    draw = random.Random(3)
    for _ in range(1500):
        rows = [(draw.choice("suauaua?"), draw.choice((0, 0, 0, 1, 2, 3))) for _ in range(draw.randrange(12))]
        codes = "".join(chr(65 + 4 * "sua?".index(role) + fault) for role, fault in rows)
        assert cheapest_edits(codes) == every_repair(rows)[:2], rows


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        text = text or ""
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append(3 if not last else 2 if (role or "", text) in seen else int(last not in ".!?"))
        seen.add((role or "", text))
    initials = [(r[1] or "?")[:1] for r in rows]
    cost, audit, roles = every_repair(list(zip(initials, faults, strict=True)))
    source, out, at = iter(rows), [], 0
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source)
        if edit != "D":
            new = {"u": "user", "a": "assistant"}.get(roles[at])
            out.append(f"{role if edit == 'K' else new}:{text or ''}")
            at += 1
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count(3), faults.count(2), faults.count(1),
            illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest())


def test_report_equals_a_plain_one(spark):
    draw = random.Random(11)
    talks: dict[int | None, list] = {}
    for conv in [None, *range(40)]:
        talks[conv] = [(draw.choice((None, i, i, i, i + 2)), draw.choice(("system", "user", "assistant", "user", "assistant", None, "tool")),
                        draw.choice(("Yes.", "No!", "cut off", "", None, " \n", f"Turn {i}?\t", "é "))) for i in range(draw.randrange(1, 14))]
    talks[7] += talks[7]
    talks[41] = [(i, ("user", "assistant")[i % 2], f"Turn {i} of a long talk.") for i in range(3000) if i % 100]
    rows = [(conv, *r, "x") for conv, turns in talks.items() for r in turns]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string")
    got = {r[0]: tuple(r[1:]) for r in repair_report(messages).collect()}
    assert got == {conv: plain_report(turns) for conv, turns in talks.items()}
    assert repair_report(messages.limit(0)).collect() == []
