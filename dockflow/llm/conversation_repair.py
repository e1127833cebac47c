"""Repair damaged conversations with the fewest changes to their turns.

Every turn is reduced to one character that tells its role and fault.  A branch-and-bound
search over these characters finds the cheapest edits after which an optional system turn
is followed by alternating user and assistant turns; the edits are then applied to the
rows.  Rows stay in sorted ranges, so one long conversation is spread over many tasks;
only its characters, and the audit made of them, meet in one place.
"""

from __future__ import annotations

from array import array
from hashlib import sha256
from itertools import islice, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import saved

FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
OTHER = 3  # system, user and assistant turns are 0, 1 and 2
# The last turn so far is none, a system, user or assistant turn; what may follow each.
ROLES = (None, "system", "user", "assistant")
FOLLOWS = (2, 2, 3, 2)
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
PIECE = 33  # monotonically_increasing_id counts rows in the bits below
FAR = 1 << 60


def _least(after: list[int]) -> list[int]:
    """Costs to complete from each last turn when up to two turns may be inserted first."""
    return [min(after[q], INSERT + after[FOLLOWS[q]], 2 * INSERT + after[FOLLOWS[FOLLOWS[q]]]) for q in range(4)]


def completion_costs(turns: str) -> array:
    """At 4 * i + q the least cost to repair the turns from i on after the last turn q."""
    costs = array("q", bytes(32 * (len(turns) + 1)))
    after = _least([0, FAR, FAR, 0])
    costs[4 * len(turns):] = array("q", after)
    for i in range(len(turns) - 1, -1, -1):
        role, fault = divmod(ord(turns[i]) - 65, 4)
        here = [c + DELETE for c in after]
        if fault <= TRUNCATED:
            for q in range(4):
                here[q] = min(here[q], fault + REROLE + after[FOLLOWS[q]])
                if role != OTHER and (FOLLOWS[q] == role + 1 or q == role == 0):
                    here[q] = min(here[q], fault + KEEP + after[role + 1])
        after = _least(here)
        costs[4 * i:4 * i + 4] = array("q", after)
    return costs


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and its edits as letters (Keep, Rerole, Delete, Insert), ties to the ASCII-least.

    Depth first, most promising branch first.  A branch ends where its place and last turn
    were reached at no higher cost before, or where the cost to complete it shows that
    it cannot beat the incumbent.
    """
    bound, reached, path = completion_costs(turns), {}, []
    best_cost, best = FAR, ""
    stack = [(0, 0, 0, 0, "")]
    while stack:
        i, last, cost, depth, letter = stack.pop()
        if reached.get(4 * i + last, FAR) <= cost or cost + bound[4 * i + last] >= best_cost:
            continue
        reached[4 * i + last] = cost
        del path[depth:]
        path.append(letter)
        if i == len(turns) and last in (0, 3):
            best_cost, best = cost, "".join(path)
            continue
        branches = [("I", i, FOLLOWS[last], INSERT)]
        if i < len(turns):
            role, fault = divmod(ord(turns[i]) - 65, 4)
            branches.append(("D", i + 1, last, DELETE))
            if fault <= TRUNCATED:
                branches.append(("R", i + 1, FOLLOWS[last], REROLE + fault))
                if role != OTHER and (FOLLOWS[last] == role + 1 or last == role == 0):
                    branches.append(("K", i + 1, role + 1, KEEP + fault))
        ranked = sorted(((c + bound[4 * j + q], way, j, q, cost + c) for way, j, q, c in branches), reverse=True)
        stack += [(j, q, total, depth + 1, way) for _, way, j, q, total in ranked]
    return best_cost, best


def _faulty(text: Column) -> Column:
    """Fault of a turn by its text alone: blank, or truncated if it ends without ``.!?``."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), FINE).otherwise(TRUNCATED))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv, at, turn, role, text, code) of (conv_id, turn, role, text) rows.

    ``at`` grows with conversation, turn (nulls first), role and text.  ``code`` is the
    character of the turn's role and first fault; a turn is a duplicate if role and text
    stand earlier in the conversation.
    """
    rows = saved(conversations.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id()))
    said = ["conv", "role", "digest"]
    digest = F.sha2("text", 256).alias("digest")
    repeated = (rows.select("conv", "role", digest, "at").groupBy(*said)
                .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(OTHER)
    fault = _faulty(F.col("text"))
    return (rows.select("*", digest).join(repeated, said, "left")
            .withColumn("fault", F.when((fault != BLANK) & (F.col("at") > F.col("first")), DUPLICATE).otherwise(fault))
            .select("conv", "at", "turn", "role", "text", F.char(65 + 4 * role + F.col("fault")).alias("code")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: (conv, gaps, blank, duplicate,
    truncated, illegal, cost, audit, pieces).

    ``gaps`` counts turn numbers missing between the smallest and largest; ``illegal``
    counts neighbours that are not system-user, user-assistant or assistant-user.
    ``pieces`` holds the characters of each run of the conversation's rows and its first ``at``.
    """
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def search(codes: pd.Series) -> pd.DataFrame:
        found = []
        for turns in codes:
            fault = [(ord(c) - 65) % 4 for c in turns]
            roles = [(ord(c) - 65) // 4 for c in turns]
            illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in pairwise(roles))
            found.append((fault.count(BLANK), fault.count(DUPLICATE), fault.count(TRUNCATED), illegal, *cheapest_edits(turns)))
        return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    in_order = F.array_sort(F.collect_list(F.struct("at", "code")))
    pieces = (turns.groupBy("conv", F.shiftright("at", PIECE).alias("piece")).agg(F.min("at").alias("first"), in_order.alias("codes"))
              .select("conv", "first", F.array_join("codes.code", "").alias("codes"))
              .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("pieces")))
    gaps = (turns.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    return (pieces.withColumn("found", search(F.array_join("pieces.codes", ""))).join(gaps, "conv")
            .select("conv", "gaps", "found.*", "pieces"))


def apply_repairs(turns: DataFrame, plans: DataFrame, rows: int = 100_000) -> DataFrame:
    """The repaired conversations: (conv, place, role, text), places from 0, inserted texts empty."""
    def steps(audit: str, pieces: list[dict]):
        """(row or None for an insertion, new role or None to keep it) of every turn that stays."""
        source = ((at, code) for p in pieces for at, code in enumerate(p["codes"], p["first"]))
        last = 0
        for letter in audit:
            at, code = (None, None) if letter == "I" else next(source)
            if letter == "K":
                last = (ord(code) - 65) // 4 + 1
                yield at, None
            elif letter != "D":
                last = FOLLOWS[last]
                yield at, ROLES[last]

    def edits(batches):
        for batch in batches:
            audits, pieces = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for c in range(len(batch)):
                whole, start = steps(audits[c], pieces[c]), 0
                while some := list(islice(whole, rows)):
                    ats, roles = zip(*some, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([c] * len(some))), pa.array(range(start, start + len(some)), pa.int64()),
                         pa.array(ats, pa.int64()), pa.array(roles, pa.string())], names=["conv", "place", "at", "new_role"])
                    start += len(some)

    kind = plans.schema["conv"].dataType.simpleString()
    kept = plans.select("conv", "audit", "pieces").mapInArrow(edits, f"conv {kind}, place long, at long, new_role string")
    return (kept.join(turns.select("at", "role", "text"), "at", "left")
            .select("conv", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): digest of each conversation's ``role:text`` lines in order.

    A digest needs its text in order, so one task reads a conversation, but row by row.
    """
    def digests(batches):
        current, digest, done = None, None, []
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for conv, place, role, text in rows:
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield out(done, batch)
            done = []
        if digest:
            yield out([(current, digest.hexdigest())], batch)

    def out(done, batch):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field(0).type),
                                           pa.array([d for _, d in done], pa.string())], names=["conv", "repaired_sha256"])

    kind = repaired.schema["conv"].dataType.simpleString()
    return (repaired.select("conv", "place", "role", "text").repartition("conv").sortWithinPartitions("conv", "place")
            .mapInArrow(digests, f"conv {kind}, repaired_sha256 string"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """What each conversation of (conv_id, turn, role, text) rows lacks, its cheapest repair and a digest of the result.

    Rows go by turn, nulls first, then by role and text.  Null roles and texts count as
    empty, a null conv_id is one more conversation; repeated rows are duplicates.  Turns
    that are blank or duplicates go.  See ``plan_repairs`` for the columns; a conversation
    of which nothing stays has the digest of an empty text.
    """
    turns = saved(ordered_turns(conversations))
    plans = saved(plan_repairs(turns))
    digests = conversation_digests(apply_repairs(turns, plans))
    return (plans.join(digests, "conv", "left")
            .select(F.col("conv.conv_id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
