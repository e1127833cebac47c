"""Turn trees of replies into single conversations for chat training.

Self-joins that double their reach at every step (parent, grandparent, four up, ...)
give each message its depth and the score of its path, so a thread of n turns takes
log2(n) joins.  Branches are ranked by score and the chosen ones written in a template
whose control strings cannot occur inside a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from dockflow.llm.common import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` of a text, and one more where some stand already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_threads(messages: DataFrame, *, tree: str = "tree_id", node: str = "node_id",
                   parent: str = "parent_id", role: str = "role", text: str = "text",
                   score: str | None = None, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen root-to-leaf path: (tree_id, branch, score, n_turns, formatted, loss_spans).

    A path scores the sum over its messages (null scores count 0); each tree gives its
    ``branches`` best paths, ties to the longer path and then to the smaller leaf id.
    ``formatted`` holds ``<|turn|>role<|text|>text<|end|>`` per message; ``loss_spans``
    gives start (from 0) and length, in code points, of the texts of ``trained_role``.

    A null tree id is one more tree.  A message whose parent is null or absent is a root.
    Of rows with equal tree and node id the greatest (parent, role, text) counts; rows
    with a null node id are left out, as are messages on a cycle, which no root reaches.
    Null roles and texts count as empty.
    """
    points = F.col(score).cast("double") if score else F.lit(0.0)
    rows = messages.select(
        F.struct(F.col(tree).alias("id")).alias("tree"), F.col(node).alias("node"),
        F.struct(F.col(parent).alias("parent"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text"),
                 F.coalesce(points, F.lit(0.0)).alias("score")).alias("m")).filter("node is not null")
    rows = saved(rows.groupBy("tree", "node").agg(F.max("m").alias("m")).select("tree", "node", "m.*"))

    known = rows.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = (rows.select("tree", "node", "parent", "score").join(known, ["tree", "parent"], "left")
             .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
                     F.lit(1).alias("depth")))
    steps = []
    # ``up`` is the ancestor 2**k above; score and depth cover the messages below it.
    limit = rows.count().bit_length() + 1
    while True:
        links = saved(links)
        if len(steps) == limit or not links.filter("up is not null").take(1):
            break
        steps.append(links.filter("up is not null").select("tree", "node", "up"))
        # Messages that have reached their root wait; only long threads go on.
        a, b = links.filter("up is not null").alias("a"), links.alias("b")
        links = (a.join(b, (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.node")))
                 .select("a.tree", "a.node", "b.up", (F.col("a.score") + F.col("b.score")).alias("score"),
                         (F.col("a.depth") + F.col("b.depth")).alias("depth"))
                 .unionByName(links.filter("up is null")))
    reached = links.filter("up is null").select("tree", "node", "score", "depth")

    parents = rows.select("tree", F.col("parent").alias("node")).filter("node is not null").distinct()
    best = W.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "node")
    leaves = (reached.join(parents, ["tree", "node"], "left_anti")
              .withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches))
    path = leaves.select("tree", "branch", F.col("score").alias("path_score"), "node")
    # Every distance to the leaf is one sum of powers of two, so each ancestor joins once.
    # Each step reads the path twice; saved, it stays one scan instead of doubling the plan.
    for step in reversed(steps):
        path = saved(path.unionByName(path.join(step, ["tree", "node"])
                                      .select("tree", "branch", "path_score", F.col("up").alias("node"))))
    turns = (path.join(reached.select("tree", "node", "depth"), ["tree", "node"])
             .join(rows.select("tree", "node", "role", "text"), ["tree", "node"])
             .groupBy("tree", "branch", "path_score")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == trained_role).alias("trained")))
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["text"]) + len(END)).alias("at"),
            F.when(p["trained"], F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length")))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return (turns.withColumn("parts", parts)
            .select(F.col("tree.id").alias("tree_id"), "branch", F.col("path_score").alias("score"),
                    F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
                    .alias("formatted"), spans.alias("loss_spans")))


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Messages (tree_id, node_id, parent_id, role, text) of flat conversations: each row
    answers the one before it by turn; equal turns go by role and text, null turns first."""
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return (conversations.withColumn("node_id", place)
            .select(F.col("conv_id").alias("tree_id"), "node_id",
                    F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"), "role", "text"))


def read_back(threads: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, parsed from the text alone."""
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>", -1), lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"] + 1, s["length"]))), "")
    return (threads.withColumn("turns", turns).withColumn("learned", learned)
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and read them back."""
    return read_back(format_threads(chain_turns(conversations)))
