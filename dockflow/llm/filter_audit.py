"""How document filters interact: what each one removes in every order of application.

Documents are reduced to counts per set of failed filters.  A recursive query then grows
the orders filter by filter and tells, per set, what each step does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from dockflow.llm.common import saved

SPACES = r"[\x20\x09-\x0D]+"

# Every prefix of every order of the filters, with its effect on every set (mask) of failed
# filters.  ``applied`` holds the filters of the prefix, ``bit`` its last one.
STEPS_SQL = """
WITH RECURSIVE steps (filter_order, step, applied, bit, mask, removed, redundant) AS (
  SELECT '', 0, 0, 0, mask, false, false FROM {masks}
  UNION ALL
  SELECT concat(filter_order, substring(:filters, i + 1, 1)), step + 1, applied | shiftleft(1, i), shiftleft(1, i), mask,
         (mask & shiftleft(1, i)) > 0 AND (mask & applied) = 0,
         (mask & shiftleft(1, i)) > 0 AND (mask & applied) > 0
  FROM (SELECT *, explode(sequence(0, length(:filters) - 1)) AS i FROM steps WHERE step < length(:filters))
  WHERE (applied & shiftleft(1, i)) = 0
)
SELECT c.part, s.filter_order, s.step,
       sum(if((s.mask & s.applied) = 0, c.docs, 0)) AS kept,
       sum(if(s.removed, c.docs, 0)) AS removed,
       sum(if(s.redundant, c.docs, 0)) AS redundant,
       sum(if(s.mask = s.bit, c.docs, 0)) AS unique_fails,
       sum(if(s.removed, c.good, 0)) AS good_lost,
       sum(if(s.removed, c.toxic, 0)) AS toxic_lost
FROM steps s JOIN {cells} c ON s.mask = c.mask
WHERE s.step > 0
GROUP BY c.part, s.filter_order, s.step
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter.

    A: under 200 words; B: under half of the words are distinct; C: over 3% of the
    characters are A-Z; D: holds one of ``#$%&*|``.  Words end at ASCII white space.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """(part, mask, docs, good, toxic): documents per part and set of failed filters.

    Bit i of ``mask`` stands for filter i of A to E; E is failed by a text that a smaller
    doc_id has too.  Null texts count as empty, null parts as ''.  A null doc_id is neither
    smaller nor greater than others, and has no labels.  A document is good or toxic if any
    of its labels says so.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    rows = (docs.select(F.col(doc_id).alias("id"), whole.alias("text"), F.coalesce(F.col(part), F.lit("")).alias("part"))
            .select("id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest")))
    known = (labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    kind = ["digest", "part", "mask", "good", "toxic"]
    counted = (rows.join(known, "id", "left").fillna(0, ["good", "toxic"])
               .groupBy(*kind, "id").agg(F.count(F.lit(1)).alias("n")))
    # Copies are merged to a few rows per text before the smallest id of a text is looked up.
    merged = counted.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("least"))
    first = F.col("least.id") == F.min("least.id").over(W.partitionBy("digest"))
    fine = F.col("nameless") + F.when(first, F.col("least.n")).otherwise(0)
    return (merged.withColumn("fine", fine)
            .select("part", "good", "toxic", F.explode(F.array(
                F.struct("mask", F.col("fine").alias("n")),
                F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("fine")).alias("n")))).alias("cell"))
            .groupBy("part", "cell.mask").agg(F.sum("cell.n").alias("docs"), F.sum(F.col("cell.n") * F.col("good")).alias("good"),
                                              F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")))


def audit_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of ``filters`` and step in it, zeros included.

    Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but were removed before), ``unique_fails`` (fail its filter only),
    ``good_lost`` and ``toxic_lost`` among the removed.  ``shapley`` sums what the step's
    filter removes in all orders.  Without cells the result is empty.
    """
    spark = cells.sparkSession
    masks = spark.range(1 << len(filters)).select(F.col("id").cast("int").alias("mask"))
    steps = saved(spark.sql(STEPS_SQL, {"filters": filters}, masks=masks, cells=cells))
    orders = steps.filter(F.col("step") == len(filters)).select("part", F.col("filter_order").alias("whole"))
    prefixes = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))).withColumn(
        "filter_order", F.expr("left(whole, step)"))
    same = W.partitionBy("part", F.expr("right(filter_order, 1)"))
    return (prefixes.join(steps, ["part", "filter_order", "step"])
            .withColumn("shapley", F.sum("removed").over(same)).drop("filter_order")
            .select("part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant",
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))
