"""Find credentials in texts and tell live-looking ones from widely copied examples.

Every candidate keeps only a digest of its value.  Digests are counted over the whole
corpus by distinct repositories and owners: a value that many owners hold is an
example from documentation, one that a single owner holds may be a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import saved

# Kinds in report order: a cheap test, the pattern, its value group, the shortest value.
PATTERNS = {
    "assign": (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
               r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+))", 3, 6),
    "access": (r"AKIA[A-Z0-9]{16}", r"AKIA[A-Z0-9]+", 2, 20),
    "hex": (r"[0-9a-f]{24}", r"[0-9a-f]+", 2, 24),
}


def _found(text: Column, order: int, kind: str) -> Column:
    """Spans of one kind as structs (start, kind order, end, kind, value), leftmost first.

    The text is cut into pairs of the stretch before a match and the match; running
    sums of their lengths give positions in code points.
    """
    probe, pattern, value_group, shortest = PATTERNS[kind]
    # The end of the text is an alternative, so the tail after the last match is read once.
    cut = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, cut, F.lit(1)).alias("before"),
                          F.regexp_extract_all(text, cut, F.lit(2)).alias("match"),
                          F.regexp_extract_all(text, cut, F.lit(value_group)).alias("value"))
    span = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                               F.lit(kind).alias("kind"), x["value"].alias("value")))
        keep = F.length(x["value"]) >= shortest
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(state["spans"], one)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    return F.when(text.rlike(probe), F.aggregate(pieces, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(span))


def scan_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 repository: str = "doc_id", owner: str = "source",
                 example_owners: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, its secrets and what their spread says.

    ``secrets`` holds (start, end, kind, digest, owners, repositories, verdict) by start;
    positions count code points, ends are exclusive.  The verdict is ``example`` for a
    value that at least ``example_owners`` owners hold or that uses fewer than six
    different characters, ``live`` for a varied value of one owner, else ``shared``.
    A null text counts as empty and gives no secrets.  A null owner or repository counts
    as one more owner or repository.  Repeated rows get equal results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*[_found(whole, i, k) for i, k in enumerate(PATTERNS)]))
    light = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind_order"].alias("kind_order"), s["end"].alias("end"),
        s["kind"].alias("kind"), F.sha2(s["value"], 256).alias("digest"),
        (F.size(F.array_distinct(F.split(s["value"], ""))) >= 6).alias("varied")))
    scanned = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), F.xxhash64(whole).alias("text_key"),
        light.alias("found")))
    hits = (scanned.filter(F.size("found") > 0)
            .select("doc_id", "repository", "owner", "text_key", F.explode("found").alias("s"))
            .select("doc_id", "repository", "owner", "text_key", "s.*").distinct())
    spread = (hits.select("digest", F.coalesce("owner", F.lit("")).alias("owner"),
                          F.coalesce("repository", F.lit("")).alias("repository")).distinct()
              .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    verdict = (F.when((F.col("owners") >= example_owners) | ~F.col("varied"), "example")
               .when(F.col("owners") == 1, "live").otherwise("shared"))
    judged = (hits.join(spread, "digest")
              .groupBy("doc_id", "text_key")
              .agg(F.array_sort(F.collect_set(F.struct(
                  "start", "kind_order", "end", "kind", "digest", "owners", "repositories",
                  verdict.alias("verdict")))).alias("secrets")))
    s, j = scanned.alias("s"), judged.alias("j")
    return (s.join(j, F.col("s.doc_id").eqNullSafe(F.col("j.doc_id"))
                   & (F.col("s.text_key") == F.col("j.text_key")), "left")
            .select("s.doc_id", F.coalesce("j.secrets", F.array().cast(judged.schema["secrets"].dataType))
                    .alias("secrets")))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, the spans as text and their digest, and counts per verdict."""

    def n(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")

    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", n("kind", "assign").alias("n_assign"), n("kind", "access").alias("n_access"),
        n("kind", "hex").alias("n_hex"), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"),
        n("verdict", "live").alias("n_live"), n("verdict", "shared").alias("n_shared"),
        n("verdict", "example").alias("n_example"))
