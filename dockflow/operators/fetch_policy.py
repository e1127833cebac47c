"""Fetch outcomes: which fetches are usable and which runs an error aborts.

A run is every fetch sharing one run_started_at.  A 200 answer is usable, a 404 from
a station feed is an empty payload, anything else aborts the whole run, and no
record of an aborted run may reach a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.networks import STATION_FEEDS


def decision(http_status, feed):
    return (
        F.when(http_status == 200, "ok")
        .when((http_status == 404) & feed.isin(*STATION_FEEDS), "empty")
        .otherwise("abort")
    )


def classify_fetches(feed_fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id with its decision and whether its run aborted.

    Repeated log lines are exact copies, so one row per fetch_id is kept.  The run
    flag comes from a per-run aggregate (one row per run) joined back; Spark picks
    a broadcast or a shuffle join for it from the runtime size.
    """
    fetches = feed_fetches.dropDuplicates(["fetch_id"]).withColumn(
        "decision", decision(F.col("http_status"), F.col("feed"))
    )
    runs = fetches.groupBy("run_started_at").agg(
        F.bool_or(F.col("decision") == "abort").alias("run_aborted")
    )
    return fetches.join(runs, "run_started_at").select(
        "fetch_id", "feed", "run_date", "run_started_at", "page", "fetched_at",
        "http_status", "decision", "run_aborted",
    )


def open_runs(feed_fetches: DataFrame) -> DataFrame:
    """Runs whose fetches are not all logged yet: (run_date, run_started_at).

    A run fetches every station feed, page by page from 0, so a feed without a line or a
    gap in its pages tells that lines are missing.  A missing last page leaves no gap.
    """
    feeds = feed_fetches.where(F.col("feed").isin(*STATION_FEEDS)).groupBy("run_date", "run_started_at", "feed").agg(
        F.max("page").alias("last"), F.count_distinct("page").alias("pages"))
    whole = feeds.where("pages = last + 1").groupBy("run_started_at").agg(F.count("*").alias("feeds")).where(
        F.col("feeds") == len(STATION_FEEDS))
    return feed_fetches.select("run_date", "run_started_at").distinct().join(whole, "run_started_at", "left_anti")


def usable_fetches(classified: DataFrame) -> DataFrame:
    """Fetches whose records may be loaded: answered 200 in a run that did not abort."""
    return classified.where((F.col("decision") == "ok") & ~F.col("run_aborted")).select(
        "fetch_id", "feed", "run_date", "run_started_at", "page"
    )


def landed_fetches(classified: DataFrame) -> DataFrame:
    """Fetches of non-aborted runs that leave a payload: 200 answers and 404 empties."""
    return classified.where(F.col("decision").isin("ok", "empty") & ~F.col("run_aborted"))


def load_days(classified: DataFrame) -> DataFrame:
    """Run dates with at least one non-aborted run: the days a load runs for."""
    return classified.where(~F.col("run_aborted")).select(
        F.col("run_date").alias("load_date")
    ).distinct()


def aborted_runs(classified: DataFrame) -> DataFrame:
    """Aborted runs with each failing fetch's feed and status."""
    return classified.where(F.col("decision") == "abort").select(
        "run_date", "run_started_at", "fetch_id", "feed", "page", "http_status"
    )
