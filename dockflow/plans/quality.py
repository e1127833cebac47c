"""Feed-quality reports over the raw fetch log and records: outages, late answers,
repeated records, unpaired GBFS stations and key violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import networks as N
from dockflow.operators import fetch_policy
from dockflow.operators.checks import key_violations
from dockflow.plans.snapshots import Batches, Snapshots
from dockflow.plans.star import days_for
from dockflow.functions import columns as C
from dockflow.sources.tables import RawFeeds


def feed_status_policy(feed_fetches: DataFrame) -> DataFrame:
    return fetch_policy.classify_fetches(feed_fetches).select(
        "fetch_id", "feed", "run_date", "run_started_at", "http_status", "decision", "run_aborted")


def feed_outage_report(feed_fetches: DataFrame) -> DataFrame:
    """Per feed and day: fetches, 404s, other failures, aborted runs, and whether a
    non-aborted run fetched the feed with 200 on every page."""
    c = fetch_policy.classify_fetches(feed_fetches)
    per_run = c.groupBy("feed", "run_date", "run_started_at").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("http_status") == 404).alias("not_found"),
        F.count_if((F.col("http_status") != 200) & (F.col("http_status") != 404)).alias("failed"),
        F.max("run_aborted").alias("aborted"),
        F.bool_and(F.col("http_status") == 200).alias("all_ok"),
    )
    return per_run.groupBy("feed", "run_date").agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum("not_found").cast("bigint").alias("not_found"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count_if(F.col("aborted")).alias("aborted_runs"),
        F.bool_or(F.col("all_ok") & ~F.col("aborted")).alias("usable"),
    )


def late_fetch_report(feed_fetches: DataFrame) -> DataFrame:
    f = feed_fetches.dropDuplicates(["fetch_id"])
    return f.where(F.to_date("fetched_at") > F.col("run_date")).select(
        "fetch_id", "feed", "run_date", "fetched_at",
        F.expr("timestampdiff(MINUTE, run_started_at, fetched_at)").cast("bigint").alias("delay_minutes"),
    )


def _fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of a whole record.  Hashes pass over nulls, so it also covers where they stand."""
    leaves = [f"{f.name}.{n}" for f in df.schema.fields if isinstance(f.dataType, T.StructType) for n in f.dataType.names]
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in [*df.columns, *leaves]])


def duplicate_record_report(raw: RawFeeds) -> DataFrame:
    """Per fetch: records, exact copies of an earlier record and repeated key values.

    Records of a fetch that share their key are compared by a hash of all columns, so
    only that is shuffled and not the records."""
    def per_fetch(df, key):
        # A fetch returns one page, so its records fit one task, and all counts follow from one shuffle.
        same_key = Window.partitionBy("fetch_id", "key").orderBy("record")
        records = df.select("fetch_id", F.col(key).alias("key"), _fingerprint(df).alias("record")).repartition("fetch_id")
        return records.select(
            "fetch_id", F.row_number().over(same_key).alias("n"),
            (F.col("record") == F.lag("record").over(same_key)).alias("copy"),
        ).groupBy("fetch_id").agg(F.count("*").alias("rows"), F.count_if("copy").alias("exact_copies"),
                                  F.count_if(F.col("n") == 2).alias("repeated_keys"))

    parts = [per_fetch(raw.paris_feed, "stationcode"), per_fetch(raw.stands_feed, "number"),
             per_fetch(raw.gbfs_status, "station_id"), per_fetch(raw.gbfs_information, "station_id"),
             per_fetch(raw.communes, "code")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    feeds = raw.feed_fetches.select("fetch_id", "feed").dropDuplicates(["fetch_id"])
    return out.where((F.col("exact_copies") > 0) | (F.col("repeated_keys") > 0)).join(
        feeds, "fetch_id", "left").select(
        "fetch_id", "feed", F.col("rows").cast("bigint").alias("rows"),
        F.col("exact_copies").cast("bigint").alias("exact_copies"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"))


def gbfs_unpaired_stations(raw: RawFeeds) -> DataFrame:
    """Station ids listed by only one of the two GBFS feeds of a non-aborted run in
    which both feeds answered 200."""
    c = fetch_policy.classify_fetches(raw.feed_fetches).where(~F.col("run_aborted"))
    gbfs = c.where(F.col("feed").isin(N.GBFS_STATUS_FEED, N.GBFS_INFORMATION_FEED))
    runs = gbfs.groupBy("run_started_at").agg(
        F.bool_and(F.col("http_status") == 200).alias("ok"),
        F.count_distinct("feed").alias("feeds"),
    ).where(F.col("ok") & (F.col("feeds") == 2)).select("run_started_at")
    fetches = gbfs.join(runs, "run_started_at").select("fetch_id", "feed", "run_started_at")

    def listed(records, feed):
        # Both sides grow with the feeds, and packed files look small enough to broadcast: the
        # hint keeps either from being gathered whole on the driver.
        of_feed = fetches.where(F.col("feed") == feed).hint("merge")
        return records.select("fetch_id", "station_id").join(of_feed, "fetch_id").select(
            "run_started_at", "station_id", (F.col("feed") == N.GBFS_STATUS_FEED).alias("by_status"))

    both = listed(raw.gbfs_status, N.GBFS_STATUS_FEED).unionByName(
        listed(raw.gbfs_information, N.GBFS_INFORMATION_FEED))
    return both.groupBy("run_started_at", "station_id").agg(
        F.bool_or("by_status").alias("status"), F.bool_and("by_status").alias("status_alone"),
    ).where(F.col("status") == F.col("status_alone")).select(
        "run_started_at", "station_id", F.when(F.col("status"), "status_only").otherwise("information_only").alias("side"))


def check_keys(raw: RawFeeds, classified: DataFrame | None = None) -> DataFrame:
    """Key values occurring more than once in a run's normalised batch, and null keys."""
    b = Batches.build(raw, classified=classified)
    return (
        key_violations(b.stations, "id", ["run_started_at"]).withColumn("table_name", F.lit("station_snapshot"))
        .unionByName(key_violations(b.statements, "station_id", ["run_started_at"])
                     .withColumn("table_name", F.lit("statement_snapshot")))
        .unionByName(key_violations(b.cities, "id", ["run_started_at"])
                     .withColumn("table_name", F.lit("city_snapshot")))
    ).select("table_name", "run_started_at", "key_value", "occurrences")


def check_foreign_keys(raw: RawFeeds, classified: DataFrame | None = None) -> DataFrame:
    """Per load day, the statements the fact load drops, by first failing reason:
    no_station, bad_city_code, unknown_city."""
    b = Batches.build(raw, classified=classified)
    snaps = Snapshots.from_batches(b)
    days = F.broadcast(days_for(b.classified, snaps).where(F.col("s_date").isNotNull()))
    st = snaps.statements.withColumnRenamed("created_date", "s_date").join(days, "s_date").select(
        "station_id", "load_date", "t_date", "c_date")
    stations = snaps.stations.select(
        F.col("id").alias("station_id"), F.col("created_date").alias("t_date"), "city_code",
        F.lit(True).alias("_station"))
    cities = snaps.cities.select(
        F.col("id").alias("city_code"), F.col("created_date").alias("c_date"), F.lit(True).alias("_city"))
    j = st.join(stations, ["station_id", "t_date"], "left").join(cities, ["city_code", "c_date"], "left")
    reason = (
        F.when(F.col("_station").isNull(), "no_station")
        .when(~C.valid_city_code(F.col("city_code")), "bad_city_code")
        .when(F.col("_city").isNull(), "unknown_city")
    )
    return j.select(F.col("load_date").alias("created_date"), reason.alias("reason")).where(
        F.col("reason").isNotNull()).groupBy("created_date", "reason").agg(F.count("*").alias("statements"))


def aborted_run_report(raw: RawFeeds, classified: DataFrame) -> DataFrame:
    """Aborted runs by the feed and status that aborted them, with the records they
    withheld and whether another run of the day was loaded."""
    run = ["run_date", "run_started_at"]
    aborted = classified.where("run_aborted").select(*run, "fetch_id")
    records = None
    for table in (raw.paris_feed, raw.stands_feed, raw.gbfs_status, raw.gbfs_information, raw.communes):
        counts = table.groupBy("fetch_id").agg(F.count("*").alias("n"))
        records = counts if records is None else records.unionByName(counts)
    withheld = aborted.join(records, "fetch_id").groupBy(*run).agg(F.sum("n").alias("records_withheld"))
    covered = classified.groupBy("run_date").agg(F.bool_or(~F.col("run_aborted")).alias("day_covered"))
    return (classified.where("decision = 'abort'").groupBy(*run, "feed", "http_status").agg(F.count("*").alias("pages"))
            .join(withheld, run, "left").join(covered, "run_date")
            .select(*run, "feed", "http_status", "pages",
                    F.coalesce("records_withheld", F.lit(0)).cast("bigint").alias("records_withheld"), "day_covered"))
