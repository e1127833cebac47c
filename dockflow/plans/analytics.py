"""History analytics over the snapshot and star tables: daily summaries, station
lifecycles and status changes, data-quality views and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.networks import PREFIX_TO_NETWORK
from dockflow.plans.reports import is_headline, join_station_city, latest
from dockflow.plans.star import Star


def network_name(station_id):
    """Name of the network that a station id's prefix stands for."""
    prefix = F.split_part(station_id, F.lit("-"), F.lit(1))
    expr = None
    for p, name in sorted(PREFIX_TO_NETWORK.items()):
        expr = F.when(prefix == p, name) if expr is None else expr.when(prefix == p, name)
    return expr


def network_daily_summary(star: Star) -> DataFrame:
    """Per network and load day: stations reporting, bikes present, free docks."""
    return star.statement_snapshot.groupBy(
        network_name(F.col("station_id")).alias("network"), "created_date"
    ).agg(
        F.count("*").alias("stations"),
        F.sum("bicycle_available").cast("bigint").alias("bikes"),
        F.sum("bicycle_docks_available").cast("bigint").alias("docks"),
    )


def docks_by_city_history(star: Star) -> DataFrame:
    """Free docks per headline city for every load day, named from the dimension."""
    totals = star.fact_statement.groupBy("created_date", "city_id").agg(
        F.sum("bicycle_docks_available").cast("bigint").alias("sum_bicycle_docks_available"))
    cities = star.dim_city.where(is_headline(F.col("name"))).select(F.col("id").alias("city_id"), "name")
    return totals.join(cities, "city_id").select(
        "created_date", "city_id", "name", "sum_bicycle_docks_available")


def city_availability_daily(star: Star) -> DataFrame:
    """Per city and day: stations, bikes, docks and the share of occupied slots.
    The fact key (station_id, city_id, created_date) is unique, so counting rows
    counts distinct stations without a second aggregation pass."""
    agg = star.fact_statement.groupBy("city_id", "created_date").agg(
        F.count("*").alias("stations"),
        F.sum("bicycle_available").cast("bigint").alias("bikes"),
        F.sum("bicycle_docks_available").cast("bigint").alias("docks"),
    )
    total = F.col("bikes") + F.col("docks")
    return agg.withColumn(
        "bike_share",
        F.when(total.isNull() | (total == 0), F.lit(None).cast("double")).otherwise(
            F.col("bikes").cast("double") / total),
    )


def station_status_changes(star: Star) -> DataFrame:
    """Status changes between a station's consecutive snapshot days (null versus a
    value is a change, null versus null is not)."""
    w = Window.partitionBy("id").orderBy("created_date")
    s = star.station_snapshot.select("id", "created_date", "status").withColumn(
        "changed",
        F.when(F.lag(F.lit(1)).over(w).isNull(), F.lit(0)).otherwise(
            F.when(F.col("status").eqNullSafe(F.lag("status").over(w)), F.lit(0)).otherwise(F.lit(1))),
    )
    return s.groupBy("id").agg(
        F.count("*").alias("days"),
        F.sum("changed").cast("bigint").alias("changes"),
        F.min_by("status", "created_date").alias("first_status"),
        F.max_by("status", "created_date").alias("last_status"),
    )


def station_lifecycle(star: Star) -> DataFrame:
    last_day = star.station_snapshot.agg(F.max("created_date")).scalar()
    return star.station_snapshot.groupBy("id").agg(
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
        F.count("*").alias("days"),
    ).withColumn("retired", F.col("last_seen") < last_day)


def stale_readings(star: Star, max_lag_days: int = 1) -> DataFrame:
    lag = F.datediff("created_date", "last_statement_date")
    return star.statement_snapshot.where(
        F.col("last_statement_date").isNotNull() & (lag > max_lag_days)
    ).select("station_id", "created_date", "last_statement_date", lag.cast("int").alias("lag_days"))


def capacity_overflow_readings(star: Star) -> DataFrame:
    """Readings whose bikes plus free docks exceed the station's capacity that day."""
    stations = star.station_snapshot.where(F.col("capacity").isNotNull()).select(
        F.col("id").alias("station_id"), "created_date", "capacity")
    st = star.statement_snapshot.where(
        F.col("bicycle_available").isNotNull() & F.col("bicycle_docks_available").isNotNull())
    j = st.join(stations, ["station_id", "created_date"])
    total = F.col("bicycle_available") + F.col("bicycle_docks_available")
    return j.where(total > F.col("capacity")).select(
        "station_id", "created_date", "capacity", "bicycle_available", "bicycle_docks_available",
        (total - F.col("capacity")).cast("int").alias("excess"))


def empty_full_station_days(star: Star) -> DataFrame:
    return star.fact_statement.groupBy("station_id").agg(
        F.count("*").alias("fact_days"),
        F.count_if(F.col("bicycle_available") == 0).alias("empty_days"),
        F.count_if(F.col("bicycle_docks_available") == 0).alias("full_days"),
    )


def stations_per_capita(star: Star) -> DataFrame:
    rows = join_station_city(star)
    per = rows.groupBy("city_code").agg(
        F.count("*").alias("stations"),
        F.max("city_name").alias("city_name"),
        F.max("nb_inhabitants").alias("nb_inhabitants"),
    )
    pop = F.col("nb_inhabitants")
    return per.select(
        "city_code", "city_name", "nb_inhabitants", "stations",
        F.when(pop.isNull() | (pop == 0), F.lit(None).cast("double")).otherwise(
            F.col("stations") * F.lit(10000.0) / pop).alias("stations_per_10k"),
    )


def commune_population_changes(star: Star) -> DataFrame:
    w = Window.partitionBy("id").orderBy("created_date")
    c = star.city_snapshot.select(
        "id", "created_date", F.col("nb_inhabitants").alias("current_inhabitants"),
        F.lag("nb_inhabitants").over(w).alias("previous_inhabitants"),
        F.row_number().over(w).alias("n"),
    )
    return c.where((F.col("n") > 1) & ~F.col("current_inhabitants").eqNullSafe(
        F.col("previous_inhabitants"))).select(
        "id", "created_date", "previous_inhabitants", "current_inhabitants")


_HISTORY_ATTRS = ["code", "name", "city_code", "address", "longitude", "latitude", "status", "capacity"]


def dim_station_history(star: Star) -> DataFrame:
    """Station attributes as validity intervals: consecutive snapshot rows with equal
    attributes (null equal to null) form one interval."""
    w = Window.partitionBy("id").orderBy("created_date")
    attrs = F.struct(*_HISTORY_ATTRS)
    s = star.station_snapshot.select("id", "created_date", *_HISTORY_ATTRS).withColumn(
        "_a", attrs).withColumn("_prev", F.lag("_a").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    s = s.withColumn("_new", F.when(F.col("_first") | ~F.col("_a").eqNullSafe(F.col("_prev")), 1).otherwise(0))
    s = s.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = s.groupBy("id", "_run").agg(
        F.min("created_date").alias("valid_from"),
        F.max("created_date").alias("valid_to"),
        F.max_by("_a", "created_date").alias("_a"),
    )
    last = Window.partitionBy("id")
    return runs.select(
        "id", "valid_from", "valid_to", *[F.col(f"_a.{c}").alias(c) for c in _HISTORY_ATTRS],
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def unknown_commune_stations(star: Star) -> DataFrame:
    stations = latest(star, "station_snapshot").where(C.valid_city_code(F.col("city_code")))
    cities = latest(star, "city_snapshot").select(F.col("id").alias("city_code"))
    return stations.join(cities, "city_code", "left_anti").select("id", "city_code", "city_name")


def approx_distinct_stations_by_city_day(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per city and day; one
    fixed-size sketch per group, merged map-side before the shuffle."""
    return star.fact_statement.groupBy("city_id", "created_date").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations"))


def approx_bikes_quantiles_by_city(star: Star, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of bikes present per city from a mergeable quantile
    summary (rank error at most n/accuracy), values taken from the data."""
    q = F.percentile_approx("bicycle_available", [0.5, 0.9], accuracy)
    return star.fact_statement.groupBy("city_id").agg(q.alias("_q")).select(
        "city_id", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_frequent_communes(paris_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Commune codes holding at least `min_share` of the non-null Paris records.

    One aggregation pass: per-task partial counts are combined before the shuffle, so
    memory is bounded by the number of distinct communes and a commune holding a
    third of the rows costs one row per task.  The counts are exact, which is within
    every error bound a heavy-hitter summary would give.
    """
    rows = paris_feed.where(F.col("code_insee_commune").isNotNull()).select("code_insee_commune")
    total = rows.agg(F.count("*")).scalar()
    counts = rows.groupBy("code_insee_commune").agg(F.count("*").alias("approx_records"))
    return counts.where(F.col("approx_records") >= total * F.lit(min_share))
