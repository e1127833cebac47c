"""Dashboard reports over the star tables, as lazy DataFrames.

Every report takes a `Star` (stored tables or the one-pass rebuild).  Aggregates
run before joins, so only one row per city or station meets a dimension, and the
"current" reports read one partition date chosen by a scalar subquery that Spark
evaluates once and uses to prune partitions of stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.networks import HEADLINE_CITIES
from dockflow.plans.star import Star
from dockflow.plans.station_sums import station_means

BINS = 30


def max_date(star: Star, table: str) -> Column:
    """Greatest created_date of a table, null if it is empty: a constant that prunes partitions
    while planning where the load days are known, else a scalar subquery."""
    days = (star.load_days or {}).get(table)
    if days is None:
        return getattr(star, table).agg(F.max("created_date")).scalar()
    return F.lit(days[-1] if days else None).cast("date")


def latest(star: Star, table: str) -> DataFrame:
    """Rows of a snapshot on its own greatest created_date."""
    return getattr(star, table).where(F.col("created_date") == max_date(star, table))


def latest_snapshot(star: Star) -> DataFrame:
    return latest(star, "station_snapshot").select(
        "id", "code", "name", "city_code", "status", "capacity", "created_date")


def max_load_date(star: Star) -> DataFrame:
    one = star.fact_statement.sparkSession.range(1)
    parts = [one.select(F.lit(table).alias("table_name"), max_date(star, table).alias("max_created_date"))
             for table in ("station_snapshot", "statement_snapshot", "city_snapshot", "fact_statement")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facts_on_station_date(star: Star) -> DataFrame:
    """Facts dated on the station snapshot's greatest load date (which may be earlier
    than the fact table's own)."""
    return star.fact_statement.where(F.col("created_date") == max_date(star, "station_snapshot")).select(
        "station_id", "city_id", "bicycle_docks_available", "bicycle_available", "created_date")


def valid_city_code(star: Star) -> DataFrame:
    return star.station_snapshot.where(C.valid_city_code(F.col("city_code"))).select(
        "id", "created_date", "city_code")


def is_headline(name_col) -> "F.Column":
    """Lower-cased name equals a headline city exactly (spaces and accents matter)."""
    return F.lower(name_col).isin(*HEADLINE_CITIES)


def city_name_in(star: Star) -> DataFrame:
    return star.dim_city.where(is_headline(F.col("name"))).select("id", "name", "nb_inhabitants")


def station_locations(star: Star) -> DataFrame:
    """Every known station, retired ones included, for the map."""
    return star.dim_station.select(
        "id", F.col("name").alias("station_name"), "address", "status", "longitude", "latitude",
        "capacity")


def status_filter(star: Star, choice: str = "NON") -> DataFrame:
    """Stations whose status equals `choice` exactly; 'All' keeps every station."""
    rows = station_locations(star)
    if choice != "All":
        rows = rows.where(F.col("status") == F.lit(choice))
    return rows.select("id", "station_name", "status", "capacity")


def join_statement_station(star: Star) -> DataFrame:
    st = latest(star, "statement_snapshot")
    stations = latest(star, "station_snapshot").select(F.col("id").alias("station_id"), "city_code")
    return st.join(stations, "station_id").select(
        "station_id", "city_code", "bicycle_docks_available", "bicycle_available")


def join_station_city(star: Star) -> DataFrame:
    stations = latest(star, "station_snapshot").where(C.valid_city_code(F.col("city_code")))
    cities = latest(star, "city_snapshot").select(
        F.col("id").alias("city_code"), F.col("name").alias("city_name"), "nb_inhabitants")
    return stations.select("id", "city_code").join(cities, "city_code").select(
        "id", "city_code", "city_name", "nb_inhabitants")


def sum_docks_by_city(star: Star) -> DataFrame:
    return facts_on_station_date(star).groupBy("city_id").agg(
        F.sum("bicycle_docks_available").cast("bigint").alias("sum_bicycle_docks_available"))


def join_city_totals(star: Star) -> DataFrame:
    cities = star.dim_city.select(F.col("id").alias("city_id"), "name", "nb_inhabitants")
    return sum_docks_by_city(star).join(cities, "city_id").select(
        "city_id", "name", "nb_inhabitants", "sum_bicycle_docks_available")


def docks_by_city(star: Star) -> DataFrame:
    """Current free docks of the headline cities; namesake communes stay separate
    rows and a city without facts is absent."""
    return join_city_totals(star).where(is_headline(F.col("name"))).select(
        "city_id", "name", "sum_bicycle_docks_available")


def rank_rows(df: DataFrame, value: str, key: str, k: int | None = None) -> DataFrame:
    """Ranks rows by `value` descending (nulls last), ties by `key` ascending.  With
    `k`, only the first k are kept, taken with a top-k sort per partition first."""
    order = [F.desc_nulls_last(value), F.asc(key)]
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def cities_ranked(star: Star) -> DataFrame:
    return rank_rows(docks_by_city(star), "sum_bicycle_docks_available", "city_id").select(
        "rank", "city_id", "name", "sum_bicycle_docks_available")


def kpi_total_docks(star: Star) -> DataFrame:
    return docks_by_city(star).agg(
        F.coalesce(F.sum("sum_bicycle_docks_available"), F.lit(0)).cast("bigint").alias("total_docks"))


def avg_bikes_by_station(star: Star) -> DataFrame:
    return station_means(star.fact_statement, star.station_sums).withColumnRenamed("mean", "avg_bicycle_available")


def avg_bikes_per_station(star: Star) -> DataFrame:
    """All-time mean of bikes present per station.  The column keeps the dashboard's
    name avg_dock_available although it averages bikes, not docks."""
    means = station_means(star.fact_statement, star.station_sums).select(
        "station_id", F.col("mean").alias("avg_dock_available"))
    stations = star.dim_station.select(F.col("id").alias("station_id"), "name", "code", "address")
    return means.join(stations, "station_id").select(
        "station_id", "name", "code", "address", "avg_dock_available")


def kpi_station_count(star: Star) -> DataFrame:
    counts = star.dim_station.agg(
        F.count("*").alias("all"),
        F.count_if(F.col("status") == "OUI").alias("oui"),
        F.count_if(F.col("status") == "NON").alias("non"))
    return counts.select(F.expr(
        "stack(3, 'All', `all`, 'OUI', oui, 'NON', non) AS (status_choice, stations)"))


def kpi_reporting_stations(star: Star) -> DataFrame:
    return avg_bikes_per_station(star).agg(F.count("*").alias("stations"))


def kpi_mean_bikes(star: Star) -> DataFrame:
    return avg_bikes_per_station(star).agg(
        C.round_half_even_2(F.avg("avg_dock_available")).alias("mean_bikes"))


def top_stations(star: Star, k: int = 10) -> DataFrame:
    return rank_rows(avg_bikes_per_station(star), "avg_dock_available", "station_id", k).select(
        "rank", "station_id", "name", "code", "address", "avg_dock_available")


def equal_width_histogram(values: DataFrame, col: str, bins: int = BINS) -> DataFrame:
    """`bins` equal-width bins between the smallest and largest non-null value, empty
    bins included; the maximum goes to the last bin; all values fall in bin 1 when
    they are equal.  Two small aggregates, no join of the data with the bins."""
    v = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    stats = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    edges = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    lo, hi = v.agg(F.min("x")).scalar(), v.agg(F.max("x")).scalar()
    binned = v.select(
        F.when(hi == lo, F.lit(1)).otherwise(
            F.least(F.lit(bins), (F.floor((F.col("x") - lo) / ((hi - lo) / F.lit(bins))) + 1)
                    .cast("int"))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("stations"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("stations"), F.lit(0)).cast("bigint").alias("stations"))


def bikes_histogram(star: Star) -> DataFrame:
    return equal_width_histogram(avg_bikes_per_station(star), "avg_dock_available")


def dashboard_figures(star: Star) -> DataFrame:
    """Every figure of the dashboard as one (panel, item, value) row."""
    panels = [
        ("stations", kpi_station_count(star), "status_choice", "stations"),
        ("city_docks", docks_by_city(star), "city_id", "sum_bicycle_docks_available"),
        ("top_stations", top_stations(star), "station_id", "avg_dock_available"),
        ("total_docks", kpi_total_docks(star), None, "total_docks"),
        ("reporting_stations", kpi_reporting_stations(star), None, "stations"),
        ("mean_bikes", kpi_mean_bikes(star), None, "mean_bikes"),
    ]
    rows = [df.select(F.lit(panel).alias("panel"), (F.col(item) if item else F.lit("")).alias("item"),
                      F.col(value).cast("double").alias("value")) for panel, df, item, value in panels]
    return reduce(DataFrame.unionByName, rows)
