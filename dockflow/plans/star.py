"""Star schema: station and city dimensions and the daily availability fact.

The fact of load day D joins, from each snapshot separately, the rows of its
greatest created_date not after D.  `as_of_days` computes that mapping for every
load day at once from the distinct dates (one row per calendar day, so it is tiny
and broadcast), which lets the whole fact history be rebuilt in one pass instead of
replaying days one by one; the result equals the day-by-day load.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.functions import columns as C
from dockflow.operators import fetch_policy, ledger
from dockflow.operators.dedupe import latest_per_key
from dockflow.operators.upsert import read_table
from dockflow.plans.snapshots import Batches, Snapshots, city_snapshot_rows, \
    last_station_rows, statement_snapshot_rows, station_snapshot_rows
from dockflow.plans.station_sums import stored_station_sums
from dockflow.sources.tables import RawFeeds


def materialize(spark, df: DataFrame, path: str) -> DataFrame:
    """Writes a DataFrame as Parquet and reads it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dim_station_rows(station_snapshot: DataFrame) -> DataFrame:
    """One row per station id ever seen, from its row on its greatest load date."""
    cols = [c for c in schemas.names(schemas.DIM_STATION) if c != "id"]
    return latest_per_key(station_snapshot, ["id"], "created_date", cols).select(
        *schemas.names(schemas.DIM_STATION)
    )


def dim_city_rows(city_snapshot: DataFrame) -> DataFrame:
    """One row per commune code ever seen, from its row on its greatest load date."""
    return latest_per_key(city_snapshot, ["id"], "created_date", ["name", "nb_inhabitants"]).select(
        *schemas.names(schemas.DIM_CITY)
    )


def as_of_days(load_days: DataFrame, statement_dates: DataFrame, station_dates: DataFrame,
               city_dates: DataFrame) -> DataFrame:
    """For each load day D: the greatest statement, station and city snapshot dates
    not after D (columns load_date, s_date, t_date, c_date; null when none).

    All inputs hold distinct calendar dates, so this is a window over at most one
    row per day of history: a few thousand rows for a decade.
    """
    marks = (
        load_days.select(F.col("load_date").alias("d"), F.lit(1).alias("k"))
        .unionByName(statement_dates.select(F.col("created_date").alias("d"), F.lit(2).alias("k")))
        .unionByName(station_dates.select(F.col("created_date").alias("d"), F.lit(3).alias("k")))
        .unionByName(city_dates.select(F.col("created_date").alias("d"), F.lit(4).alias("k")))
    )
    per_day = marks.groupBy("d").agg(
        *[F.max(F.when(F.col("k") == k, F.col("d"))).alias(n)
          for k, n in ((1, "load"), (2, "s"), (3, "t"), (4, "c"))]
    )
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        F.col("load").alias("load_date"),
        F.max("s").over(upto).alias("s_date"),
        F.max("t").over(upto).alias("t_date"),
        F.max("c").over(upto).alias("c_date"),
    ).where(F.col("load_date").isNotNull())


def snapshot_dates(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("created_date").distinct()


def fact_rows(snaps: Snapshots, days: DataFrame) -> DataFrame:
    """Fact rows for every load day in `days` (an as_of_days frame).

    Statements of S(D) join stations of T(D) on station_id = id, stations with a null
    or zero commune code are dropped, and cities of C(D) resolve the code exactly.
    The day map is broadcast; the station and city joins shuffle on their keys and
    adaptive execution splits a hot commune's partition if one is skewed.
    """
    d = F.broadcast(days.where(F.col("s_date").isNotNull() & F.col("t_date").isNotNull()
                               & F.col("c_date").isNotNull()))
    st = snaps.statements.withColumnRenamed("created_date", "s_date").join(d, "s_date").select(
        "station_id", "bicycle_docks_available", "bicycle_available", "last_statement_date",
        "load_date", "t_date", "c_date",
    )
    stations = snaps.stations.where(C.valid_city_code(F.col("city_code"))).select(
        F.col("id").alias("station_id"), F.col("created_date").alias("t_date"), "city_code"
    )
    cities = snaps.cities.select(F.col("id").alias("city_code"), F.col("created_date").alias("c_date"))
    return (
        st.join(stations, ["station_id", "t_date"])
        .join(cities, ["city_code", "c_date"])
        .select(
            "station_id",
            F.col("city_code").alias("city_id"),
            "bicycle_docks_available",
            "bicycle_available",
            C.midnight(F.col("last_statement_date")).alias("last_statement_date"),
            F.col("load_date").alias("created_date"),
        )
    )


def days_for(classified: DataFrame, snaps: Snapshots | Batches) -> DataFrame:
    """The day map.  Key resolution keeps a row of every date, so unresolved batches,
    which cost no shuffle, give the same one as the snapshots."""
    return as_of_days(
        fetch_policy.load_days(classified),
        snapshot_dates(snaps.statements),
        snapshot_dates(snaps.stations),
        snapshot_dates(snaps.cities),
    )


@dataclass(frozen=True)
class Star:
    """The six tables after every run date is loaded, as DataFrames.

    `rebuild` derives them from the raw feeds in one pass; `stored` reads the tables
    a load wrote, with the monthly sums per station and the load days of each table.
    Reports take either.
    """

    station_snapshot: DataFrame
    statement_snapshot: DataFrame
    city_snapshot: DataFrame
    dim_station: DataFrame
    dim_city: DataFrame
    fact_statement: DataFrame
    station_sums: DataFrame | None = None
    load_days: dict | None = None

    @classmethod
    def rebuild(cls, raw: RawFeeds, classified: DataFrame | None = None,
                stage_dir: str | None = None) -> "Star":
        """The star derived from the raw feeds in one pass.  Pass a stored copy of the
        fetch classification to keep it out of every branch, and a stage folder to
        store the three snapshots once (each feeds the dimensions, the fact and the
        day map) instead of deriving them in every branch of a report's plan."""
        batches = Batches.build(raw, classified=classified)
        snaps = Snapshots.from_batches(batches)
        if stage_dir is not None:
            spark = raw.feed_fetches.sparkSession
            snaps = Snapshots(
                stations=materialize(spark, snaps.stations, f"{stage_dir}/station_snapshot"),
                statements=materialize(spark, snaps.statements, f"{stage_dir}/statement_snapshot"),
                cities=materialize(spark, snaps.cities, f"{stage_dir}/city_snapshot"),
            )
        days = days_for(batches.classified, snaps if stage_dir is not None else batches)
        dim_station, joined = dim_station_rows(snaps.stations), snaps
        if stage_dir is None:  # straight from the batches both shuffle less than the whole snapshot
            dim_station = last_station_rows(batches.stations).select(*schemas.names(schemas.DIM_STATION))
            joined = replace(snaps, stations=station_snapshot_rows(batches.stations, through="city_code"))
        return cls(
            station_snapshot=snaps.stations,
            statement_snapshot=snaps.statements,
            city_snapshot=snaps.cities,
            dim_station=dim_station,
            dim_city=dim_city_rows(snaps.cities),
            fact_statement=fact_rows(joined, days),
        )

    @classmethod
    def stored(cls, spark, warehouse: str) -> "Star":
        return cls(**{n: read_table(spark, warehouse, n) for n in schemas.TABLES},
                   station_sums=stored_station_sums(spark, warehouse),
                   load_days={n: ledger.load_days(spark, warehouse, n) for n in schemas.TABLES})
