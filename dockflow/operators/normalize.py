"""Feed normalisers: raw records of usable fetches -> station, statement and city rows.

Every normaliser joins its records to the usable fetches on fetch_id (dropping
records of aborted runs), stamps created_date with the run date and keeps
run_started_at so that later steps can tell runs apart.  Repeated records are kept;
key resolution happens in the snapshot step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow import networks as N
from dockflow import schemas
from dockflow.functions import columns as C

def _null_text():
    return F.lit(None).cast("string")

STATION_OUT = ["fetch_id"] + schemas.STATION_COLUMNS + ["run_started_at"]
STATEMENT_OUT = ["fetch_id"] + schemas.STATEMENT_COLUMNS + ["run_started_at"]
CITY_OUT = ["fetch_id"] + schemas.CITY_COLUMNS + ["run_started_at"]


def _with_fetch(records: DataFrame, usable: DataFrame, feeds: tuple[str, ...] | None = None) -> DataFrame:
    """Records with their fetch; `feeds` leaves out those of any other feed."""
    fetches = (usable if feeds is None else usable.where(F.col("feed").isin(*feeds))).select(
        "fetch_id", "feed", F.col("run_date").alias("created_date"), "run_started_at"
    )
    return records.join(fetches, "fetch_id")


def stations_paris(paris_feed: DataFrame, usable: DataFrame) -> DataFrame:
    r = _with_fetch(paris_feed, usable, ("paris",))
    return r.select(
        "fetch_id",
        C.station_key(N.PARIS.prefix, F.col("stationcode")).alias("id"),
        F.col("stationcode").alias("code"),
        "name",
        F.col("nom_arrondissement_communes").alias("city_name"),
        F.col("code_insee_commune").alias("city_code"),
        _null_text().alias("address"),
        C.to_float(F.col("coordonnees_geo.lon")).alias("longitude"),
        C.to_float(F.col("coordonnees_geo.lat")).alias("latitude"),
        F.col("is_installed").alias("status"),
        "created_date",
        "capacity",
        "run_started_at",
    )


def _stands_network(feed):
    """Prefix, city name and city code of the stands network a fetch belongs to.
    A feed that is not a stands network fails the job."""
    def pick(attr):
        expr = None
        for n in N.STANDS_NETWORKS:
            v = F.lit(getattr(n, attr))
            expr = F.when(feed == n.name, v) if expr is None else expr.when(feed == n.name, v)
        return expr.otherwise(F.raise_error(F.concat(F.lit("not a stands network: "), feed)))
    return pick("prefix"), pick("city_name"), pick("city_code")


def _stands_code(number):
    """Station number read as an integer; a non-integer fails the job."""
    return F.when(
        C.integer_text(number).isNull() & number.isNotNull(),
        F.raise_error(F.concat(F.lit("station number is not an integer: "), number)),
    ).otherwise(C.integer_text(number))


def stations_stands(stands_feed: DataFrame, usable: DataFrame) -> DataFrame:
    r = _with_fetch(stands_feed, usable)
    prefix, city_name, city_code = _stands_network(F.col("feed"))
    code = _stands_code(F.col("number"))
    return r.select(
        "fetch_id",
        C.station_key(prefix, code).alias("id"),
        code.alias("code"),
        C.name_part(F.col("name")).alias("name"),
        city_name.alias("city_name"),
        city_code.alias("city_code"),
        "address",
        C.to_float(F.col("position.lon")).alias("longitude"),
        C.to_float(F.col("position.lat")).alias("latitude"),
        C.status_from_text(F.col("status")).alias("status"),
        "created_date",
        F.col("bike_stands").alias("capacity"),
        "run_started_at",
    )


def stations_gbfs(gbfs_status: DataFrame, gbfs_information: DataFrame, usable: DataFrame) -> DataFrame:
    """Pairs status and information entries of the same run on station_id; an entry
    without a partner is dropped and repeated entries multiply."""
    status = _with_fetch(gbfs_status, usable, (N.GBFS_STATUS_FEED,)).select(
        "fetch_id", "station_id", "is_installed", "created_date", "run_started_at"
    )
    info = _with_fetch(gbfs_information, usable, (N.GBFS_INFORMATION_FEED,)).select(
        "run_started_at", "station_id", "name", "lon", "lat", "capacity"
    )
    m = N.MONTPELLIER
    return status.join(info, ["run_started_at", "station_id"]).select(
        "fetch_id",
        C.station_key(m.prefix, F.col("station_id")).alias("id"),
        F.col("station_id").alias("code"),
        "name",
        F.lit(m.city_name).alias("city_name"),
        F.lit(m.city_code).alias("city_code"),
        _null_text().alias("address"),
        C.to_float(F.col("lon")).alias("longitude"),
        C.to_float(F.col("lat")).alias("latitude"),
        C.status_from_flag(F.col("is_installed")).alias("status"),
        "created_date",
        "capacity",
        "run_started_at",
    )


def statements_paris(paris_feed: DataFrame, usable: DataFrame) -> DataFrame:
    r = _with_fetch(paris_feed, usable, ("paris",))
    return r.select(
        "fetch_id",
        C.station_key(N.PARIS.prefix, F.col("stationcode")).alias("station_id"),
        F.col("numdocksavailable").alias("bicycle_docks_available"),
        F.col("numbikesavailable").alias("bicycle_available"),
        C.text_date(F.col("duedate")).alias("last_statement_date"),
        "created_date",
        "run_started_at",
    )


def statements_stands(stands_feed: DataFrame, usable: DataFrame) -> DataFrame:
    r = _with_fetch(stands_feed, usable)
    prefix, _, _ = _stands_network(F.col("feed"))
    return r.select(
        "fetch_id",
        C.station_key(prefix, _stands_code(F.col("number"))).alias("station_id"),
        F.col("available_bike_stands").alias("bicycle_docks_available"),
        F.col("available_bikes").alias("bicycle_available"),
        C.text_date(F.col("last_update")).alias("last_statement_date"),
        "created_date",
        "run_started_at",
    )


def statements_gbfs(gbfs_status: DataFrame, usable: DataFrame) -> DataFrame:
    """Readings straight from the status feed, also for stations without information."""
    r = _with_fetch(gbfs_status, usable, (N.GBFS_STATUS_FEED,))
    return r.select(
        "fetch_id",
        C.station_key(N.MONTPELLIER.prefix, F.col("station_id")).alias("station_id"),
        F.col("num_docks_available").alias("bicycle_docks_available"),
        F.col("num_bikes_available").alias("bicycle_available"),
        C.epoch_utc_date(F.col("last_reported")).alias("last_statement_date"),
        "created_date",
        "run_started_at",
    )


def cities(communes: DataFrame, usable: DataFrame) -> DataFrame:
    """Commune list records renamed to city rows, values unchanged."""
    r = _with_fetch(communes, usable, (N.COMMUNES_FEED,))
    return r.select(
        "fetch_id",
        F.col("code").alias("id"),
        F.col("nom").alias("name"),
        F.col("population").alias("nb_inhabitants"),
        "created_date",
        "run_started_at",
    )


def stations_all(raw, usable: DataFrame) -> DataFrame:
    """Station rows of all four networks; the prefixes keep their ids apart."""
    return (
        stations_paris(raw.paris_feed, usable)
        .unionByName(stations_stands(raw.stands_feed, usable))
        .unionByName(stations_gbfs(raw.gbfs_status, raw.gbfs_information, usable))
    )


def statements_all(raw, usable: DataFrame) -> DataFrame:
    """Readings of all four networks."""
    return (
        statements_paris(raw.paris_feed, usable)
        .unionByName(statements_stands(raw.stands_feed, usable))
        .unionByName(statements_gbfs(raw.gbfs_status, usable))
    )
