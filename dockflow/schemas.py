"""Schemas of the raw feed tables and of the stored tables, with their keys."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tables as fetched, one record per row, tagged with the fetch that returned it.
FEED_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
])

COORDS = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

PARIS_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("stationcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nom_arrondissement_communes", T.StringType()),
    T.StructField("code_insee_commune", T.StringType()),
    T.StructField("coordonnees_geo", COORDS),
    T.StructField("is_installed", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("numdocksavailable", T.IntegerType()),
    T.StructField("numbikesavailable", T.IntegerType()),
    T.StructField("mechanical", T.IntegerType()),
    T.StructField("ebike", T.IntegerType()),
    T.StructField("duedate", T.StringType()),
])

STANDS_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("contract_name", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("position", COORDS),
    T.StructField("status", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("last_update", T.StringType()),
])

GBFS_STATUS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("is_installed", T.StringType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("last_reported", T.LongType()),
])

GBFS_INFORMATION = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
])

COMMUNES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("population", T.IntegerType()),
])

RAW_TABLES = {
    "feed_fetches": FEED_FETCHES,
    "paris_feed": PARIS_FEED,
    "stands_feed": STANDS_FEED,
    "gbfs_status": GBFS_STATUS,
    "gbfs_information": GBFS_INFORMATION,
    "communes": COMMUNES,
}

# Stored tables.  Column order is the table's own; created_date is the load day.
STATION_SNAPSHOT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("capacity", T.IntegerType()),
])

STATEMENT_SNAPSHOT = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("last_statement_date", T.DateType()),
    T.StructField("created_date", T.DateType()),
])

CITY_SNAPSHOT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nb_inhabitants", T.IntegerType()),
    T.StructField("created_date", T.DateType()),
])

DIM_STATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("status", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

DIM_CITY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nb_inhabitants", T.IntegerType()),
])

FACT_STATEMENT = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("bicycle_docks_available", T.IntegerType()),
    T.StructField("bicycle_available", T.IntegerType()),
    T.StructField("last_statement_date", T.TimestampNTZType()),
    T.StructField("created_date", T.DateType()),
])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


STATION_COLUMNS = names(STATION_SNAPSHOT)
STATEMENT_COLUMNS = names(STATEMENT_SNAPSHOT)
CITY_COLUMNS = names(CITY_SNAPSHOT)
FACT_COLUMNS = names(FACT_STATEMENT)

# Stored tables: name -> (schema, key columns, partition column or None).
TABLES = {
    "station_snapshot": (STATION_SNAPSHOT, ["id", "created_date"], "created_date"),
    "statement_snapshot": (STATEMENT_SNAPSHOT, ["station_id", "created_date"], "created_date"),
    "city_snapshot": (CITY_SNAPSHOT, ["id", "created_date"], "created_date"),
    "dim_station": (DIM_STATION, ["id"], None),
    "dim_city": (DIM_CITY, ["id"], None),
    "fact_statement": (FACT_STATEMENT, ["station_id", "city_id", "created_date"], "created_date"),
}

# The station id in the snapshots whose days can be written in buckets of it.
BUCKETED = {"station_snapshot": "id", "statement_snapshot": "station_id"}
