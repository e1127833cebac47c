"""Free docks right now per headline city, straight from the Paris feed and the
commune list, with no stored table: the quick answer a dashboard needs first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.networks import COMMUNES_FEED
from dockflow.operators import fetch_policy, normalize
from dockflow.plans.reports import is_headline, rank_rows
from dockflow.plans.snapshots import city_snapshot_rows, statement_snapshot_rows, \
    station_snapshot_rows
from dockflow.sources.tables import RawFeeds


def _latest_day(records: DataFrame, fetches: DataFrame):
    """The latest run date with a record of the given fetches; None if there is none."""
    return fetches.join(records.select("fetch_id"), "fetch_id", "left_semi").agg(F.max("run_date")).first()[0]


def paris_docks_now(raw: RawFeeds) -> DataFrame:
    """D is the latest run date with Paris records in a non-aborted run; stations and
    readings are that day's Paris snapshot rows, cities the commune list of the
    latest commune date not after D.  Fact rules apply (valid code, exact commune
    match), then docks are summed per city, headline cities kept and ranked."""
    usable = fetch_policy.usable_fetches(fetch_policy.classify_fetches(raw.feed_fetches))
    day = _latest_day(raw.paris_feed, usable.where(F.col("feed") == "paris"))
    of_day = usable.where(F.col("run_date") == F.lit(day))
    paris = raw.in_range_of(of_day).paris_feed
    statements = statement_snapshot_rows(normalize.statements_paris(paris, of_day))
    stations = station_snapshot_rows(normalize.stations_paris(paris, of_day))
    city_day = _latest_day(raw.communes, usable.where(
        (F.col("feed") == COMMUNES_FEED) & (F.col("run_date") <= F.lit(day))))
    of_city_day = usable.where(F.col("run_date") == F.lit(city_day))
    cities = city_snapshot_rows(normalize.cities(raw.in_range_of(of_city_day).communes, of_city_day))
    stations = stations.where(C.valid_city_code(F.col("city_code"))).select(
        F.col("id").alias("station_id"), "city_code")
    totals = (
        statements.join(stations, "station_id")
        .groupBy("city_code")
        .agg(F.sum("bicycle_docks_available").cast("bigint").alias("sum_bicycle_docks_available"))
    )
    named = totals.join(cities.select(F.col("id").alias("city_code"), "name"), "city_code").where(
        is_headline(F.col("name"))).select(
        F.col("city_code").alias("city_id"), "name", "sum_bicycle_docks_available")
    return rank_rows(named, "sum_bicycle_docks_available", "city_id").select(
        "rank", "city_id", "name", "sum_bicycle_docks_available")
