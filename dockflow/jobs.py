"""Runnable jobs: each takes a SparkSession and the folder holding the raw feed
tables, and returns a DataFrame with the job's documented columns.

Report jobs read the star tables as a full backfill would leave them; they derive
them in one pass from the raw feeds (`Star.rebuild`), which gives the same rows as
loading every day in order.  Load jobs write Parquet tables under a fresh folder
of the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import schemas
from dockflow.operators import checks, fetch_policy, normalize
from dockflow.operators.upsert import (
    create_table, read_table, table_path, upsert_partitioned, upsert_unpartitioned,
)
from dockflow.plans import analytics as A
from dockflow.plans import loads as L
from dockflow.plans import operations as O
from dockflow.plans import quality as Q
from dockflow.plans import reports as R
from dockflow.plans.current import paris_docks_now as _paris_docks_now
from dockflow.plans.snapshots import Batches, Snapshots, statement_run_rows, statement_snapshot_rows
from dockflow.plans.star import Star, dim_city_rows, dim_station_rows, materialize
from dockflow.session import work_dir
from dockflow.sources import json_scan as J
from dockflow.sources import landing
from dockflow.sources.tables import RawFeeds

_STATION_OUT = ["fetch_id"] + schemas.STATION_COLUMNS
_STATEMENT_OUT = ["fetch_id"] + schemas.STATEMENT_COLUMNS
_CITY_OUT = ["fetch_id"] + schemas.CITY_COLUMNS


def _raw(spark: SparkSession, source_dir: str) -> RawFeeds:
    return RawFeeds.read(spark, source_dir)


def _classified(spark: SparkSession, raw: RawFeeds, job: str) -> DataFrame:
    """The fetch classification, stored once per job run (one row per fetch) so that
    every branch of the job's plan reads it instead of recomputing it."""
    return materialize(spark, fetch_policy.classify_fetches(raw.feed_fetches),
                       f"{work_dir(spark, job)}/fetch_policy")


def _star(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> Star:
    """The tables of a warehouse that loads keep, or else derived from the raw feeds."""
    if warehouse:
        return Star.stored(spark, warehouse)
    raw = _raw(spark, source_dir)
    return Star.rebuild(raw, _classified(spark, raw, "star"))


def _usable(raw: RawFeeds) -> DataFrame:
    return fetch_policy.usable_fetches(fetch_policy.classify_fetches(raw.feed_fetches))


# ---- fetch policy and normalisers -------------------------------------------------

def feed_status_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fetch classified ok / empty / abort, with its run's abort flag."""
    return Q.feed_status_policy(_raw(spark, source_dir).feed_fetches)


def stations_paris(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.stations_paris(raw.paris_feed, _usable(raw)).select(*_STATION_OUT)


def stations_stands(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.stations_stands(raw.stands_feed, _usable(raw)).select(*_STATION_OUT)


def stations_gbfs(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.stations_gbfs(raw.gbfs_status, raw.gbfs_information, _usable(raw)).select(*_STATION_OUT)


def statements_paris(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.statements_paris(raw.paris_feed, _usable(raw)).select(*_STATEMENT_OUT)


def statements_stands(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.statements_stands(raw.stands_feed, _usable(raw)).select(*_STATEMENT_OUT)


def statements_gbfs(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.statements_gbfs(raw.gbfs_status, _usable(raw)).select(*_STATEMENT_OUT)


def cities_normalized(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.cities(raw.communes, _usable(raw)).select(*_CITY_OUT)


def stations_all(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.stations_all(raw, _usable(raw)).select(*_STATION_OUT, "run_started_at")


def statements_all(spark, source_dir):
    raw = _raw(spark, source_dir)
    return normalize.statements_all(raw, _usable(raw)).select(*_STATEMENT_OUT, "run_started_at")


# ---- loads ----------------------------------------------------------------------------

def _load_snapshot(spark, source_dir, table):
    wh = work_dir(spark, table)
    create_table(spark, wh, table)
    raw = _raw(spark, source_dir)
    classified = _classified(spark, raw, table)
    days = [r[0] for r in fetch_policy.load_days(classified).collect()]
    L.load_snapshots(spark, wh, Batches.build(raw, classified=classified), tables=(table,), days=days)
    return read_table(spark, wh, table)


def station_snapshot_load(spark, source_dir):
    """Stations of all networks and run dates upserted into station_snapshot."""
    return _load_snapshot(spark, source_dir, "station_snapshot")


def statement_snapshot_load(spark, source_dir):
    """Readings of all networks and run dates upserted into statement_snapshot."""
    return _load_snapshot(spark, source_dir, "statement_snapshot")


def city_snapshot_load(spark, source_dir):
    """Commune lists of all run dates upserted into city_snapshot."""
    return _load_snapshot(spark, source_dir, "city_snapshot")


def _load_dimension(spark, source_dir, snap, dim, build):
    wh = work_dir(spark, dim)
    create_table(spark, wh, snap)
    create_table(spark, wh, dim)
    raw = _raw(spark, source_dir)
    classified = _classified(spark, raw, dim)
    days = [r[0] for r in fetch_policy.load_days(classified).collect()]
    L.load_snapshots(spark, wh, Batches.build(raw, classified=classified), tables=(snap,), days=days)
    upsert_unpartitioned(spark, wh, dim, build(read_table(spark, wh, snap)))
    return read_table(spark, wh, dim)


def dim_station_load(spark, source_dir):
    """Station dimension after every run date: each id's latest snapshot row."""
    return _load_dimension(spark, source_dir, "station_snapshot", "dim_station", dim_station_rows)


def dim_city_load(spark, source_dir):
    """City dimension after every run date: each commune's latest snapshot row."""
    return _load_dimension(spark, source_dir, "city_snapshot", "dim_city", dim_city_rows)


def fact_statement_load(spark, source_dir):
    """The daily availability fact for every load day, as the daily loads build it."""
    return history_backfill(spark, source_dir)


def daily_load(spark, source_dir, run_date=None):
    """Loads every earlier day, then runs the daily load of `run_date` (default the
    latest run date) and returns that day's fact rows."""
    raw = _raw(spark, source_dir)
    wh = work_dir(spark, "daily_load")
    if run_date is None:
        run_date = raw.feed_fetches.agg(F.max("run_date")).first()[0]
    earlier = [d for d in L.all_load_days(raw) if d < run_date]
    L.load_days(spark, raw, wh, earlier)
    return L.daily_load(spark, raw, wh, run_date)


def history_backfill(spark, source_dir, warehouse=None, chunk_days=None):
    """Loads every run date in order into the six tables (resumable) and returns the
    whole fact table."""
    wh = warehouse or work_dir(spark, "history_backfill")
    return L.history_backfill(spark, _raw(spark, source_dir), wh, chunk_days=chunk_days)


def fact_history_rebuild(spark, source_dir):
    """The whole fact history rebuilt in one pass from the snapshot tables."""
    return L.fact_history_rebuild(spark, _raw(spark, source_dir), work_dir(spark, "fact_rebuild"))


def upsert_snapshot(spark, source_dir):
    """For days with two or more runs, merges the last run's readings into the first
    run's, replacing carried keys and keeping the rest."""
    raw = _raw(spark, source_dir)
    classified = _classified(spark, raw, "upsert_snapshot")
    runs = classified.where(~F.col("run_aborted")).select("run_date", "run_started_at").distinct()
    per_day = runs.groupBy("run_date").agg(
        F.min("run_started_at").alias("first_run"), F.max("run_started_at").alias("last_run"),
        F.count("*").alias("runs")).where(F.col("runs") >= 2)
    usable = fetch_policy.usable_fetches(classified)
    first = usable.join(per_day.select("run_date", F.col("first_run").alias("run_started_at")),
                        ["run_date", "run_started_at"], "left_semi")
    last = usable.join(per_day.select("run_date", F.col("last_run").alias("run_started_at")),
                       ["run_date", "run_started_at"], "left_semi")
    wh = work_dir(spark, "upsert_snapshot")
    create_table(spark, wh, "statement_snapshot")
    upsert_partitioned(spark, wh, "statement_snapshot",
                       statement_snapshot_rows(normalize.statements_all(raw, first)))
    upsert_partitioned(spark, wh, "statement_snapshot",
                       statement_snapshot_rows(normalize.statements_all(raw, last)))
    return read_table(spark, wh, "statement_snapshot")


# ---- checks ---------------------------------------------------------------------------

def check_keys(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.check_keys(raw, _classified(spark, raw, "check_keys"))


def check_foreign_keys(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.check_foreign_keys(raw, _classified(spark, raw, "check_foreign_keys"))


def quarantine_bad_records(spark, source_dir):
    """Raw records breaking the declared types, written to their own table."""
    raw = _raw(spark, source_dir)
    out = f"{work_dir(spark, 'quarantine')}/quarantine"
    checks.quarantine(raw, _usable(raw)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("table_name", "fetch_id", "key_text", "reason")


# ---- star reports ---------------------------------------------------------------------

def latest_snapshot(spark, source_dir, warehouse=None):
    return R.latest_snapshot(_star(spark, source_dir, warehouse))


def max_load_date(spark, source_dir, warehouse=None):
    return R.max_load_date(_star(spark, source_dir, warehouse))


def facts_on_station_date(spark, source_dir, warehouse=None):
    return R.facts_on_station_date(_star(spark, source_dir, warehouse))


def valid_city_code(spark, source_dir, warehouse=None):
    return R.valid_city_code(_star(spark, source_dir, warehouse))


def city_name_in(spark, source_dir, warehouse=None):
    return R.city_name_in(_star(spark, source_dir, warehouse))


def status_filter(spark, source_dir, choice="NON", warehouse=None):
    return R.status_filter(_star(spark, source_dir, warehouse), choice)


def join_statement_station(spark, source_dir, warehouse=None):
    return R.join_statement_station(_star(spark, source_dir, warehouse))


def join_station_city(spark, source_dir, warehouse=None):
    return R.join_station_city(_star(spark, source_dir, warehouse))


def sum_docks_by_city(spark, source_dir, warehouse=None):
    return R.sum_docks_by_city(_star(spark, source_dir, warehouse))


def avg_bikes_by_station(spark, source_dir, warehouse=None):
    return R.avg_bikes_by_station(_star(spark, source_dir, warehouse))


def join_city_totals(spark, source_dir, warehouse=None):
    return R.join_city_totals(_star(spark, source_dir, warehouse))


def station_locations(spark, source_dir, warehouse=None):
    return R.station_locations(_star(spark, source_dir, warehouse))


def docks_by_city(spark, source_dir, warehouse=None):
    return R.docks_by_city(_star(spark, source_dir, warehouse))


def avg_bikes_per_station(spark, source_dir, warehouse=None):
    return R.avg_bikes_per_station(_star(spark, source_dir, warehouse))


def kpi_station_count(spark, source_dir, warehouse=None):
    return R.kpi_station_count(_star(spark, source_dir, warehouse))


def kpi_total_docks(spark, source_dir, warehouse=None):
    return R.kpi_total_docks(_star(spark, source_dir, warehouse))


def kpi_reporting_stations(spark, source_dir, warehouse=None):
    return R.kpi_reporting_stations(_star(spark, source_dir, warehouse))


def kpi_mean_bikes(spark, source_dir, warehouse=None):
    return R.kpi_mean_bikes(_star(spark, source_dir, warehouse))


def bikes_histogram(spark, source_dir, warehouse=None):
    """Equal-width histogram of per-station mean bikes.  The means (one row per
    station) are stored first, so the bounds and the bins read that small table."""
    means = materialize(spark, R.avg_bikes_per_station(_star(spark, source_dir, warehouse)),
                        f"{work_dir(spark, 'bikes_histogram')}/means")
    return R.equal_width_histogram(means, "avg_dock_available")


def cities_ranked(spark, source_dir, warehouse=None):
    return R.cities_ranked(_star(spark, source_dir, warehouse))


def top_stations(spark, source_dir, warehouse=None):
    return R.top_stations(_star(spark, source_dir, warehouse))


def paris_docks_now(spark, source_dir):
    """Free docks now per headline city from the Paris feed and communes alone."""
    return _paris_docks_now(_raw(spark, source_dir))


# ---- analytics ------------------------------------------------------------------------

def network_daily_summary(spark, source_dir, warehouse=None):
    return A.network_daily_summary(_star(spark, source_dir, warehouse))


def docks_by_city_history(spark, source_dir, warehouse=None):
    return A.docks_by_city_history(_star(spark, source_dir, warehouse))


def city_availability_daily(spark, source_dir, warehouse=None):
    return A.city_availability_daily(_star(spark, source_dir, warehouse))


def station_status_changes(spark, source_dir, warehouse=None):
    return A.station_status_changes(_star(spark, source_dir, warehouse))


def station_lifecycle(spark, source_dir, warehouse=None):
    return A.station_lifecycle(_star(spark, source_dir, warehouse))


def stale_readings(spark, source_dir, max_lag_days=1, warehouse=None):
    return A.stale_readings(_star(spark, source_dir, warehouse), max_lag_days)


def capacity_overflow_readings(spark, source_dir, warehouse=None):
    return A.capacity_overflow_readings(_star(spark, source_dir, warehouse))


def empty_full_station_days(spark, source_dir, warehouse=None):
    return A.empty_full_station_days(_star(spark, source_dir, warehouse))


def stations_per_capita(spark, source_dir, warehouse=None):
    return A.stations_per_capita(_star(spark, source_dir, warehouse))


def commune_population_changes(spark, source_dir, warehouse=None):
    return A.commune_population_changes(_star(spark, source_dir, warehouse))


def dim_station_history(spark, source_dir, warehouse=None):
    return A.dim_station_history(_star(spark, source_dir, warehouse))


def unknown_commune_stations(spark, source_dir, warehouse=None):
    return A.unknown_commune_stations(_star(spark, source_dir, warehouse))


def approx_distinct_stations_by_city_day(spark, source_dir, warehouse=None):
    return A.approx_distinct_stations_by_city_day(_star(spark, source_dir, warehouse))


def approx_bikes_quantiles_by_city(spark, source_dir, warehouse=None):
    return A.approx_bikes_quantiles_by_city(_star(spark, source_dir, warehouse))


def approx_frequent_communes(spark, source_dir):
    return A.approx_frequent_communes(_raw(spark, source_dir).paris_feed)


def histogram_rounded_edges(spark, source_dir, warehouse=None):
    from dockflow.plans.histogram import rounded_histogram
    means = materialize(spark, R.avg_bikes_per_station(_star(spark, source_dir, warehouse)),
                        f"{work_dir(spark, 'histogram_rounded_edges')}/means")
    return rounded_histogram(means, "avg_dock_available")


# ---- operations ------------------------------------------------------------------------

def station_occupancy_deciles(spark, source_dir, warehouse=None):
    return O.station_occupancy_deciles(_star(spark, source_dir, warehouse))


def network_capacity_trend(spark, source_dir, warehouse=None):
    return O.network_capacity_trend(_star(spark, source_dir, warehouse))


def commune_coverage_gaps(spark, source_dir, warehouse=None):
    return O.commune_coverage_gaps(_star(spark, source_dir, warehouse))


def _run_readings(spark, source_dir, job):
    """One reading per station and non-aborted run."""
    raw = _raw(spark, source_dir)
    usable = fetch_policy.usable_fetches(_classified(spark, raw, job))
    return statement_run_rows(normalize.statements_all(raw, usable))


def station_hour_profile(spark, source_dir):
    return O.station_hour_profile(_run_readings(spark, source_dir, "station_hour_profile"))


def station_turnover(spark, source_dir):
    return O.station_turnover(_run_readings(spark, source_dir, "station_turnover"))


def _current_stations(spark, source_dir, job):
    """The latest state of every station, stored once (one row per station)."""
    return materialize(spark, O.current_stations(_star(spark, source_dir)), f"{work_dir(spark, job)}/stations")


def nearest_alternative_station(spark, source_dir):
    return O.nearest_alternative_station(_current_stations(spark, source_dir, "nearest_alternative_station"))


def rebalancing_plan(spark, source_dir):
    return O.rebalancing_plan(_current_stations(spark, source_dir, "rebalancing_plan"))


def standstill_alerts(spark, source_dir, max_chance=0.001):
    return O.standstill_alerts(_run_readings(spark, source_dir, "standstill_alerts"), max_chance)


def commune_code_repair(spark, source_dir, warehouse=None):
    """Communes for stations whose code is missing or unknown; the stations are stored once."""
    stations = materialize(spark, O.station_communes(_star(spark, source_dir, warehouse)),
                           f"{work_dir(spark, 'commune_code_repair')}/stations")
    return O.commune_code_repair(stations)


def bikes_forecast(spark, source_dir, warehouse=None):
    """Forecast of the last seven days' bikes; the readings are stored once, as the
    fitting and the forecast read them several times."""
    readings = materialize(spark, _star(spark, source_dir, warehouse).statement_snapshot,
                           f"{work_dir(spark, 'bikes_forecast')}/readings")
    return O.bikes_forecast(readings)


def dashboard_refresh(spark, source_dir, warehouse=None):
    """Loads what is new into a lasting warehouse, publishes the dashboard's tables and
    the aborted runs under its ``reports`` folder, and returns all figures.  Days count as
    loaded once their reports are written, so the next call makes good a stopped one."""
    raw, wh = _raw(spark, source_dir), (warehouse or work_dir(spark, "dashboard")).rstrip("/")
    new = L.unloaded_days(spark, raw, wh)
    L.load_new_days(spark, raw, wh, new)
    star = Star.stored(spark, wh)
    if new:
        tables = {"station_locations": R.station_locations, "cities_ranked": R.cities_ranked,
                  "avg_bikes_per_station": R.avg_bikes_per_station, "top_stations": R.top_stations,
                  "bikes_histogram": R.bikes_histogram}
        for name, report in tables.items():
            report(star).write.mode("overwrite").parquet(f"{wh}/reports/{name}")
        fetch_policy.aborted_runs(fetch_policy.classify_fetches(raw.feed_fetches)).write.mode(
            "overwrite").parquet(f"{wh}/reports/aborted_runs")
        L.record_loaded(spark, wh, new)
    return R.dashboard_figures(star)


def late_run_merge(spark, source_dir, warehouse):
    """Folds runs that a warehouse has not seen into it, those of days before its last one too,
    and returns every fact that this changes.  Merging them again changes nothing.  The next
    `dashboard_refresh` still publishes their reports."""
    raw, changes = _raw(spark, source_dir), f"{work_dir(spark, 'late_run_merge')}/changes"
    new = L.unloaded_days(spark, raw, warehouse)
    spark.createDataFrame([], L.CHANGES).write.parquet(changes)
    L.load_new_days(spark, raw, warehouse, new, changes=changes)
    return spark.read.schema(L.CHANGES).parquet(changes)


# ---- feed quality -----------------------------------------------------------------

def duplicate_record_report(spark, source_dir):
    return Q.duplicate_record_report(_raw(spark, source_dir))


def feed_outage_report(spark, source_dir):
    return Q.feed_outage_report(_raw(spark, source_dir).feed_fetches)


def late_fetch_report(spark, source_dir):
    return Q.late_fetch_report(_raw(spark, source_dir).feed_fetches)


def aborted_run_report(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.aborted_run_report(raw, _classified(spark, raw, "aborted_run_report"))


def gbfs_unpaired_stations(spark, source_dir):
    return Q.gbfs_unpaired_stations(_raw(spark, source_dir))


# ---- landing and JSON scans -----------------------------------------------------------

def _landed(spark, source_dir, job):
    base = work_dir(spark, job)
    archive, manifest = f"{base}/archive", f"{base}/manifest"
    rows = landing.land(spark, _raw(spark, source_dir), archive, manifest)
    return archive, manifest, rows


def raw_landing(spark, source_dir):
    """Lands every day's payloads as JSON files and returns what was landed."""
    return _landed(spark, source_dir, "raw_landing")[2]


_PARIS_INFERRED = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("stationcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nom_arrondissement_communes", T.StringType()),
    T.StructField("code_insee_commune", T.StringType()),
    T.StructField("coordonnees_geo", T.StructType([T.StructField("lat", T.DoubleType()),
                                                    T.StructField("lon", T.DoubleType())])),
    T.StructField("is_installed", T.StringType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("numdocksavailable", T.LongType()),
    T.StructField("numbikesavailable", T.LongType()),
    T.StructField("mechanical", T.LongType()),
    T.StructField("ebike", T.LongType()),
    T.StructField("duedate", T.StringType()),
])


def scan_json_inferred(spark, source_dir):
    """Landed Paris payloads read back with an inferred schema."""
    archive, _, _ = _landed(spark, source_dir, "scan_json_inferred")
    return J.with_columns(J.scan_inferred(spark, archive, "paris"), _PARIS_INFERRED)


def scan_json_typed(spark, source_dir):
    """Landed Nantes and Toulouse payloads read with a declared schema; payloads that
    cannot be read go to ``broken_payloads`` beside the archive."""
    archive, _, _ = _landed(spark, source_dir, "scan_json_typed")
    df = J.scan_typed(spark, archive, ["nantes", "toulouse"], J.STANDS_DECLARED, archive.removesuffix("archive") + "broken_payloads")
    return df.select("run_date", "feed", *[f.name for f in J.STANDS_DECLARED.fields])


def scan_json_envelope(spark, source_dir):
    """Landed GBFS status envelopes, one row per station entry."""
    archive, _, _ = _landed(spark, source_dir, "scan_json_envelope")
    return J.scan_envelope(spark, archive, "montpellier_status")


def scan_run_date(spark, source_dir, feed="paris", run_date=None):
    """One landed day of one feed, reading only that day's folder."""
    archive, manifest, rows = _landed(spark, source_dir, "scan_run_date")
    if run_date is None:
        run_date = rows.where(F.col("feed") == feed).agg(F.max("run_date")).first()[0]
    out = T.StructType([f for f in _PARIS_INFERRED.fields if f.name in (
        "stationcode", "name", "code_insee_commune", "numdocksavailable", "numbikesavailable", "duedate")])
    if run_date is None:
        return spark.createDataFrame([], out)
    return J.with_columns(J.scan_inferred(spark, archive, feed, str(run_date)), out)


# ---- streaming ----------------------------------------------------------------------

def stream_statement_upsert(spark, source_dir):
    """Statement snapshot kept current as the feeds stream in."""
    from dockflow.streaming import jobs as S
    return S.stream_statement_upsert(spark, source_dir, closed=True)


def stream_latest_station_state(spark, source_dir):
    """Every station's most recent reading across the streamed runs."""
    from dockflow.streaming import jobs as S
    return S.stream_latest_station_state(spark, source_dir, closed=True)


def stream_hourly_commune_readings(spark, source_dir):
    """Paris records and bikes per commune and hour of arrival, from the streams."""
    from dockflow.streaming import jobs as S
    return S.stream_hourly_commune_readings(spark, source_dir)


def stream_fetch_health(spark, source_dir):
    """Fetch outcomes per feed and hour of arrival, from the streamed fetch log."""
    from dockflow.streaming import jobs as S
    return S.stream_fetch_health(spark, source_dir)


def stream_empty_spells(spark, source_dir):
    """Spells of consecutive runs in which a station had no bike, from the streams."""
    from dockflow.streaming import jobs as S
    return S.stream_empty_spells(spark, source_dir, closed=True)


def stream_raw_landing(spark, source_dir):
    """Payloads landed continuously as runs complete; equals the batch landing."""
    from dockflow.streaming import jobs as S
    return S.stream_raw_landing(spark, source_dir, closed=True)
