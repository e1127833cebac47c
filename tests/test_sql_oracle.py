"""Each job against its SQL statement (run by DuckDB over the same Parquet tables)."""

import datetime
import math

import duckdb
import pytest

from dockflow import jobs
from dockflow.plans import star_sql as S

from .conftest import data_dir

PAIRS = [
    (jobs.feed_status_policy, S.FEED_STATUS_POLICY_SQL),
    (jobs.stations_paris, S.STATIONS_PARIS_SQL),
    (jobs.stations_stands, S.STATIONS_STANDS_SQL),
    (jobs.stations_gbfs, S.STATIONS_GBFS_SQL),
    (jobs.stations_all, S.STATIONS_ALL_SQL),
    (jobs.statements_paris, S.STATEMENTS_PARIS_SQL),
    (jobs.statements_stands, S.STATEMENTS_STANDS_SQL),
    (jobs.statements_gbfs, S.STATEMENTS_GBFS_SQL),
    (jobs.statements_all, S.STATEMENTS_ALL_SQL),
    (jobs.cities_normalized, S.CITIES_NORMALIZED_SQL),
    (jobs.station_snapshot_load, S.STATION_SNAPSHOT_SQL),
    (jobs.statement_snapshot_load, S.STATEMENT_SNAPSHOT_SQL),
    (jobs.city_snapshot_load, S.CITY_SNAPSHOT_SQL),
    (jobs.dim_station_load, S.DIM_STATION_SQL),
    (jobs.dim_city_load, S.DIM_CITY_SQL),
    (jobs.history_backfill, S.FACT_STATEMENT_SQL),
    (jobs.fact_history_rebuild, S.FACT_STATEMENT_SQL),
    (jobs.daily_load, S.DAILY_LOAD_SQL),
    (jobs.latest_snapshot, S.LATEST_SNAPSHOT_SQL),
    (jobs.max_load_date, S.MAX_LOAD_DATE_SQL),
    (jobs.facts_on_station_date, S.FACTS_ON_STATION_DATE_SQL),
    (jobs.valid_city_code, S.VALID_CITY_CODE_SQL),
    (jobs.city_name_in, S.CITY_NAME_IN_SQL),
    (jobs.status_filter, S.STATUS_FILTER_SQL),
    (jobs.join_statement_station, S.JOIN_STATEMENT_STATION_SQL),
    (jobs.join_station_city, S.JOIN_STATION_CITY_SQL),
    (jobs.sum_docks_by_city, S.SUM_DOCKS_BY_CITY_SQL),
    (jobs.avg_bikes_by_station, S.AVG_BIKES_BY_STATION_SQL),
    (jobs.join_city_totals, S.JOIN_CITY_TOTALS_SQL),
    (jobs.station_locations, S.STATION_LOCATIONS_SQL),
    (jobs.docks_by_city, S.DOCKS_BY_CITY_SQL),
    (jobs.avg_bikes_per_station, S.AVG_BIKES_PER_STATION_SQL),
    (jobs.kpi_station_count, S.KPI_STATION_COUNT_SQL),
    (jobs.kpi_total_docks, S.KPI_TOTAL_DOCKS_SQL),
    (jobs.kpi_reporting_stations, S.KPI_REPORTING_STATIONS_SQL),
    (jobs.kpi_mean_bikes, S.KPI_MEAN_BIKES_SQL),
    (jobs.bikes_histogram, S.BIKES_HISTOGRAM_SQL),
    (jobs.cities_ranked, S.CITIES_RANKED_SQL),
    (jobs.top_stations, S.TOP_STATIONS_SQL),
    (jobs.paris_docks_now, S.PARIS_DOCKS_NOW_SQL),
    (jobs.check_keys, S.CHECK_KEYS_SQL),
    (jobs.check_foreign_keys, S.CHECK_FOREIGN_KEYS_SQL),
    (jobs.quarantine_bad_records, S.QUARANTINE_BAD_RECORDS_SQL),
    (jobs.upsert_snapshot, S.UPSERT_SNAPSHOT_SQL),
    (jobs.network_daily_summary, S.NETWORK_DAILY_SUMMARY_SQL),
    (jobs.docks_by_city_history, S.DOCKS_BY_CITY_HISTORY_SQL),
    (jobs.city_availability_daily, S.CITY_AVAILABILITY_DAILY_SQL),
    (jobs.station_status_changes, S.STATION_STATUS_CHANGES_SQL),
    (jobs.station_lifecycle, S.STATION_LIFECYCLE_SQL),
    (jobs.stale_readings, S.STALE_READINGS_SQL),
    (jobs.capacity_overflow_readings, S.CAPACITY_OVERFLOW_READINGS_SQL),
    (jobs.empty_full_station_days, S.EMPTY_FULL_STATION_DAYS_SQL),
    (jobs.stations_per_capita, S.STATIONS_PER_CAPITA_SQL),
    (jobs.commune_population_changes, S.COMMUNE_POPULATION_CHANGES_SQL),
    (jobs.dim_station_history, S.DIM_STATION_HISTORY_SQL),
    (jobs.unknown_commune_stations, S.UNKNOWN_COMMUNE_STATIONS_SQL),
    (jobs.feed_outage_report, S.FEED_OUTAGE_REPORT_SQL),
    (jobs.late_fetch_report, S.LATE_FETCH_REPORT_SQL),
    (jobs.gbfs_unpaired_stations, S.GBFS_UNPAIRED_STATIONS_SQL),
]

RAW = ["feed_fetches", "paris_feed", "stands_feed", "gbfs_status", "gbfs_information", "communes"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, source, job, sql):
    folder, con = source
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == expected
