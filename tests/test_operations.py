"""Station operations against results worked out by hand or by brute force.  All rows are invented."""

import datetime as dt
import math
import random

import pytest

from dockflow import jobs, schemas
from dockflow.plans import quality as Q
from dockflow.sources.tables import RawFeeds

from . import scenario

CURRENT = ("id string, status string, capacity int, city_code string, latitude float, longitude float, "
           "network string, bikes int, docks int")
READINGS = "station_id string, run_started_at timestamp_ntz, created_date date, bicycle_available int, bicycle_docks_available int"


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return scenario.write(spark, str(tmp_path_factory.mktemp("feeds")))


def test_snapshot_reports(spark, feeds):
    tenths = jobs.station_occupancy_deciles(spark, feeds).where("station_id = '1-101'").orderBy("tenth").collect()
    # 5 and 7 bikes of 30 places
    assert [r.days for r in tenths] == [0, 1, 1] + [0] * 7 and tenths[1].share == 0.5
    trend = {r.network: tuple(r)[1:] for r in jobs.network_capacity_trend(spark, feeds).collect()}
    month = dt.date(2024, 3, 1)
    assert trend["paris"] == (month, scenario.D2, 6, 5, 180)
    assert trend["toulouse"] == (month, scenario.D1, 1, 0, 20)
    # No station is left in Toulouse on the last day, and then its department is outside the footprint.
    assert jobs.commune_coverage_gaps(spark, feeds).count() == 0


def test_aborted_run_report(spark, tmp_path):
    folder = scenario.write(spark, str(tmp_path), scenario.tables(day2_toulouse_status=503))
    rows = jobs.aborted_run_report(spark, folder).collect()
    # Second run: 6 paris, 2 nantes, 3 status, 3 information and 7 commune records.
    assert [tuple(r) for r in rows] == [(scenario.D2, scenario.RUN2, "toulouse", 503, 1, 21, False)]


def test_dashboard_refresh_in_two_calls(spark, feeds, tmp_path):
    tables = scenario.tables()
    first = {name: [r for r in rows if r[0] < 10] for name, rows in tables.items()}
    early = scenario.write(spark, str(tmp_path / "early"), first)
    warehouse = str(tmp_path / "warehouse")
    jobs.dashboard_refresh(spark, early, warehouse).collect()
    later = {tuple(r) for r in jobs.dashboard_refresh(spark, feeds, warehouse).collect()}
    assert later == {tuple(r) for r in jobs.dashboard_refresh(spark, feeds).collect()}
    assert later == {tuple(r) for r in jobs.dashboard_refresh(spark, feeds, warehouse).collect()}
    assert {i for p, i, _ in later if p == "stations"} == {"All", "OUI", "NON"}


def test_duplicate_report_tells_copies_from_records_with_nulls_elsewhere(spark):
    def paris(fetch, code, mechanical, ebike, lon, lat):
        return (fetch, code, "A", None, None, (lon, lat), "OUI", 10, 1, 5, mechanical, ebike, None)

    rows = [paris(1, "a", 5, None, 2.0, None), paris(1, "a", None, 5, 2.0, None), paris(1, "a", 5, None, None, 2.0),
            paris(1, "a", 5, None, 2.0, None), paris(1, "b", 1, 1, 2.0, 48.0), paris(2, "a", 5, None, 2.0, None),
            paris(3, "c", 1, 1, 2.0, 48.0), paris(3, "c", 1, 1, 2.0, 48.0), paris(3, "c", 1, 1, 2.0, 48.0)]
    tables = {n: spark.createDataFrame(rows if n == "paris_feed" else [], t) for n, t in schemas.RAW_TABLES.items()}
    found = Q.duplicate_record_report(RawFeeds(**tables)).drop("feed")
    assert {tuple(r) for r in found.collect()} == {(1, 5, 1, 1), (3, 3, 2, 1)}
