"""Physical-plan checks: column pruning and filter pushdown reach the Parquet scans,
key resolution combines partial maxima before its shuffle, and the day map of the
fact is broadcast."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from dockflow.operators import fetch_policy, normalize
from dockflow.plans import reports as R
from dockflow.plans import quality as Q
from dockflow.plans.current import paris_docks_now
from dockflow.plans.snapshots import Batches, Snapshots, station_snapshot_rows, statement_snapshot_rows
from dockflow.plans.star import Star, days_for
from dockflow.sources.tables import RawFeeds

from .conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    usable = fetch_policy.usable_fetches(fetch_policy.classify_fetches(raw.feed_fetches))
    plan = _plan(normalize.statements_paris(raw.paris_feed, usable))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "stationcode" in line][0]
    for unused in ("mechanical", "ebike", "coordonnees_geo", "nom_arrondissement_communes"):
        assert unused not in scan


def test_filter_reaches_scan(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    plan = _plan(raw.feed_fetches.where(F.col("http_status") == 404).select("fetch_id"))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,404)]" in plan


def test_key_resolution_combines_before_shuffle(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    usable = fetch_policy.usable_fetches(fetch_policy.classify_fetches(raw.feed_fetches))
    plan = _plan(statement_snapshot_rows(normalize.statements_all(raw, usable)))
    assert "partial_max" in plan
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "partial_max" in line)
    assert any("Exchange" in line for line in lines[:partial])


def test_fact_day_map_is_broadcast(spark):
    star = Star.rebuild(RawFeeds.read(spark, data_dir("sf0.001")))
    plan = _plan(star.fact_statement)
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan


def test_report_top_k_is_a_top_k_sort(spark):
    star = Star.rebuild(RawFeeds.read(spark, data_dir("sf0.001")))
    plan = _plan(R.top_stations(star))
    assert "TakeOrderedAndProject" in plan


def test_loading_a_day_reads_a_range_of_fetch_ids(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    day = raw.feed_fetches.agg(F.max("run_date")).first()[0]
    batches = Batches.build(raw, run_dates=[day])
    for df in (batches.statements, batches.stations, batches.cities, paris_docks_now(raw)):
        lines = _plan(df).splitlines()
        scans = [line for i, line in enumerate(lines) if "PushedFilters" in line and "http_status" not in lines[i + 1]]
        assert scans and all("GreaterThanOrEqual(fetch_id" in s and "LessThanOrEqual(fetch_id" in s for s in scans)


def test_a_day_is_whole_when_fetch_ids_do_not_follow_time(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    mixed = RawFeeds(**{n: df.withColumn("fetch_id", F.xxhash64("fetch_id")) for n, df in vars(raw).items()})
    day = raw.feed_fetches.agg(F.max("run_date")).first()[0]
    plain, other = (sorted(map(str, Batches.build(r, run_dates=[day]).statements.drop("fetch_id").collect()))
                    for r in (raw, mixed))
    assert plain and plain == other
    assert paris_docks_now(raw).collect() == paris_docks_now(mixed).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_day_map_needs_no_key_resolution(spark, scale):
    batches = Batches.build(RawFeeds.read(spark, data_dir(scale)))
    plain, resolved = (days_for(batches.classified, b).orderBy("load_date").collect()
                       for b in (batches, Snapshots.from_batches(batches)))
    assert plain and plain == resolved


def test_unpaired_stations_broadcast_no_station_list(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    plan = _plan(Q.gbfs_unpaired_stations(raw))
    inputs = [block for block in plan.split("\n\n") if ") BroadcastExchange" in block]
    assert not [block for block in inputs if "station_id" in block]


def test_facts_shuffle_no_station_details(spark, tmp_path):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    direct, staged = Star.rebuild(raw), Star.rebuild(raw, stage_dir=str(tmp_path))
    scans = [line for line in _plan(direct.fact_statement).splitlines() if "ReadSchema" in line]
    assert scans and not [line for line in scans if "capacity" in line or "address" in line]
    for name in ("dim_station", "fact_statement"):
        assert sorted(map(repr, getattr(direct, name).collect())) == sorted(map(repr, getattr(staged, name).collect()))


def test_duplicate_report_shuffles_no_whole_records(spark):
    raw = RawFeeds.read(spark, data_dir("sf0.001"))
    plan = _plan(Q.duplicate_record_report(raw))
    exchanges = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert exchanges and not [block for block in exchanges if "capacity" in block or "name#" in block]


def test_station_snapshot_shuffles_no_codes(spark):
    # Made-up stations: repeats within a run differ in name and commune, and one code holds a dash.
    day, early, late = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 6), dt.datetime(2024, 5, 1, 18)
    found = [("1", "7-a", "North", "Paris", "75101", late), ("1", "7-a", "South", None, "75056", late), ("1", "7-a", "West", "Paris", "75102", early),
             ("1", "8", None, "Paris", "75103", late), ("1", "8", "East", "Paris", None, late), ("2", "7", "Quai", "Nantes", "44109", early)]
    rows = [(f"{net}-{code}", code, name, city, commune, None, 2.5, 48.5, "OUI", day, 9, run) for net, code, name, city, commune, run in found]
    stations = spark.createDataFrame(rows, "id string, code string, name string, city_name string, city_code string, address string, longitude float, "
                                           "latitude float, status string, created_date date, capacity int, run_started_at timestamp")
    want = {}
    for r in sorted(rows, key=lambda r: (r[-1], *[(v is not None, v or "") for v in r[1:5]])):
        want[r[0]] = r[:-1]
    whole, communes = station_snapshot_rows(stations), station_snapshot_rows(stations, through="city_code")
    assert sorted(map(tuple, whole.collect())) == sorted(want.values())
    assert {r.id: r.city_code for r in communes.collect()} == {i: r[4] for i, r in want.items()}
    for df in (whole, communes):
        partial = [line for line in _plan(df).splitlines() if "partial_max" in line]
        assert partial and not any(re.search(r"\bcode#", line) for line in partial)
