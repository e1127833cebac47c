"""Approximate aggregates against exact brute force, histogram counts, and the JSON
landing read back with each scan."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.plans import analytics as A
from dockflow.plans import reports as R
from dockflow.plans.histogram import edges, rounded_histogram
from dockflow.plans.star import Star
from dockflow.sources.tables import RawFeeds

from .conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star.rebuild(RawFeeds.read(spark, data_dir("sf0.001")))


def test_approx_distinct_within_bound(spark, star):
    exact = star.fact_statement.groupBy("city_id", "created_date").agg(
        F.count_distinct("station_id").alias("n"))
    got = A.approx_distinct_stations_by_city_day(star).join(exact, ["city_id", "created_date"])
    assert got.count() == exact.count()
    assert got.where(F.abs(F.col("approx_stations") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_approx_quantiles_rank_bound(spark, star):
    got = {r.city_id: (r.p50, r.p90) for r in A.approx_bikes_quantiles_by_city(star).collect()}
    values = {}
    for r in star.fact_statement.select("city_id", "bicycle_available").collect():
        values.setdefault(r.city_id, [])
        if r.bicycle_available is not None:
            values[r.city_id].append(r.bicycle_available)
    for city, vals in values.items():
        if not vals:
            assert got[city] == (None, None)
            continue
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[city]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_frequent_communes_exact_bounds(spark):
    paris = RawFeeds.read(spark, data_dir("odd")).paris_feed
    got = {r[0]: r[1] for r in A.approx_frequent_communes(paris).collect()}
    rows = paris.where(F.col("code_insee_commune").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("code_insee_commune").count().collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, c in got.items():
        assert exact[code] <= c <= exact[code] + 0.001 * n


def test_histograms_count_every_mean(spark, star):
    means = R.avg_bikes_per_station(star)
    non_null = means.where(F.col("avg_dock_available").isNotNull()).count()
    eq = R.equal_width_histogram(means, "avg_dock_available").collect()
    assert len(eq) == 30 and sum(r.stations for r in eq) == non_null
    rounded = rounded_histogram(means, "avg_dock_available").collect()
    assert 0 < len(rounded) <= 30 and sum(r.stations for r in rounded) == non_null
    widths = {round(r.upper - r.lower, 9) for r in rounded}
    assert len(widths) == 1


def test_round_edges_rule():
    start, width, bins = edges(0.0, 9.5, False)
    assert width == 0.5 and start == 0.0 and bins <= 30
    start, width, bins = edges(1.0, 100.0, True)
    assert width == 5.0 and start == -0.5 and bins <= 30


def test_scan_run_date_reads_one_day(spark):
    df = jobs.scan_run_date(spark, data_dir("sf0.001"))
    assert df.columns == ["stationcode", "name", "code_insee_commune", "numdocksavailable",
                          "numbikesavailable", "duedate"]
    assert df.count() > 0
