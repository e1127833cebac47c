"""The two-day scenario end to end: raw feeds -> six tables -> reports."""

import pytest
from pyspark.sql import functions as F

from dockflow import jobs

from . import scenario


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return scenario.write(spark, str(tmp_path_factory.mktemp("scenario")))


def test_aborted_run_loads_nothing(spark, tmp_path):
    rows = scenario.tables(day2_toulouse_status=500)
    src = scenario.write(spark, str(tmp_path / "src"), rows)
    facts = jobs.daily_load(spark, src)
    assert facts.count() == 0
    snap = jobs.station_snapshot_load(spark, src)
    assert snap.where(F.col("created_date") == scenario.D2).count() == 0


def test_paris_docks_now(spark, source):
    rows = [(r.rank, r.name, r.sum_bicycle_docks_available) for r in jobs.paris_docks_now(spark, source).collect()]
    assert sorted(rows) == [(1, "Paris", 8), (2, "Vincennes", 3)]
