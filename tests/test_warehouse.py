"""A lasting warehouse: what refreshes report, repair and leave behind.  All rows are made up for the tests."""

import os

import pytest

from dockflow import jobs
from dockflow.operators.upsert import read_table
from dockflow.plans import reports
from dockflow.plans.station_sums import month_sums, stored_station_sums

from . import scenario


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def early(spark, tmp_path_factory):
    """The first day of the scenario."""
    first = {name: [r for r in held if r[0] < 10] for name, held in scenario.tables().items()}
    return scenario.write(spark, str(tmp_path_factory.mktemp("early")), first)


def test_stopped_refresh_is_made_good(spark, early, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    with monkeypatch.context() as m:
        m.setattr(reports, "top_stations", lambda star: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.dashboard_refresh(spark, early, warehouse)
    figures = rows(jobs.dashboard_refresh(spark, early, warehouse))
    assert rows(spark.read.parquet(f"{warehouse}/reports/top_stations")) == rows(jobs.top_stations(spark, early))
    assert not [d for d in os.listdir(f"{warehouse}/_stage") if not d.startswith(".")]

    # The next day's only run aborts: it brings no rows, but is reported.
    aborted = scenario.write(spark, str(tmp_path / "aborted"), scenario.tables(day2_toulouse_status=500))
    assert rows(jobs.dashboard_refresh(spark, aborted, warehouse)) == figures
    listed = spark.read.parquet(f"{warehouse}/reports/aborted_runs").select("run_date", "feed", "http_status")
    assert rows(listed) == [(scenario.D2, "toulouse", 500)]


def test_reports_read_the_warehouse(spark, early, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    feeds = scenario.write(spark, str(tmp_path / "feeds"))
    for source in (early, feeds):
        jobs.dashboard_refresh(spark, source, warehouse)
    assert rows(stored_station_sums(spark, warehouse)) == rows(month_sums(read_table(spark, warehouse, "fact_statement")))
    for report in (jobs.avg_bikes_by_station, jobs.top_stations, jobs.docks_by_city, jobs.kpi_mean_bikes):
        assert rows(report(spark, None, warehouse=warehouse)) == rows(report(spark, feeds))
