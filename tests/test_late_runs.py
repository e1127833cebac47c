"""Merging runs that arrive after later days were loaded.  All rows are made up for the tests."""

import datetime as dt
import os

from dockflow import jobs, schemas
from dockflow.operators.upsert import read_table

from . import scenario

D3, RUN3 = dt.date(2024, 3, 3), dt.datetime(2024, 3, 3, 8, 0)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_late_day_changes_the_days_that_rest_on_it(spark, tmp_path):
    # The third day has communes alone, so its facts read the stations and readings of the day before it.
    tables = scenario.tables()
    tables["feed_fetches"].append((21, "communes", D3, RUN3, 0, RUN3, 200))
    tables["communes"] += scenario.communes(21)
    early = {name: [r for r in held if not 10 < r[0] < 20] for name, held in tables.items()}
    feeds = scenario.write(spark, str(tmp_path / "feeds"), tables)
    warehouse, whole = str(tmp_path / "warehouse"), str(tmp_path / "whole")
    jobs.dashboard_refresh(spark, scenario.write(spark, str(tmp_path / "early"), early), warehouse)
    before = rows(read_table(spark, warehouse, "fact_statement"))
    first_day = sorted(os.listdir(f"{warehouse}/fact_statement/created_date=2024-03-01"))

    changes = rows(jobs.late_run_merge(spark, feeds, warehouse))
    jobs.history_backfill(spark, feeds, whole)
    for name in schemas.TABLES:
        assert rows(read_table(spark, warehouse, name)) == rows(read_table(spark, whole, name)), name
    old, new = ({(r[0], r[1], r[5]): r for r in facts} for facts in (before, rows(read_table(spark, whole, "fact_statement"))))
    expected = {("insert" if k not in old else "update", *new[k]) for k in new if old.get(k) != new[k]}
    expected |= {("delete", k[0], k[1], None, None, None, k[2]) for k in old if k not in new}
    assert changes == expected and {c[0] for c in changes} == {"insert", "update", "delete"}
    assert sorted(os.listdir(f"{warehouse}/fact_statement/created_date=2024-03-01")) == first_day
    assert rows(jobs.late_run_merge(spark, feeds, warehouse)) == set()
