"""The ledger of a warehouse: load days per table and the current copy of each dimension.  All rows are made up for the tests."""

import datetime as dt

import pytest

from dockflow import jobs, schemas
from dockflow.operators import ledger
from dockflow.operators.upsert import create_table, read_table, table_path, upsert_partitioned, upsert_unpartitioned
from dockflow.plans.reports import latest_snapshot, max_load_date
from dockflow.plans.star import Star

from . import scenario

D1, D2, D3 = (dt.date(2024, 3, d) for d in (1, 2, 3))


def cities(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.DIM_CITY)


def held(spark, warehouse):
    return {tuple(r) for r in read_table(spark, warehouse, "dim_city").collect()}


def test_reader_keeps_the_old_rows_until_a_merge_has_ended(spark, tmp_path):
    warehouse = str(tmp_path)
    create_table(spark, warehouse, "dim_city")
    upsert_unpartitioned(spark, warehouse, "dim_city", cities(spark, ("75056", "Paris", 1), ("44109", "Nantes", 2)))
    before = held(spark, warehouse)
    reader = read_table(spark, warehouse, "dim_city")
    broken = cities(spark, ("75056", "Lost", 0)).selectExpr("id", "raise_error('stopped') as name", "nb_inhabitants")
    with pytest.raises(Exception, match="stopped"):
        upsert_unpartitioned(spark, warehouse, "dim_city", broken)
    assert held(spark, warehouse) == before
    upsert_unpartitioned(spark, warehouse, "dim_city", cities(spark, ("75056", "Paris", 3)))
    assert held(spark, warehouse) == {("75056", "Paris", 3), ("44109", "Nantes", 2)}
    assert {tuple(r) for r in reader.collect()} == before


def readings(spark, *rows):
    return spark.createDataFrame([(s, 1, n, None, d) for s, n, d in rows], schemas.STATEMENT_SNAPSHOT)


def test_load_days_follow_every_write(spark, tmp_path):
    warehouse, table = str(tmp_path), "statement_snapshot"
    create_table(spark, warehouse, table)
    assert ledger.load_days(spark, warehouse, table) is None
    upsert_partitioned(spark, warehouse, table, readings(spark, ("1-a", 1, D1)), days=[D1, D2])
    assert ledger.load_days(spark, warehouse, table) == [D1]
    upsert_partitioned(spark, warehouse, table, readings(spark, ("1-a", 1, D3), ("1-b", 1, D1)))
    assert ledger.load_days(spark, warehouse, table) == [D1, D3]
    # A day that is replaced by nothing leaves the ledger.
    upsert_partitioned(spark, warehouse, table, readings(spark, ("1-a", 2, D2)), replace_partitions=True, days=[D2, D3])
    assert ledger.load_days(spark, warehouse, table) == [D1, D2]


def test_greatest_day_is_known_without_opening_the_table(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    feeds = scenario.write(spark, str(tmp_path / "feeds"))
    jobs.history_backfill(spark, feeds, warehouse)
    star = Star.stored(spark, warehouse)
    assert star.load_days["fact_statement"] == [scenario.D1, scenario.D2]
    report = max_load_date(star)
    assert "Scan parquet" not in report._jdf.queryExecution().toString()
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in jobs.max_load_date(spark, feeds).collect()}
    # The day is a constant of the plan, so other partitions are left out while planning.
    assert "2024-03-02" in latest_snapshot(star)._jdf.queryExecution().executedPlan().toString()
    assert latest_snapshot(star).count() == jobs.latest_snapshot(spark, feeds).count()


def test_warehouse_without_a_ledger_gets_one(spark, tmp_path):
    warehouse, table = str(tmp_path), "statement_snapshot"
    readings(spark, ("1-a", 1, D1), ("1-a", 1, D2)).write.partitionBy("created_date").parquet(table_path(warehouse, table))
    upsert_partitioned(spark, warehouse, table, readings(spark, ("1-a", 5, D2)))
    assert ledger.load_days(spark, warehouse, table) == [D1, D2]
