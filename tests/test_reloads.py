"""Reloading days: dimensions keep the newest values and recover from an interrupted write."""

import pytest

from dockflow import schemas
from dockflow.operators import normalize
from dockflow.operators.fetch_policy import classify_fetches, usable_fetches
from dockflow.operators.ledger import current_copy
from dockflow.operators.upsert import read_table

from . import scenario


def names(spark, warehouse):
    return {r.id: r.name for r in read_table(spark, warehouse, "dim_station").collect()}


@pytest.mark.parametrize("build", [normalize.stations_stands, normalize.statements_stands])
def test_stands_record_of_another_feed_fails(spark, build):
    # Fetch 1 is a paris fetch.
    records = spark.createDataFrame(scenario.stands(1, "nantes", scenario.D1), schemas.RAW_TABLES["stands_feed"])
    fetches = spark.createDataFrame(scenario.fetches(), schemas.RAW_TABLES["feed_fetches"])
    with pytest.raises(Exception, match="not a stands network"):
        build(records, usable_fetches(classify_fetches(fetches))).collect()
