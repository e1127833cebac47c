"""Daily snapshot tables built from the raw feeds for any set of run dates.

Per key and load day the latest non-aborted run wins; within that run the row
greatest over the table's columns (descending, nulls lowest) is kept, so the result
is the same in any input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow import networks as N
from dockflow import schemas
from dockflow.operators import fetch_policy, normalize
from dockflow.operators.dedupe import greatest_per_key
from dockflow.sources.tables import RawFeeds


def _require_keys(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Fails the job (before any file is committed) when a key column is null."""
    k = keys[0]
    return df.withColumn(
        k,
        F.when(F.col(k).isNull(), F.raise_error(F.lit(f"null key in {table}"))).otherwise(F.col(k)),
    )


def station_snapshot_rows(stations: DataFrame, through: str | None = None) -> DataFrame:
    """stations_all rows -> one station row per (id, created_date).

    With `through`, a column up to the commune's code, only the key and that column: later ones
    break no tie between its values, so these are the same without them.  Fewer bytes are shuffled
    without the code, which the id holds, and with neighbours of one day and run (the day first)."""
    cols = schemas.STATION_COLUMNS
    shuffled = [c for c in cols if c not in ("id", "code", "created_date")]
    keyed = _require_keys(stations, ["id"], "station_snapshot")
    if through:
        shuffled = shuffled[:shuffled.index(through) + 1]
        # Only Paris records name their commune, so elsewhere no name decides which one it is.
        named = F.col("id").startswith(f"{N.PARIS.prefix}-")
        keyed = keyed.withColumns({c: F.when(named, F.col(c)) for c in shuffled[:-1]})
    best = greatest_per_key(keyed, ["created_date", "id"], ["run_started_at"] + shuffled, columns=shuffled)
    if through:
        return best.select("id", "created_date", through)
    return best.withColumn("code", F.substring("id", F.instr("id", "-") + 1, F.length("id"))).select(*cols)


def last_station_rows(stations: DataFrame) -> DataFrame:
    """stations_all rows -> each station's snapshot row of its last load date.  It needs no
    snapshot: one row per station and task is shuffled instead of one per station and day."""
    cols = [c for c in schemas.STATION_COLUMNS if c != "id"]
    return greatest_per_key(_require_keys(stations, ["id"], "station_snapshot"), ["id"],
                            ["created_date", "run_started_at"], columns=cols)


def statement_snapshot_rows(statements: DataFrame) -> DataFrame:
    """statements_all rows -> one reading per (station_id, created_date): latest run,
    then greatest last_statement_date, then the readings."""
    cols = schemas.STATEMENT_COLUMNS
    keyed = _require_keys(statements, ["station_id"], "statement_snapshot")
    best = greatest_per_key(
        keyed, ["created_date", "station_id"],
        ["run_started_at", "last_statement_date", "bicycle_docks_available", "bicycle_available"],
        columns=["bicycle_docks_available", "bicycle_available", "last_statement_date"],
    )
    return best.select(*cols)


def statement_run_rows(statements: DataFrame) -> DataFrame:
    """One reading per station and run, resolved as within a snapshot day."""
    best = greatest_per_key(
        statements, ["run_started_at", "station_id"],
        ["last_statement_date", "bicycle_docks_available", "bicycle_available", "created_date"],
        columns=["bicycle_docks_available", "bicycle_available", "last_statement_date", "created_date"],
    )
    return best


def city_snapshot_rows(cities: DataFrame) -> DataFrame:
    """cities rows -> one city per (id, created_date): latest run, then (name,
    nb_inhabitants) descending."""
    keyed = _require_keys(cities, ["id"], "city_snapshot")
    best = greatest_per_key(
        keyed, ["created_date", "id"], ["run_started_at", "name", "nb_inhabitants"],
        columns=["name", "nb_inhabitants"],
    )
    return best.select(*schemas.CITY_COLUMNS)


@dataclass(frozen=True)
class Batches:
    """Normalised batches of a set of runs, before key resolution."""

    classified: DataFrame
    usable: DataFrame
    stations: DataFrame
    statements: DataFrame
    cities: DataFrame

    @classmethod
    def build(cls, raw: RawFeeds, run_dates: list | None = None,
              classified: DataFrame | None = None) -> "Batches":
        """Normalised batches of the given run dates (all when None).  `classified`
        may be a stored copy of the fetch classification, which keeps it out of
        every branch of the plan."""
        if classified is None:
            classified = fetch_policy.classify_fetches(raw.feed_fetches)
        usable = fetch_policy.usable_fetches(classified)
        if run_dates is not None:
            usable = usable.where(F.col("run_date").isin(list(run_dates)))
            raw = raw.in_range_of(usable)
        return cls(
            classified=classified,
            usable=usable,
            stations=normalize.stations_all(raw, usable),
            statements=normalize.statements_all(raw, usable),
            cities=normalize.cities(raw.communes, usable),
        )


@dataclass(frozen=True)
class Snapshots:
    """The three snapshot tables as DataFrames."""

    stations: DataFrame
    statements: DataFrame
    cities: DataFrame

    @classmethod
    def from_batches(cls, b: Batches) -> "Snapshots":
        return cls(
            stations=station_snapshot_rows(b.stations),
            statements=statement_snapshot_rows(b.statements),
            cities=city_snapshot_rows(b.cities),
        )
