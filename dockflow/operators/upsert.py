"""Path-based Parquet tables with keyed upserts.

Parquet has no MERGE and no enforced keys, so an upsert is a DataFrame merge: the
stored rows of the touched partitions lose the keys the batch carries, the batch is
added, and the merged rows are staged to their own folder before the table is
rewritten from the stage.  Overwriting a path while the same job reads it would
destroy it, hence the stage.  Partitioned tables rewrite only the touched
partitions (dynamic partition overwrite); other days are never read or written.
A dimension has two copies: a merge reads the current one, writes the other, and then the
ledger names that one as current.  Readers see the old rows until then, also after a write
that broke off; a copy stays as it is until the second merge after it.
A warehouse may be created with buckets: then each day of the station and statement snapshots
is split by station id, and joins on it read both without a shuffle.
Assumes a single writer per table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dockflow import schemas
from dockflow.operators import ledger
from dockflow.session import setting


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


_passing: ContextVar[list | None] = ContextVar("passing_stages", default=None)


def stage_path(warehouse: str, name: str) -> str:
    """A new folder for rows on their way into a table."""
    path = f"{warehouse.rstrip('/')}/_stage/{name}-{uuid.uuid4().hex}"
    if (made := _passing.get()) is not None:
        made.append(path)
    return path


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the stages made inside the block once it has ended without an error."""
    made: list = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def create_table(spark: SparkSession, warehouse: str, name: str) -> None:
    """Creates the table's folder with its schema if absent (an empty write)."""
    schema, _, part = schemas.TABLES[name]
    empty = spark.createDataFrame([], schema)
    w = empty.write.mode("ignore")
    if part:
        w = w.partitionBy(part)
    w.parquet(table_path(warehouse, name))


def create_tables(spark: SparkSession, warehouse: str, buckets: int | None = None) -> None:
    """Creates the tables that are absent.  With `buckets` each day of a station's snapshots is
    written in that many, so choose it by the size of a day; stored rows keep their layout, so
    it can be given only before the first load."""
    if buckets and buckets != ledger.buckets(spark, warehouse):
        if any(read_table(spark, warehouse, n).take(1) for n in schemas.BUCKETED if _exists(spark, warehouse, n)):
            raise ValueError(f"{warehouse} already holds rows in another layout")
        ledger.record_buckets(spark, warehouse, buckets)
    for name in schemas.TABLES:
        create_table(spark, warehouse, name)


def _exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path(warehouse, name))
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _bucketed_table(spark: SparkSession, warehouse: str, name: str) -> str | None:
    """The catalog table over a bucketed folder, or None for a plain one.  Spark knows buckets
    only of tables in its catalog, so the session gets one, named for the warehouse's path; its
    days are those of the folder, whoever wrote them."""
    count = ledger.buckets(spark, warehouse) if name in schemas.BUCKETED else None
    if count is None:
        return None
    schema, _, part = schemas.TABLES[name]
    path = table_path(warehouse, name)
    table = f"{name}_{hashlib.sha256(f'{path} {count}'.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                      f"PARTITIONED BY ({part}) CLUSTERED BY ({schemas.BUCKETED[name]}) INTO {count} BUCKETS "
                      f"LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return table


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    schema, _, part = schemas.TABLES[name]
    if bucketed := _bucketed_table(spark, warehouse, name):
        return spark.table(bucketed).select(*schemas.names(schema))
    folder = name if part else ledger.current_copy(spark, warehouse, name)
    return spark.read.schema(schema).parquet(table_path(warehouse, folder)).select(*schemas.names(schema))


def _partition_values(batch: DataFrame, part: str) -> list:
    """Distinct partition values of a batch.  Partitions are load days, so the list
    is bounded by the number of days in the batch."""
    return [r[0] for r in batch.select(part).distinct().collect()]


def _write_partitions(spark: SparkSession, warehouse: str, name: str, rows: DataFrame) -> None:
    """Replaces the days that `rows` holds; others stay."""
    schema, _, part = schemas.TABLES[name]
    rows = for_partitioned_write(rows, part)
    if bucketed := _bucketed_table(spark, warehouse, name):
        rest = [c for c in schemas.names(schema) if c != part]
        rows.select(*rest, part).write.insertInto(bucketed, overwrite=True)
    else:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(table_path(warehouse, name)))


def empty_partitions(spark: SparkSession, path: str, schema, part: str, days: list) -> None:
    """Takes the rows of the given days out of a date-partitioned table, day by day; a
    dynamic partition overwrite leaves days without new rows as they are."""
    if not days:
        return
    try:
        stored = spark.read.schema(schema).parquet(path).where(F.col(part).isin(days))
    except AnalysisException:  # no table yet
        return
    rest = T.StructType([f for f in schema.fields if f.name != part])
    for day in _partition_values(stored, part):
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{part}={day}")


def for_partitioned_write(df: DataFrame, part: str | None) -> DataFrame:
    """Groups rows by their table partition before a write, so each day lands in few
    files instead of one file per task and day.  The rebalance is adaptive: small
    days are packed together and a large day is split over several tasks."""
    return df.hint("rebalance", part) if part else df


def _has_rows(spark: SparkSession, warehouse: str, name: str, part: str, days: list) -> bool:
    """Whether the table holds rows on any of the days (reads partition folders only)."""
    return read_table(spark, warehouse, name).where(F.col(part).isin(days)).limit(1).count() > 0


def _record_days(spark: SparkSession, warehouse: str, name: str, touched: list, filled: list | None = None) -> None:
    """Enters into the ledger which of the touched days now hold rows (looked up if not given)."""
    part = schemas.TABLES[name][2]
    known = ledger.load_days(spark, warehouse, name)
    if known is None:  # the table's first write, or one of a warehouse that had no ledger yet
        known, touched, filled = _partition_values(read_table(spark, warehouse, name), part), [], []
    elif filled is None:
        filled = _partition_values(read_table(spark, warehouse, name).where(F.col(part).isin(touched)), part)
    ledger.record_days(spark, warehouse, name, [d for d in known if d not in touched] + filled)


def upsert_partitioned(spark: SparkSession, warehouse: str, name: str, batch: DataFrame,
                       replace_partitions: bool = False, days: list | None = None) -> list:
    """Merges `batch` into a date-partitioned table on its key.  Stages are written
    unpartitioned (a stage is read once, so per-day folders would only cost files).

    Keys in the batch replace the stored rows (their nulls included); other keys of
    the touched days and all other days stay.  With replace_partitions the touched
    days are rewritten from the batch alone.  `days`, when given, bounds the days
    the batch can touch: if the table holds none of them yet, the batch is written
    straight to the table with no stage.  Returns the touched partition values (all of
    `days` on that path).
    """
    schema, keys, part = schemas.TABLES[name]
    cols = schemas.names(schema)
    batch = batch.select(*cols)
    if days is not None and (replace_partitions or not _has_rows(spark, warehouse, name, part, days)):
        _write_partitions(spark, warehouse, name, batch)
        filled = None
        if replace_partitions:
            filled = _partition_values(batch, part)
            empty_partitions(spark, table_path(warehouse, name), schema, part, [d for d in days if d not in filled])
        _record_days(spark, warehouse, name, days, filled)
        return list(days)
    stage = stage_path(warehouse, name)
    batch.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(schema).parquet(stage).select(*cols)
    touched = _partition_values(staged, part)
    if not touched:
        return []
    if not replace_partitions and _has_rows(spark, warehouse, name, part, touched):
        old = read_table(spark, warehouse, name).where(F.col(part).isin(touched))
        merged = old.join(staged.select(*keys), keys, "left_anti").unionByName(staged)
        stage2 = stage_path(warehouse, name)
        merged.write.mode("overwrite").parquet(stage2)
        staged = spark.read.schema(schema).parquet(stage2).select(*cols)
    _write_partitions(spark, warehouse, name, staged)
    _record_days(spark, warehouse, name, touched, touched)
    return touched


def upsert_unpartitioned(spark: SparkSession, warehouse: str, name: str, batch: DataFrame) -> None:
    """Merges `batch` into an unpartitioned table on its key; never deletes a key."""
    schema, keys, _ = schemas.TABLES[name]
    cols = schemas.names(schema)
    old = read_table(spark, warehouse, name)
    merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*cols))
    other = f"{name}_other" if ledger.current_copy(spark, warehouse, name) == name else name
    merged.write.mode("overwrite").parquet(table_path(warehouse, other))
    ledger.record_copy(spark, warehouse, name, other)


def overwrite_table(spark: SparkSession, warehouse: str, name: str, rows: DataFrame,
                    staged: bool = False) -> None:
    """Replaces a whole partitioned table with `rows`.  Rows that may read the table itself are
    staged first; pass staged=True when they already come from a stage."""
    schema, _, part = schemas.TABLES[name]
    cols = schemas.names(schema)
    rows = rows.select(*cols)
    if not staged:
        stage = stage_path(warehouse, name)
        rows.write.mode("overwrite").parquet(stage)
        rows = spark.read.schema(schema).parquet(stage).select(*cols)
    for_partitioned_write(rows, part).write.mode("overwrite").partitionBy(part).parquet(table_path(warehouse, name))
    ledger.record_days(spark, warehouse, name, _partition_values(rows, part))
