"""What a warehouse holds, kept in one small file that is replaced as a whole.

The ledger lists the load days on which each partitioned table has rows, and names the
current copy of each dimension.  The greatest load day is thus known without listing
partitions or opening data files, and a reader finds a whole dimension while the next copy
is being written.  It also keeps the number of buckets that a warehouse was created with.  It is written after the rows it speaks of: after a stop in between, it
states what held before, until the load is repeated.  Its size is bounded by the number of
days in the history.  Assumes a single writer per warehouse.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, warehouse: str, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse.rstrip('/')}/_ledger/{name}")


def _read(spark: SparkSession, warehouse: str) -> dict:
    path = _path(spark, warehouse, "ledger.json")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {"days": {}, "copies": {}}
    stream = files.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _replace(spark: SparkSession, warehouse: str, held: dict) -> None:
    """Writes a new file beside the ledger and renames it over the old one in one step."""
    new, path = _path(spark, warehouse, f".{uuid.uuid4().hex}"), _path(spark, warehouse, "ledger.json")
    conf, hadoop = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs
    stream = new.getFileSystem(conf).create(new)
    try:
        stream.write(bytearray(json.dumps(held, sort_keys=True), "utf-8"))
    finally:
        stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(path.toUri(), conf).rename(new, path, options)


def load_days(spark: SparkSession, warehouse: str, table: str) -> list[dt.date] | None:
    """The days on which a table has rows, ascending; None if the ledger does not know it."""
    days = _read(spark, warehouse)["days"].get(table)
    return None if days is None else [dt.date.fromisoformat(d) for d in days]


def record_days(spark: SparkSession, warehouse: str, table: str, days: list[dt.date]) -> None:
    held = _read(spark, warehouse)
    held["days"][table] = sorted({d.isoformat() for d in days})
    _replace(spark, warehouse, held)


def current_copy(spark: SparkSession, warehouse: str, table: str) -> str:
    """Folder name of a dimension's current copy; a new one lies under the table's own name."""
    return _read(spark, warehouse)["copies"].get(table, table)


def record_copy(spark: SparkSession, warehouse: str, table: str, copy: str) -> None:
    held = _read(spark, warehouse)
    held["copies"][table] = copy
    _replace(spark, warehouse, held)


def buckets(spark: SparkSession, warehouse: str) -> int | None:
    """Into how many buckets per day the station tables are written; None if they have none."""
    return _read(spark, warehouse).get("buckets")


def record_buckets(spark: SparkSession, warehouse: str, count: int) -> None:
    held = _read(spark, warehouse)
    held["buckets"] = count
    _replace(spark, warehouse, held)
