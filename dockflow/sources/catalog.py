"""The stored tables under names in Spark's catalog, for SQL users and other tools."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockflow import schemas
from dockflow.operators import ledger
from dockflow.operators.upsert import table_path


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def register_tables(spark: SparkSession, warehouse: str, database: str = "default") -> list[str]:
    """Creates or replaces a view of each stored table in `database` and returns their names.

    Views list their folder whenever they are read, so days loaded later need no refresh, and
    a dimension's view follows the ledger to the current copy.  A snapshot or fact table has no
    view before its first rows are loaded; call this again afterwards."""
    state = f"json.{_quoted(table_path(warehouse, '_ledger/ledger.json'))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    named = []
    for name, (schema, _, part) in schemas.TABLES.items():
        if not part and ledger.current_copy(spark, warehouse, name) == name or part and not ledger.load_days(
                spark, warehouse, name):
            continue
        columns = ", ".join(_quoted(c) for c in schemas.names(schema))
        if part:
            query = f"SELECT {columns} FROM parquet.{_quoted(table_path(warehouse, name))}"
        else:
            query = " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.{_quoted(table_path(warehouse, copy))} "
                f"WHERE (SELECT copies.{_quoted(name)} FROM {state}) = '{copy}'" for copy in (name, f"{name}_other"))
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(database, name)} AS {query}")
        named.append(f"{database}.{name}")
    return named
