"""Monthly sums of bikes per station, kept beside the fact table.

The all-time mean of a station needs every fact.  Sums per station and month merge to the
same mean, and a load recomputes only the months of the days it wrote, so the cost of a
refresh follows what is new and reports read about a thirtieth of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dockflow.operators.upsert import empty_partitions, for_partitioned_write, read_table, table_path

SUMS = "station_id string, bikes bigint, readings bigint, facts bigint, month date"


def month_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("station_id", F.trunc("created_date", "month").alias("month")).agg(
        F.sum("bicycle_available").alias("bikes"), F.count("bicycle_available").alias("readings"),
        F.count("*").alias("facts")).select("station_id", "bikes", "readings", "facts", "month")


def refresh_station_sums(spark: SparkSession, warehouse: str, days: list | None = None) -> None:
    """Recomputes the sums of the months that hold `days`, or of all months."""
    facts, path = read_table(spark, warehouse, "fact_statement"), table_path(warehouse, "station_sums")
    if days is None:
        month_sums(facts).write.mode("overwrite").partitionBy("month").parquet(path)
        return
    months = sorted({d.replace(day=1) for d in days})
    spans = [F.col("created_date").between(F.lit(m), F.last_day(F.lit(m))) for m in months]
    touched = spans[0]
    for span in spans[1:]:
        touched |= span
    sums = month_sums(facts.where(touched))
    (for_partitioned_write(sums, "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    filled = {r[0] for r in facts.where(touched).select(F.trunc("created_date", "month")).distinct().collect()}
    schema = spark.createDataFrame([], SUMS).schema
    empty_partitions(spark, path, schema, "month", [m for m in months if m not in filled])


def stored_station_sums(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The stored sums, or None in a warehouse that has none yet."""
    try:
        return spark.read.schema(SUMS).parquet(table_path(warehouse, "station_sums"))
    except AnalysisException:
        return None


def station_means(facts: DataFrame, sums: DataFrame | None) -> DataFrame:
    """(station_id, mean, facts) over all facts, from the sums where they are stored."""
    if sums is None:
        return facts.groupBy("station_id").agg(F.avg("bicycle_available").alias("mean"), F.count("*").alias("facts"))
    return sums.groupBy("station_id").agg(F.try_divide(F.sum("bikes"), F.sum("readings")).alias("mean"),
                                          F.sum("facts").alias("facts"))
