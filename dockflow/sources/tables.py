"""Reading the raw feed tables and the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import schemas


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema so that column pruning and
    filter pushdown reach the Parquet scan."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(raw_path(source_dir, name))


@dataclass(frozen=True)
class RawFeeds:
    """The six raw tables of one source folder."""

    feed_fetches: DataFrame
    paris_feed: DataFrame
    stands_feed: DataFrame
    gbfs_status: DataFrame
    gbfs_information: DataFrame
    communes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawFeeds":
        return cls(**{n: read_raw(spark, source_dir, n) for n in schemas.RAW_TABLES})

    def in_range_of(self, fetches: DataFrame) -> "RawFeeds":
        """The record tables between the smallest and the greatest id of `fetches`.

        Fetch ids rise with time, so the range lets the scans skip other days.  It only
        narrows what is read: records still have to be joined to their fetches."""
        low, high = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        near = F.lit(False) if low is None else F.col("fetch_id").between(low, high)
        return RawFeeds(feed_fetches=self.feed_fetches, **{
            n: getattr(self, n).where(near) for n in schemas.RAW_TABLES if n != "feed_fetches"})


def stream_glob(source_dir: str, name: str) -> str:
    """Path for a file stream over one raw table.  The file stream source needs a
    folder or a glob; the one-character class matches exactly the table's own file
    or folder, whichever it is."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"
