"""Histogram with round bin edges, as a charting library would draw it.

The bin width is the smallest "nice" step (2, 5 or 10 times a power of ten) strictly
above range/30, edges sit on multiples of that step, and at most 30 bins cover the
values.  When every value is a whole number the edges move half a unit down so no
value sits on an edge.  Only the count, minimum, maximum and whole-number flag
travel to the driver; the binning itself is one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 30
NICE_STEPS = (2.0, 5.0, 10.0)  # multipliers of a power of ten for the bin width


def nice_width(span: float, max_bins: int = MAX_BINS) -> float:
    rough = span / max_bins
    if rough <= 0:
        return 1.0
    base = 10.0 ** math.floor(math.log10(rough))
    for m in NICE_STEPS:
        if m * base > rough:
            return m * base
    return 10.0 * base


def edges(lo: float, hi: float, all_integral: bool, max_bins: int = MAX_BINS) -> tuple[float, float, int]:
    """(start, width, bins) for values between lo and hi."""
    width = nice_width(hi - lo, max_bins)
    while True:
        start = math.floor(lo / width) * width
        if all_integral:
            start -= 0.5 if width >= 1 else 0.0
            if width < 1:
                start = lo - 0.5 * width
            elif start + width < lo:
                start += width
        bins = max(1, math.floor((hi - start) / width) + 1)
        if bins <= max_bins:
            return start, width, bins
        width = nice_width(width * max_bins * 1.0000001, max_bins)


def rounded_histogram(values: DataFrame, col: str, max_bins: int = MAX_BINS) -> DataFrame:
    """(bin, lower, upper, stations) with round edges; empty bins included, bins
    left-closed, nulls skipped, no rows when there is no value."""
    v = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    s = v.agg(F.min("x"), F.max("x"), F.bool_and(F.col("x") == F.floor("x"))).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, stations bigint"
    if s[0] is None:
        return spark.createDataFrame([], schema)
    start, width, bins = edges(s[0], s[1], bool(s[2]), max_bins)
    idx = F.least(F.lit(bins), F.floor((F.col("x") - F.lit(start)) / F.lit(width)).cast("int") + 1)
    counts = v.groupBy(idx.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("stations"),
    )
