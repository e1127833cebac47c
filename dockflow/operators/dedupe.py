"""Key resolution: one row per key, chosen by an ordering.

Implemented as max over a struct, an ordinary aggregate: Spark combines partial
maxima on the map side before the shuffle, so a key holding a large share of the
rows is reduced to one row per task before it reaches a single reducer.  Struct
comparison is field by field with nulls lowest, which is the ordering the loads use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """For each key keep the row greatest by `order` (descending, nulls lowest), ties
    broken by the remaining `columns` in their order.  Returns keys + columns."""
    columns = list(columns if columns is not None else [c for c in df.columns if c not in keys])
    rest = [c for c in columns if c not in order and c not in keys]
    ranked = list(order) + rest
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ranked)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(
        *keys, *[F.col(f"_best._{ranked.index(c)}").alias(c) for c in columns if c not in keys]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str,
                   columns: Sequence[str]) -> DataFrame:
    """The row of each key on its greatest date (the dimension merge rule)."""
    return greatest_per_key(df, keys, [date_col], list(columns))
