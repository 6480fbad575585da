"""Table operations on immutable snapshots: conditional updates, updates from a
joined table, added columns and default values. Each returns a new DataFrame;
writing it is the caller's step (``staffbook.sources.sinks``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on the rows where ``cond`` holds; other rows keep their values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def update_from(df: DataFrame, changes: DataFrame, key: str, columns: list[str],
                changes_key: str | None = None) -> DataFrame:
    """Take ``columns`` from ``changes`` for rows whose ``key`` matches (``changes`` unique per key).

    A match flag decides, so a change can set a value to NULL.
    """
    ck = changes_key or key
    c = changes.select(F.col(ck).alias("_ck"), F.lit(True).alias("_hit"), *[F.col(x).alias(f"_new_{x}") for x in columns])
    out = df.join(c, df[key] == c["_ck"], "left")
    hit = F.col("_hit").isNotNull()
    return out.select(*[
        F.when(hit, F.col(f"_new_{x}")).otherwise(F.col(x)).alias(x) if x in columns else F.col(x)
        for x in df.columns
    ])


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add a nullable column of ``dtype`` filled with NULL."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def with_defaults(df: DataFrame, now: dt.datetime, column: str = "recorded_at") -> DataFrame:
    """Stamp ``column`` with ``now`` when the rows do not carry it (or carry NULL)."""
    stamp = F.lit(now).cast(T.TimestampNTZType())
    if column not in df.columns:
        return df.withColumn(column, stamp)
    return df.withColumn(column, F.coalesce(F.col(column), stamp))
