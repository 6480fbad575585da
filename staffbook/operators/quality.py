"""Data-quality checks. Each returns the violating rows, so a write can proceed
only when a check returns nothing. NULL passes every rule except ``required``.

Reference checks collapse the child's foreign-key values to their distinct set
before the anti-join with the parent, so a value held by a third of the rows
(one payee, one manager) is a single row in the join; only the few missing
values are joined back to the child rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.functions.text import code_points
from staffbook.operators.lookup import broadcast_if_few


def check_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values that are NULL or carried by more than one row: ``key_value, row_count``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def check_unique(df: DataFrame, value: Column) -> DataFrame:
    """Values held by more than one row: ``repeated_value, row_count``; NULLs form one group."""
    counts = df.groupBy(value.alias("repeated_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def check_reference(child: DataFrame, column: str, parent: DataFrame, parent_key: str = "id",
                    child_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent: ``child_id, missing_value`` (distinct)."""
    refs = child.select(column).filter(F.col(column).isNotNull()).distinct()
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    missing = refs.join(keys, column, "left_anti")
    rows = child.select(F.col(child_key).alias("child_id"), column).filter(F.col(column).isNotNull())
    hit = rows.join(broadcast_if_few(missing), column, "left_semi")
    return hit.select("child_id", F.col(column).alias("missing_value")).distinct()


def check_required(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """Rows whose ``column`` is NULL: ``row_id`` (distinct). Empty strings are not NULL."""
    return df.filter(F.col(column).isNull()).select(F.col(key).alias("row_id")).distinct()


def check_rule(df: DataFrame, cond: Column, key: str = "id") -> DataFrame:
    """Rows that break ``cond`` (``cond`` false; NULL passes): ``row_id`` (distinct)."""
    return df.filter(~F.coalesce(cond, F.lit(True))).select(F.col(key).alias("row_id")).distinct()


def max_length(column: str, limit: int) -> Column:
    """Rule: text fits ``limit`` Unicode code points."""
    return code_points(column) <= limit
