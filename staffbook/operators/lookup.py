"""Dimension lookups: broadcast only with a checked size, and department attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.sources.workspace import shared_dir

# Largest estimated size we broadcast. Departments and positions are small fixed
# tables; the check keeps a grown dimension on the shuffle-join path instead.
BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Size estimate of ``df`` from the optimizer's statistics (no job is run).

    For a file scan this is the size of the files read; for joins and
    aggregates Spark's estimate is an upper bound built from its inputs.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_few(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``df`` and broadcast it when it has few rows of a small size.

    For sets whose size is only known at run time (missing keys, suspects): the
    optimizer's estimate for them grows with their input even when they are
    tiny, so they are written once (a reliable checkpoint) and counted; the
    count is the proof of the bound. Otherwise the materialised rows are
    returned for a shuffle join.
    """
    shared_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    rows = fixed.count()
    if rows <= max_rows and rows * fixed._jdf.schema().defaultSize() <= BROADCAST_MAX_BYTES * 4:
        return F.broadcast(fixed)
    return fixed


def position_departments(positions: DataFrame, departments: DataFrame) -> DataFrame:
    """Positions with their department: ``position_id, position_name, department_id, department_name``.

    Left join, so positions whose department is missing keep a NULL department.
    """
    d = departments.select(F.col("id").alias("_d_id"), F.col("name").alias("department_name"))
    p = positions.select(
        F.col("id").alias("position_id"),
        F.col("name").alias("position_name"),
        F.col("department_id"),
    )
    joined = p.join(bounded_broadcast(d), p.department_id == d._d_id, "left").drop("_d_id")
    return joined


def with_department(
    df: DataFrame,
    positions: DataFrame,
    departments: DataFrame,
    position_col: str = "position_id",
    how: str = "left",
) -> DataFrame:
    """Add ``position_name`` and ``department_name`` by lookup through ``position_col``.

    ``how='inner'`` drops rows without a known position *and* department.
    """
    pd_ = position_departments(positions, departments)
    if how == "inner":
        pd_ = pd_.filter(F.col("department_name").isNotNull())
    pd_ = pd_.select(
        F.col("position_id").alias("_p_id"), "position_name", "department_name"
    )
    out = df.join(bounded_broadcast(pd_), F.col(position_col) == F.col("_p_id"), how)
    return out.drop("_p_id")


def employee_departments(
    employees: DataFrame, positions: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """``employee_id, department_name`` by each employee's current position.

    With ``how='inner'`` employees without a known position or department drop
    out; with ``how='left'`` they keep a NULL department.
    """
    e = employees.select(F.col("id").alias("employee_id"), "position_id")
    return with_department(e, positions, departments, how=how).select("employee_id", "department_name")
