"""The employee mart: one denormalised row per employee.

Positions and departments are small dimensions joined by broadcast (size
checked). The manager lookup is a self-join on the employee key; heads with
many reports make that key hot, which adaptive execution splits. The manager
join is optional because Spark cannot drop an unused outer join by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date, year_diff
from staffbook.functions.text import TOP_MANAGEMENT, full_name, short_name, status
from staffbook.operators.lookup import bounded_broadcast, with_department
from staffbook.sources.tables import Db

MART_COLUMNS = [
    "employee_id",
    "full_name",
    "email",
    "position_name",
    "department_name",
    "manager_short_name",
    "current_salary",
    "bonus_percent",
    "age",
    "seniority_years",
    "hire_date",
    "status",
]

AS_OF = dt.date(2026, 8, 1)
MART_VIEW = "employee_mart"


def employee_mart(db: Db, as_of: dt.date | str = AS_OF, with_manager: bool = True,
                  staff: DataFrame | None = None) -> DataFrame:
    """The mart as of ``as_of``: names, position, department, manager, pay, age, seniority, status.

    ``staff`` restricts it to some rows of the employees.
    """
    as_of = as_date(as_of)
    staff = db.employees if staff is None else staff
    e = with_department(staff, db.positions, db.departments, how="left")
    if with_manager:
        # One name per referenced manager; broadcast when its estimate is small,
        # else a shuffle join whose hot manager keys adaptive execution splits.
        referenced = staff.select(F.col("manager_id").alias("_m_id")).filter(F.col("_m_id").isNotNull()).distinct()
        names = db.employees.select(
            F.col("id").alias("_m_id"),
            short_name("last_name", "first_name").alias("_m_short"),
        ).join(referenced, "_m_id", "left_semi")
        e = e.join(bounded_broadcast(names), e.manager_id == F.col("_m_id"), "left")
        manager = F.coalesce(F.col("_m_short"), F.lit(TOP_MANAGEMENT))
    else:
        manager = F.lit(None).cast("string")
    return e.select(
        F.col("id").alias("employee_id"),
        full_name("last_name", "first_name", "middle_name").alias("full_name"),
        "email",
        "position_name",
        "department_name",
        manager.alias("manager_short_name"),
        F.col("salary").alias("current_salary"),
        "bonus_percent",
        year_diff(F.lit(as_of), "birthday").alias("age"),
        year_diff(F.lit(as_of), "hire_date").alias("seniority_years"),
        "hire_date",
        status("dismiss_date").alias("status"),
    )


def register_mart(db: Db, as_of: dt.date | str = AS_OF, name: str = MART_VIEW) -> DataFrame:
    """Expose the mart as a temporary view so that SQL and other jobs can query it."""
    mart = employee_mart(db, as_of)
    mart.createOrReplaceTempView(name)
    return mart


def mart_preview(db: Db, as_of: dt.date | str = AS_OF, n: int = 5) -> DataFrame:
    """The ``n`` mart rows with the smallest employee ids."""
    first = db.employees.orderBy("id", "manager_id").limit(n)
    return employee_mart(db, as_of, staff=first).orderBy("employee_id").limit(n)


def run_employee_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart over the data set at ``root`` and register it as ``employee_mart``."""
    register_mart(Db(spark, root))
    return spark.table(MART_VIEW)
