"""Staff movement, retention and career paths, from hire and dismissal dates and the salary history.

Movement and retention first count employees by the few values that decide where they
fall, so what is exploded per month or per year afterwards is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date
from staffbook.functions.money import ratio2
from staffbook.operators.intervals import covers
from staffbook.operators.lookup import with_department
from staffbook.operators.ranking import lower_median
from staffbook.operators.sequence import with_neighbours
from staffbook.plans.analytics import MONTH_ENDS_FROM, MONTH_ENDS_TO
from staffbook.plans.mart import AS_OF
from staffbook.sources.tables import Db
from staffbook.sources.workspace import shared_dir


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every last day of a month from ``first`` to ``last``, and the one before ``first``."""
    month, out = first.replace(day=1), []
    while month - dt.timedelta(1) <= last:
        out.append(month - dt.timedelta(1))
        month = (month + dt.timedelta(32)).replace(day=1)
    return out


def staff_movement(db: Db, first: dt.date | str = MONTH_ENDS_FROM, last: dt.date | str = MONTH_ENDS_TO) -> DataFrame:
    """Joiners, leavers and transfers per month and department, between the opening and the closing headcount.

    Only the last days of a month and of the month before are compared. The
    department of a day is that of the position in the history version in force,
    or of the current position without one; unknown positions count under NULL.
    """
    days = month_ends(as_date(first), as_date(last))
    rank = F.struct("date_from", "seq", "id")
    held = db.salary_history.groupBy("employee_id").agg(F.array(*[
        F.max_by("position_id", F.when(covers(F.lit(d)), rank)) for d in days
    ]).alias("held"))
    e = db.employees.join(held, F.col("id") == F.col("employee_id"), "left")

    def on(i: int) -> Column:
        d = F.lit(days[i])
        employed = (F.col("hire_date") <= d) & (F.col("dismiss_date").isNull() | (F.col("dismiss_date") >= d))
        return F.struct(
            F.coalesce(employed, F.lit(False)).alias("there"),
            F.coalesce(F.col("held")[i], F.col("position_id")).alias("position_id"),
        )

    months = F.array(*[
        F.struct(F.lit(days[i]).alias("month_end"), on(i - 1).alias("a"), on(i).alias("b")) for i in range(1, len(days))
    ])
    moves = e.select(F.explode(months).alias("m")).filter("m.a.there or m.b.there").groupBy(
        F.col("m.month_end").alias("month_end"),
        F.col("m.a.there").alias("was"), F.col("m.a.position_id").alias("old"),
        F.col("m.b.there").alias("is"), F.col("m.b.position_id").alias("new"),
    ).agg(F.count(F.lit(1)).alias("n"))
    for column, name in (("old", "from_department"), ("new", "to_department")):
        moves = with_department(moves, db.positions, db.departments, column)
        moves = moves.withColumnRenamed("department_name", name).drop("position_name")
    was, now = F.col("was"), F.col("is")
    stays = was & now & F.col("from_department").eqNullSafe(F.col("to_department"))

    def part(department: str, **conditions: Column) -> Column:
        names = ("opening", "joined", "moved_in", "departed", "moved_out", "closing")
        counts = [F.when(conditions[c], F.col("n")).otherwise(0).alias(c) if c in conditions else F.lit(0).cast("bigint").alias(c)
                  for c in names]
        return F.struct(F.col(department).alias("department_name"), *counts)

    sides = F.array(
        part("from_department", opening=was, departed=was & ~now, moved_out=was & now & ~stays),
        part("to_department", closing=now, joined=now & ~was, moved_in=was & now & ~stays),
    )
    out = moves.select("month_end", F.explode(sides).alias("s")).select("month_end", "s.*")
    sums = [F.sum(c).alias(c) for c in ("opening", "joined", "moved_in", "departed", "moved_out", "closing")]
    return out.groupBy("month_end", "department_name").agg(*sums).filter("opening > 0 or closing > 0")


def _anniversaries(start: Column, end: Column) -> Column:
    """How many yearly anniversaries of ``start`` fall on or before ``end``; 29 February counts on the 28th in other years."""
    years = F.year(end) - F.year(start)
    return F.greatest(years - F.when(F.add_months(start, years * 12) > end, 1).otherwise(0), F.lit(0))


def retention_by_hire_year(db: Db, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per hire year and number of years, how many employees could have stayed that long and how many did."""
    today, hired = F.lit(as_date(as_of)), F.col("hire_date")
    reached = _anniversaries(hired, today)
    stayed = F.least(reached, F.coalesce(_anniversaries(hired, F.col("dismiss_date")), reached))
    groups = db.employees.filter(hired.isNotNull()).groupBy(
        F.year(hired).alias("hire_year"), reached.alias("could"),
        F.when(F.col("dismiss_date").isNull(), reached).otherwise(stayed).alias("did"),
    ).agg(F.count(F.lit(1)).alias("n")).filter("could > 0")
    per = groups.withColumn("years", F.explode(F.sequence(F.lit(1), F.col("could")))).groupBy("hire_year", "years").agg(
        F.sum("n").alias("reached"),
        F.sum(F.when(F.col("did") >= F.col("years"), F.col("n")).otherwise(0)).alias("stayed"),
    )
    return per.withColumn("retention", ratio2("stayed", "reached"))


def career_moves(history: DataFrame) -> DataFrame:
    """The moves between positions that people made: how many, after how long, and with what raise.

    A stay lasts from the first to the last of an employee's successive versions in
    one position; coming back starts another. The raise compares the version that
    opens a stay with the one just before it. Medians are stored values.
    """
    shared_dir(history.sparkSession)
    order = ["date_from", "seq", "id"]
    held = history.filter("position_id is not null").select("employee_id", *order, "position_id", "salary")
    steps = with_neighbours(held, "employee_id", order, ["position_id", "salary"], sized_by=history)
    stays = steps.filter("prev_position_id is null or prev_position_id <> position_id")
    stays = with_neighbours(stays, "employee_id", order, ["date_from"], sized_by=history)
    path = ["from_position_id", "to_position_id"]
    moves = stays.filter("prev_position_id is not null").select(
        F.col("prev_position_id").alias(path[0]), F.col("position_id").alias(path[1]),
        F.date_diff("date_from", "prev_date_from").alias("days"),
        (F.col("salary") - F.col("prev_salary")).alias("raise")).checkpoint(eager=True)
    return (moves.groupBy(*path).agg(F.count(F.lit(1)).alias("moves"))
            .join(lower_median(moves, path, "days", "median_days"), path)
            .join(lower_median(moves, path, "raise", "median_raise"), path))
