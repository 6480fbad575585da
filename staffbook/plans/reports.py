"""The analysis reports: overview, latest rows, department payroll on a cash and an
accrual basis, churn, and employee pay with company-wide quartiles.

Plan shape of the department reports: the ledger is collapsed by payment id,
then summed per employee and period *before* any join, so the largest table is
reduced map-side and a payee with a tenth of all rows becomes a handful of
rows. Only then is it joined to the employee-to-department lookup (a shuffle
join on the employee key; positions and departments are broadcast with a size
check). Growth uses ``lag`` over each department's few periods; the budget
share is a sum over at most one row per department.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.dates import (
    ACCRUAL_2026,
    Period,
    as_date,
    period_label,
    period_ordinal,
    quarter_start,
)
from staffbook.functions.money import avg_whole, growth2, ratio2, whole
from staffbook.functions.text import payment_kind
from staffbook.operators.dedupe import distinct_payments
from staffbook.operators.lookup import BROADCAST_MAX_BYTES, employee_departments, estimated_bytes, with_department
from staffbook.operators.ranking import with_tile
from staffbook.plans.mart import AS_OF, employee_mart
from staffbook.sources.tables import Db

# Report parameters: the cash quarter, the accrual target period, and the
# quartile segment labels from the top quartile to the bottom one.
CASH_QUARTER = dt.date(2026, 4, 1)
TARGET_PERIOD = "Q2"
SEGMENTS = ("Top 25% (leaders)", "Above average", "Below average", "Budget group")
DEPT_COLUMNS = ["department_name", "staff_count", "total", "qoq_rate", "avg_monthly", "budget_share"]


# ---------------------------------------------------------------- overview


def overview(db: Db) -> DataFrame:
    """One row: active and dismissed headcount, payments, first and last payment date.

    The ledger is read once, or not at all where the data set has monthly totals.
    """
    heads = db.employees.agg(
        F.count_if(F.col("dismiss_date").isNull()).alias("active_count"),
        F.count("dismiss_date").alias("dismissed_count"),
    )
    monthly = db.given("monthly_pay")
    if monthly is None:
        monthly = distinct_payments(db.payroll.select("id", "payment_date")).select(
            F.lit(1).alias("payments"), F.col("payment_date").alias("first_date"), F.col("payment_date").alias("last_date"))
    pays = monthly.agg(
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payment_count"),
        F.min("first_date").alias("first_payment_date"),
        F.max("last_date").alias("last_payment_date"),
    )
    one = F.lit(1).alias("_k")
    # Both sides are single-row aggregates.
    out = heads.select(one, "*").join(F.broadcast(pays.select(one, "*")), "_k")
    return out.select(
        F.col("active_count").cast("bigint"),
        F.col("dismissed_count").cast("bigint"),
        F.col("payment_count").cast("bigint"),
        "first_payment_date",
        "last_payment_date",
    )


def latest_payments(db: Db, n: int = 5) -> DataFrame:
    """The ``n`` most recent distinct payments, ties by id, with all columns as stored.

    The ``n`` newest pay days hold at least ``n`` payments, so copies are
    collapsed on those days only.
    """
    days = db.payroll.select("payment_date").distinct().orderBy(F.desc("payment_date")).limit(n).collect()
    recent = db.payroll
    if len(days) == n and days[-1].payment_date is not None:
        recent = recent.filter(F.col("payment_date") >= F.lit(days[-1].payment_date))
    return distinct_payments(recent).orderBy(F.desc("payment_date"), F.desc("id")).limit(n)


def latest_dismissals(db: Db, n: int = 5) -> DataFrame:
    """The ``n`` most recent dismissal-log rows, ties by id, with all columns."""
    return db.dismissals.orderBy(F.desc("dismiss_date"), F.desc("id")).limit(n)


# ------------------------------------------------------ department payroll


def _employee_period_totals(db: Db, period: Column, keep: Column | None = None) -> DataFrame:
    """Exact sum per (employee, period) over distinct payments; NULL amounts add nothing.

    Where the data set has monthly totals they are added up instead, so periods
    and ``keep`` must then follow months.
    """
    monthly = db.given("monthly_pay")
    if monthly is not None:
        p = monthly.select("employee_id", F.col("total").alias("amount"), F.col("pay_month").alias("payment_date"))
    else:
        p = db.payroll.select("id", "employee_id", "amount", "payment_date")
    if keep is not None:
        # Copies are exact, so filtering before collapsing them is the same and
        # lets the date range reach the Parquet scan.
        p = p.filter(keep)
    if monthly is None:
        p = distinct_payments(p)
    return p.groupBy("employee_id", period.alias("period")).agg(F.sum("amount").alias("t"))


def department_period_totals(db: Db, period: Column, keep: Column | None = None) -> DataFrame:
    """``department_name, period, staff_count, T`` over payments with a known department."""
    per_emp = _employee_period_totals(db, period, keep)
    depts = employee_departments(db.employees, db.positions, db.departments, how="inner")
    joined = per_emp.join(depts, "employee_id")
    return joined.groupBy("department_name", "period").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.sum("t").alias("T"),
    )


def _department_measures(totals: DataFrame, order: Column, previous: Column | None) -> DataFrame:
    """Add ``prev`` (lag per department), total, growth and monthly average."""
    w = Window.partitionBy("department_name").orderBy(order)
    out = totals.withColumn("_prev_period", F.lag("period").over(w)).withColumn("prev", F.lag("T").over(w))
    if previous is not None:
        out = out.withColumn("prev", F.when(F.col("_prev_period") == previous, F.col("prev")))
    return (
        out.withColumn("total", whole("T"))
        .withColumn("qoq_rate", growth2("T", "prev"))
        .withColumn("avg_monthly", avg_whole("T", F.col("staff_count") * 3))
        .drop("_prev_period")
    )


def _with_budget_share(df: DataFrame, by: list[str]) -> DataFrame:
    """Share of each row's ``total`` in the sum of ``total`` per ``by``.

    ``df`` holds at most one row per department and period, so the window
    partitions are bounded by the number of departments.
    """
    share = ratio2("total", F.sum("total").over(Window.partitionBy(*by)))
    return df.withColumn("budget_share", share)


def department_cash(db: Db, quarter: dt.date | str = CASH_QUARTER, baseline: str = "previous_row") -> DataFrame:
    """Cash-basis payroll by department for the calendar quarter starting ``quarter``.

    ``baseline='previous_row'`` compares with the department's latest earlier
    quarter that has payments; ``'previous_period'`` only with the quarter right before.
    """
    q = as_date(quarter)
    end = F.add_months(F.lit(q), 3)
    totals = department_period_totals(db, quarter_start("payment_date"), F.col("payment_date") < end)
    previous = F.add_months(F.col("period"), -3) if baseline == "previous_period" else None
    measured = _department_measures(totals, F.col("period"), previous)
    target = measured.filter(F.col("period") == F.lit(q))
    return _with_budget_share(target, ["period"]).select(*DEPT_COLUMNS).orderBy(
        F.desc("total"), F.asc("department_name")
    )


def _accrual_previous(periods: Sequence[Period]) -> Column:
    names = sorted(p.name for p in periods)
    expr = F.when(F.col("period") == names[0], F.lit("Other"))
    for before, name in zip(names, names[1:]):
        expr = expr.when(F.col("period") == name, F.lit(before))
    return expr


def department_accrual(
    db: Db,
    periods: Sequence[Period] = ACCRUAL_2026,
    target: str = TARGET_PERIOD,
    baseline: str = "previous_row",
) -> DataFrame:
    """Accrual-basis payroll by department: payments booked to the month worked.

    Periods sort ``Other`` first; with the default baseline the target compares
    with the latest earlier period that has payments, which is ``Other`` when the
    period before it has none.
    """
    totals = department_period_totals(db, period_label("payment_date", periods))
    previous = _accrual_previous(periods) if baseline == "previous_period" else None
    measured = _department_measures(totals, period_ordinal("period", periods), previous)
    tgt = measured.filter(F.col("period") == target)
    return _with_budget_share(tgt, ["period"]).select(*DEPT_COLUMNS).orderBy(
        F.desc("total"), F.asc("department_name")
    )


def department_quarterly_series(db: Db) -> DataFrame:
    """The cash report for every department and calendar quarter with payments."""
    totals = department_period_totals(db, quarter_start("payment_date"))
    measured = _department_measures(totals, F.col("period"), None)
    shared = _with_budget_share(measured, ["period"])
    return shared.select(
        "department_name",
        F.col("period").alias("quarter_start"),
        "staff_count",
        "total",
        "qoq_rate",
        "avg_monthly",
        "budget_share",
    )


def accrual_vs_cash_gap(db: Db, quarter: dt.date | str = CASH_QUARTER, periods=ACCRUAL_2026, target=TARGET_PERIOD) -> DataFrame:
    """Per department, accrual-basis minus cash-basis total for the same quarter.

    Both totals come from one pass over the ledger: each employee's payments are
    summed inside the cash quarter and inside the target accrual period at
    once, and only those two date ranges are read from the files.
    """
    q = as_date(quarter)
    q_end = F.date_sub(F.add_months(F.lit(q), 3), 1)
    acc = next(p for p in periods if p.name == target)
    day = F.col("payment_date")
    in_cash = day.between(F.lit(q), q_end)
    in_acc = day.between(F.lit(acc.start), F.lit(acc.end))
    p = db.payroll.select("id", "employee_id", "amount", "payment_date").filter(in_cash | in_acc)
    per = distinct_payments(p).groupBy("employee_id").agg(
        F.count_if(in_cash).alias("_nc"),
        F.sum(F.when(in_cash, F.col("amount"))).alias("_tc"),
        F.count_if(in_acc).alias("_na"),
        F.sum(F.when(in_acc, F.col("amount"))).alias("_ta"),
    )
    depts = employee_departments(db.employees, db.positions, db.departments, how="inner")
    g = per.join(depts, "employee_id").groupBy("department_name").agg(
        F.sum("_nc").alias("_nc"), F.sum("_tc").alias("_tc"), F.sum("_na").alias("_na"), F.sum("_ta").alias("_ta")
    )
    cash = F.when(F.col("_nc") > 0, whole("_tc"))
    accrual = F.when(F.col("_na") > 0, whole("_ta"))
    return g.select(
        "department_name",
        cash.alias("cash_total"),
        accrual.alias("accrual_total"),
        (accrual - cash).alias("gap"),
    )


def payroll_growth_drivers(db: Db, periods: Sequence[Period] = ACCRUAL_2026) -> DataFrame:
    """What changed each department's accrual payroll between two periods.

    The difference is split into people paid only in the later period, people
    paid only in the earlier one, and salary and other changes of those paid in both.
    """
    day, amount = F.col("payment_date"), F.col("amount")
    first, second = (day.between(F.lit(p.start), F.lit(p.end)) for p in periods)
    salary = payment_kind("type") == "salary"
    p = db.payroll.select("id", "employee_id", "type", "amount", "payment_date").filter(first | second)

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0))

    per = distinct_payments(p).groupBy("employee_id").agg(
        F.count_if(first).alias("n1"), F.count_if(second).alias("n2"),
        total(first).alias("t1"), total(second).alias("t2"),
        total(first & salary).alias("s1"), total(second & salary).alias("s2"),
    )
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    parts = {
        "q1_total": F.col("t1"),
        "q2_total": F.col("t2"),
        "joined": F.when(F.col("n1") == 0, F.col("t2")),
        "departed": F.when(F.col("n2") == 0, -F.col("t1")),
        "salary_change": F.when(both, F.col("s2") - F.col("s1")),
        "other_change": F.when(both, F.col("t2") - F.col("s2") - F.col("t1") + F.col("s1")),
    }
    depts = employee_departments(db.employees, db.positions, db.departments, how="inner")
    return per.join(depts, "employee_id").groupBy("department_name").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(name) for name, c in parts.items()
    ])


# ------------------------------------------------------------------- churn


def department_churn(db: Db) -> DataFrame:
    """Lifetime churn by department of the current position: ever employed, dismissed, ratio."""
    e = with_department(db.employees.select("position_id", "dismiss_date"), db.positions, db.departments, how="inner")
    agg = e.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("total_ever"),
        F.count("dismiss_date").alias("total_dismissed"),
    )
    return agg.withColumn("churn_rate", ratio2("total_dismissed", "total_ever")).orderBy(
        F.desc("churn_rate"), F.asc("department_name")
    )


# ------------------------------------------------------------ employee pay


def employee_pay(
    db: Db,
    periods: Sequence[Period] = ACCRUAL_2026,
    target: str = TARGET_PERIOD,
    as_of: dt.date | str = AS_OF,
    baseline: str = "previous_row",
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Accrual-basis pay per employee in ``target``: total, growth, quartile, department share.

    Quartiles are company-wide over rows ordered by total descending, then
    employee id; they are numbered without a single-partition window (see
    ``staffbook.operators.ranking``). The department share divides by a
    per-department sum that is joined back, not by an unpartitioned window.
    """
    per = _employee_period_totals(db, period_label("payment_date", periods))
    w = Window.partitionBy("employee_id").orderBy(period_ordinal("period", periods))
    per = per.withColumn("_prev_period", F.lag("period").over(w)).withColumn("prev", F.lag("t").over(w))
    if baseline == "previous_period":
        per = per.withColumn("prev", F.when(F.col("_prev_period") == _accrual_previous(periods), F.col("prev")))
    per = per.filter(F.col("period") == target).withColumn("total", whole("t")).filter(F.col("total") > 0)
    per = per.withColumn("qoq_rate", growth2("t", "prev"))
    mart = employee_mart(db, as_of, with_manager=False).select(
        "employee_id", "full_name", "department_name", "position_name", "seniority_years"
    )
    rows = per.join(mart, "employee_id")
    tiled = with_tile(rows, [F.desc("total"), F.asc("employee_id")], len(segments), "_tile")
    label = F.when(F.col("_tile") == 1, F.lit(segments[0]))
    for i, name in enumerate(segments[1:], start=2):
        label = label.when(F.col("_tile") == i, F.lit(name))
    sums = tiled.groupBy("department_name").agg(F.sum("total").alias("_dept_sum"))
    sums = sums.withColumnRenamed("department_name", "_d")
    # One sum for each department name: they are as small as the table of departments.
    if estimated_bytes(db.departments) <= BROADCAST_MAX_BYTES:
        sums = F.broadcast(sums)
    joined = tiled.join(sums, tiled.department_name.eqNullSafe(F.col("_d")), "left")
    return joined.select(
        "employee_id",
        "full_name",
        "department_name",
        "position_name",
        "seniority_years",
        "total",
        "qoq_rate",
        label.alias("salary_segment"),
        ratio2("total", "_dept_sum").alias("dept_budget_share"),
    ).orderBy(F.asc_nulls_first("department_name"), F.desc("total"), F.asc("employee_id"))
