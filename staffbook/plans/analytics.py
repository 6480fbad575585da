"""Workforce and payroll analytics beyond the fixed reports.

Every aggregation over the ledger first collapses copies by payment id and
then sums per employee and month (or quarter) with a map-side partial
aggregate, so later joins see at most one row per employee and period.
Rank-like results (median, dense rank) are computed on the distinct salary
values of a group and numbered by one global sort, so a hot group is neither
sorted in one task nor held whole anywhere.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date, month_start, quarter_start, year_diff
from staffbook.functions.money import growth2, percent_of, ratio2
from staffbook.functions.text import payment_kind
from staffbook.operators.dedupe import distinct_payments, payments_by
from staffbook.operators.lookup import bounded_broadcast, broadcast_if_few, employee_departments, with_department
from staffbook.operators.ranking import global_rank, lower_median
from staffbook.plans.mart import AS_OF
from staffbook.sources.tables import Db


def _ledger(db: Db, *cols: str) -> DataFrame:
    return distinct_payments(db.payroll.select("id", *cols))


# ------------------------------------------------------------ payroll cost


def _employee_month_totals(db: Db) -> DataFrame:
    p = db.payroll.select("id", "employee_id", "amount", month_start("payment_date").alias("pay_month"))
    return payments_by(p, "employee_id", "pay_month").groupBy("employee_id", "pay_month").agg(
        F.sum("amount").alias("t")
    )


def payroll_monthly_by_department(db: Db) -> DataFrame:
    """Per department and month: distinct employees paid and the exact total."""
    per = _employee_month_totals(db)
    depts = employee_departments(db.employees, db.positions, db.departments, how="inner")
    out = per.join(depts, "employee_id").groupBy("department_name", "pay_month").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.sum("t").cast("decimal(38,2)").alias("total"),
    )
    return out


def paid_sketches(db: Db, lg_entries: int = 14) -> DataFrame:
    """A theta sketch of the employees paid per department and month.

    A sketch holds up to ``2 ** lg_entries`` employees one by one, so smaller counts
    are exact; above, the relative standard error is about 0.8 %. Copies of
    payments change nothing about who was paid and are not looked for.
    """
    paid = db.payroll.select("employee_id", month_start("payment_date").alias("pay_month")).distinct()
    depts = employee_departments(db.employees, db.positions, db.departments, how="inner")
    return paid.join(depts, "employee_id").groupBy("department_name", "pay_month").agg(
        F.theta_sketch_agg("employee_id", lg_entries).alias("sketch"))


def distinct_paid(sketches: DataFrame, *by: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct employees for each group of ``by``, merged from finer sketches."""
    merged = sketches.groupBy(*by).agg(F.theta_union_agg("sketch", lg_entries).alias("sketch"))
    return merged.select(*by, F.theta_sketch_estimate("sketch").cast("double").alias("employees_paid"))


def approx_distinct_paid_by_month(db: Db) -> DataFrame:
    """Estimated distinct employees paid per department and month."""
    return paid_sketches(db).select(
        "department_name", "pay_month", F.theta_sketch_estimate("sketch").cast("double").alias("employees_paid"))


def employee_monthly_pay(db: Db) -> DataFrame:
    """Monthly statement per employee: salary, bonus and total; other kinds count in the total only."""
    kind = payment_kind("type")
    p = payments_by(db.payroll.select(
        "id", "employee_id", month_start("payment_date").alias("pay_month"), F.coalesce("amount", F.lit(0)).alias("amount"),
        F.when(kind == "salary", 1).when(kind == "bonus", 2).otherwise(0).alias("kind")), "employee_id", "pay_month")
    amount = F.col("amount")
    return p.groupBy("employee_id", "pay_month").agg(
        F.sum(F.when(F.col("kind") == 1, amount).otherwise(F.lit(0))).cast("decimal(38,2)").alias("salary_amount"),
        F.sum(F.when(F.col("kind") == 2, amount).otherwise(F.lit(0))).cast("decimal(38,2)").alias("bonus_amount"),
        F.sum(amount).cast("decimal(38,2)").alias("total"),
    )


def pay_jump_audit(db: Db, threshold: str = "0.50") -> DataFrame:
    """Employee-months whose total pay moved by at least ``threshold`` (as a ratio) on the
    employee's previous month with payments.

    Built on the monthly statement (at most one row per employee and month), so
    the per-employee window holds one row per month however large the payee.
    """
    monthly = employee_monthly_pay(db).select("employee_id", "pay_month", "total")
    w = Window.partitionBy("employee_id").orderBy("pay_month")
    out = monthly.withColumn("previous_month", F.lag("pay_month").over(w)).withColumn(
        "previous_total", F.lag("total").over(w)
    )
    out = out.withColumn("change_rate", growth2("total", "previous_total"))
    limit = F.lit(Decimal(threshold))
    return out.filter(F.abs(F.col("change_rate")) >= limit).select(
        "employee_id", "pay_month", "total", "previous_month", "previous_total", "change_rate"
    )


def bonus_payout_by_type(db: Db) -> DataFrame:
    """Bonus payments per calendar quarter and bonus type name (NULL when missing or unknown)."""
    p = _ledger(db, "type", "amount", "payment_date", "bonus_type_id").filter(payment_kind("type") == "bonus")
    bt = db.bonus_types.select(F.col("id").alias("bonus_type_id"), F.col("name").alias("bonus_type"))
    p = p.join(bounded_broadcast(bt), "bonus_type_id", "left")
    return p.groupBy(quarter_start("payment_date").alias("quarter_start"), "bonus_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,2)").alias("total"),
    )


# ------------------------------------------------------------- headcount


MONTH_ENDS_FROM = dt.date(2025, 1, 31)
MONTH_ENDS_TO = dt.date(2026, 7, 31)


def _month_index(c, base: dt.date):
    return (F.year(c) - base.year) * 12 + F.month(c) - base.month


def headcount_by_month(db: Db, first: dt.date | str = MONTH_ENDS_FROM, last: dt.date | str = MONTH_ENDS_TO) -> DataFrame:
    """Month-end headcount per department (NULL department for unknown positions).

    Each employee adds +1 at the first month end on or after hiring and -1
    after the last month end before leaving; a running sum over each
    department's few months gives the headcount. Two rows per employee instead
    of one per employee and month.
    """
    first, last = as_date(first), as_date(last)
    n = _month_index(F.lit(last), first)
    e = with_department(
        db.employees.filter(F.col("hire_date").isNotNull()).select("position_id", "hire_date", "dismiss_date"),
        db.positions, db.departments)
    start = F.greatest(_month_index(F.col("hire_date"), first), F.lit(0))
    dismiss_idx = _month_index(F.col("dismiss_date"), first) - 1 + F.when(
        F.col("dismiss_date") == F.last_day("dismiss_date"), 1
    ).otherwise(0)
    end = F.least(F.coalesce(dismiss_idx, n), n)
    spans = e.select("department_name", start.alias("s"), end.alias("e")).filter(F.col("s") <= F.col("e"))
    events = spans.select("department_name", F.col("s").alias("k"), F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("e") < n).select("department_name", (F.col("e") + 1).alias("k"), F.lit(-1).alias("delta"))
    )
    deltas = events.groupBy("department_name", "k").agg(F.sum("delta").alias("delta"))
    grid = deltas.select("department_name").distinct().select(
        "department_name", F.explode(F.sequence(F.lit(0), n)).alias("k")
    )
    d = deltas.select(F.col("department_name").alias("_d"), F.col("k").alias("_k"), "delta")
    on = grid.department_name.eqNullSafe(d._d) & (grid.k == d._k)
    filled = grid.join(d, on, "left").drop("_d", "_k").fillna(0, ["delta"])
    w = Window.partitionBy("department_name").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counted = filled.withColumn("headcount", F.sum("delta").over(w))
    return counted.filter(F.col("headcount") > 0).select(
        F.last_day(F.add_months(F.lit(first), F.col("k").cast("int"))).alias("month_end"),
        "department_name",
        F.col("headcount").cast("bigint"),
    )


def tenure_distribution(db: Db, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Active headcount by department (NULL when unknown) and seniority in years."""
    active = db.employees.filter(F.col("dismiss_date").isNull()).select(
        "position_id", year_diff(F.lit(as_date(as_of)), "hire_date").alias("seniority_years")
    )
    return with_department(active, db.positions, db.departments).groupBy("department_name", "seniority_years").agg(
        F.count(F.lit(1)).alias("headcount")
    )


def manager_span(db: Db) -> DataFrame:
    """Direct reports per manager id (known employee or not), all and still active."""
    e = db.employees.filter(F.col("manager_id").isNotNull())
    return e.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_if(F.col("dismiss_date").isNull()).alias("active_reports"),
    )


# ------------------------------------------------------------ pay levels


def _active_paid(db: Db) -> DataFrame:
    return db.employees.filter(F.col("dismiss_date").isNull() & F.col("salary").isNotNull())


def _active_paid_by_department(db: Db) -> DataFrame:
    """Active employees with a salary and a known department."""
    e = _active_paid(db).select(F.col("id").alias("employee_id"), "position_id", "salary", "bonus_percent")
    return with_department(e, db.positions, db.departments, how="inner")


def dept_pay_rank(db: Db) -> DataFrame:
    """Dense rank of salary (highest first) among active employees of each department.

    Distinct (department, salary) levels are numbered by one global sort, which
    spreads a large department over many tasks; a level's dense rank is its
    number minus the number of its department's first level, plus one.
    """
    e = _active_paid_by_department(db)
    levels = e.select("department_name", "salary").distinct()
    numbered = global_rank(levels, [F.asc("department_name"), F.desc("salary")], "_n")
    first = broadcast_if_few(numbered.groupBy("department_name").agg(F.min("_n").alias("_first")))
    ranked = numbered.join(first, "department_name").select(
        "department_name", "salary", (F.col("_n") - F.col("_first") + 1).cast("int").alias("pay_rank")
    )
    return e.join(ranked, ["department_name", "salary"]).select("employee_id", "department_name", "salary", "pay_rank")


def salary_vs_position_median(db: Db) -> DataFrame:
    """Each active employee's salary against the median (the ceil(n/2)-th smallest) of the position."""
    e = _active_paid(db).filter(F.col("position_id").isNotNull()).select(
        F.col("id").alias("employee_id"), "position_id", "salary"
    )
    medians = lower_median(e, ["position_id"], "salary", "position_median")
    out = e.join(broadcast_if_few(medians), "position_id")
    return out.select(
        "employee_id",
        "position_id",
        "salary",
        "position_median",
        ratio2("salary", "position_median").alias("ratio"),
    )


def offer_salaries(plan: DataFrame, employees: DataFrame, year: int = AS_OF.year) -> DataFrame:
    """The salary a newcomer can expect in each planned position, beside the planned one.

    A least-squares fit of log salary on the years since hiring, with one slope
    for the whole company and a level of its own for every position. Each position
    needs only its means and its sums of squares around them, so staff are read
    and aggregated once, however many share a position. A position's level at
    zero years is the offer.
    """
    years = (F.lit(year) - F.year("hire_date")).cast("double")
    staff = employees.filter("dismiss_date is null and salary > 0 and position_id is not null").select(
        "position_id", years.alias("x"), F.log(F.col("salary").cast("double")).alias("y"))
    positions = broadcast_if_few(staff.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("staff"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.regr_sxx("y", "x").alias("xx"), F.regr_sxy("y", "x").alias("xy"), (F.min("x") < F.max("x")).alias("varied")))
    # Positions whose staff were all hired in one year say nothing about seniority.
    slope = positions.filter("varied").agg(F.sum("xy") / F.sum("xx")).first()[0] or 0.0
    level = positions.select("position_id", "staff", F.exp(F.col("y") - F.lit(slope) * F.col("x")).alias("offer"))
    return plan.filter("qty > 0").join(level, "position_id", "left").select(
        "plan_id", "position_id", F.coalesce("staff", F.lit(0)).alias("staff"), F.col("salary").alias("planned_salary"),
        "offer", (F.col("salary").cast("double") / F.col("offer")).alias("ratio"))


def approx_pay_percentiles(db: Db, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quartile boundaries of active employees per department.

    ``percentile_approx`` returns stored salaries whose rank is within
    ``n / accuracy`` of the exact rank; small departments come out exact.
    """
    e = _active_paid_by_department(db)
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    agg = e.groupBy("department_name").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"))
    return agg.select(
        "department_name",
        "employees",
        F.col("_q")[0].cast("decimal(18,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p75"),
    )


def department_monthly_budget(db: Db) -> DataFrame:
    """Monthly cost of the active staff at current rates, per department.

    Salary is the stored monthly salary; the bonus is salary x bonus percent /
    100 rounded to cents per employee, as the monthly bonus run pays it.
    Employees without a salary or a known department are left out.
    """
    e = _active_paid_by_department(db).withColumn(
        "bonus", percent_of("salary", F.coalesce(F.col("bonus_percent"), F.lit(0))))
    out = e.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("active_staff"),
        F.sum("salary").cast("decimal(38,2)").alias("salary_budget"),
        F.sum("bonus").cast("decimal(38,2)").alias("bonus_budget"),
    )
    return out.withColumn("total_budget", (F.col("salary_budget") + F.col("bonus_budget")).cast("decimal(38,2)"))


# ------------------------------------------------------------ dismissals


def effective_dismissals(db: Db) -> DataFrame:
    """Per logged, known employee the log entry with the highest id."""
    log = db.dismissals.join(db.employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi")
    best = log.groupBy("employee_id").agg(
        F.max_by(F.struct("dismiss_date", "reason_id", "id"), "id").alias("_e")
    )
    return best.select("employee_id", "_e.dismiss_date", "_e.reason_id", F.col("_e.id").alias("log_id"))


def dismissals_by_reason(db: Db) -> DataFrame:
    """Effective dismissals per department, reason and calendar quarter."""
    eff = effective_dismissals(db)
    reasons = db.dismissal_reasons.select(F.col("id").alias("reason_id"), F.col("name").alias("reason"))
    eff = eff.join(bounded_broadcast(reasons), "reason_id", "left")
    depts = employee_departments(db.employees, db.positions, db.departments, how="left")
    eff = eff.join(depts, "employee_id", "left")
    return eff.groupBy("department_name", "reason", quarter_start("dismiss_date").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("dismissed")
    )


def plan_fulfilment(db: Db) -> DataFrame:
    """Per planned position: planned seats (positive quantities), active holders, known position."""
    plan = db.hiring_plan.groupBy("position_id").agg(
        F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))).cast("bigint").alias("planned_seats")
    )
    holders = (
        db.employees.filter(F.col("dismiss_date").isNull() & F.col("position_id").isNotNull())
        .groupBy("position_id")
        .agg(F.count(F.lit(1)).alias("active_holders"))
    )
    known = db.positions.select(F.col("id").alias("position_id"), F.lit(True).alias("known_position")).distinct()
    out = plan.join(holders, "position_id", "left").join(bounded_broadcast(known), "position_id", "left")
    return out.select(
        "position_id",
        "planned_seats",
        F.coalesce("active_holders", F.lit(0)).cast("bigint").alias("active_holders"),
        F.coalesce("known_position", F.lit(False)).alias("known_position"),
    )
