"""Integrity checks of the source tables and payroll audits.

The checks restate the source's constraints (keys, uniqueness, references,
required columns, domains) as queries that return the violating rows. The
audits look for double payments, payments after dismissal, salary and bonus
payments that disagree with the salary history, managers who have left, and
employee fields that have drifted from the history and the dismissal log.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.functions.dates import as_date, parse_date
from staffbook.functions.money import percent_of
from staffbook.functions.text import payment_kind
from staffbook.operators.dedupe import distinct_changes, distinct_payments
from staffbook.operators.intervals import versions_at
from staffbook.operators.lookup import broadcast_if_few
from staffbook.operators.quality import (
    check_key,
    check_reference,
    check_required,
    check_rule,
    check_unique,
    max_length,
)
from staffbook.plans.history import history_as_of
from staffbook.plans.mart import AS_OF
from staffbook.sources.schemas import FOREIGN_KEYS, KEYED_TABLES, REQUIRED, TEXT_LIMITS
from staffbook.sources.tables import Db


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_keys(db: Db) -> DataFrame:
    """Per keyed table, id values that are NULL or repeated: ``table_name, key_value, row_count``."""
    return _union([
        check_key(db.table(t)).select(F.lit(t).alias("table_name"), "key_value", "row_count")
        for t in KEYED_TABLES
    ])


UNIQUE_RULES = (
    ("employees.email", "employees", lambda df: F.col("email")),
    (
        "salary_history.employee_date",
        "salary_history",
        lambda df: F.concat(F.col("employee_id").cast("string"), F.lit("|"), F.date_format("date_from", "yyyy-MM-dd")),
    ),
    ("dismissal_reasons.name", "dismissal_reasons", lambda df: F.col("name")),
)


def unique_values(db: Db) -> DataFrame:
    """Values held by more than one row: ``rule, repeated_value, row_count``."""
    parts = []
    for rule, table, value in UNIQUE_RULES:
        df = db.table(table)
        parts.append(check_unique(df, value(df)).select(F.lit(rule).alias("rule"), "repeated_value", "row_count"))
    return _union(parts)


def foreign_keys(db: Db) -> DataFrame:
    """Non-NULL references without a parent row: ``rule, child_id, missing_value``."""
    return _union([
        check_reference(db.table(child), column, db.table(parent)).select(F.lit(rule).alias("rule"), "child_id", "missing_value")
        for rule, child, column, parent in FOREIGN_KEYS
    ])


def required_columns(db: Db) -> DataFrame:
    """NULL cells in mandatory columns: ``table_name, column_name, row_id``."""
    return _union([
        check_required(db.table(t), c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "row_id")
        for t, cols in REQUIRED.items()
        for c in cols
    ])


def domains(db: Db) -> DataFrame:
    """Non-positive amounts and over-long texts: ``table_name, rule, row_id``."""
    parts = [
        check_rule(db.payroll, F.col("amount") > 0).select(
            F.lit("payroll").alias("table_name"), F.lit("amount_positive").alias("rule"), "row_id"
        )
    ]
    for table, column, limit in TEXT_LIMITS:
        parts.append(
            check_rule(db.table(table), max_length(column, limit)).select(
                F.lit(table).alias("table_name"), F.lit(f"{column}_length").alias("rule"), "row_id"
            )
        )
    return _union(parts)


# ------------------------------------------------------------------ audits


def duplicate_payments(db: Db) -> DataFrame:
    """Different payment ids for the same employee, day, kind and amount."""
    p = distinct_payments(db.payroll).filter(F.col("amount").isNotNull())
    p = p.withColumn("kind", payment_kind("type"))
    g = p.groupBy("employee_id", "payment_date", "kind", "amount").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return g.filter(F.col("payments") >= 2)


def payments_after_dismissal(db: Db) -> DataFrame:
    """Payments dated after the employee's dismissal date.

    The ledger is first reduced to each payee's latest payment date (a
    map-side aggregate), which picks the few dismissed employees paid after
    leaving; only their payments are then joined, so a large active payee's
    rows never meet a shuffle join.
    """
    gone = db.employees.filter(F.col("dismiss_date").isNotNull()).select(
        F.col("id").alias("employee_id"), "dismiss_date"
    )
    p = db.payroll.select("id", "employee_id", "payment_date", "amount")
    last_paid = p.groupBy("employee_id").agg(F.max("payment_date").alias("_last"))
    suspects = last_paid.join(gone, "employee_id").filter(F.col("dismiss_date") < F.col("_last")).drop("_last")
    out = distinct_payments(p.join(broadcast_if_few(suspects), "employee_id"))
    out = out.filter(F.col("dismiss_date") < F.col("payment_date"))
    return out.select("id", "employee_id", "payment_date", "amount", "dismiss_date")


def _reconcile(payments: DataFrame, history: DataFrame, day: F.Column, expected) -> DataFrame:
    pts = payments.withColumn("day", day)
    v = versions_at(history, pts, "day", ("salary", "bonus_percent", "date_from", "seq", "id"))
    v = v.select("employee_id", "day", expected(F.col("salary"), F.col("bonus_percent")).alias("expected"))
    out = pts.join(v, ["employee_id", "day"], "left")
    bad = F.col("amount").isNull() | F.col("expected").isNull() | (F.col("amount") != F.col("expected"))
    return out.filter(bad).select(
        "id",
        "employee_id",
        "payment_date",
        "amount",
        F.col("expected").cast("decimal(18,2)").alias("expected"),
        (F.col("amount") - F.col("expected")).cast("decimal(19,2)").alias("difference"),
    )


def payroll_reconciliation(db: Db) -> DataFrame:
    """Regular salary payments (on the 5th) that differ from the salary in force that day."""
    p = distinct_payments(db.payroll).filter(
        (payment_kind("type") == "salary") & (F.dayofmonth("payment_date") == 5)
    )
    return _reconcile(p, db.salary_history, F.col("payment_date"), lambda salary, pct: salary)


def bonus_reconciliation(db: Db, lag_days: int = 5) -> DataFrame:
    """Monthly bonuses that differ from salary x percent in force ``lag_days`` earlier."""
    p = distinct_payments(db.payroll).filter(
        (payment_kind("type") == "bonus") & (F.col("bonus_type_id") == 1)
    )
    return _reconcile(
        p, db.salary_history, F.date_sub("payment_date", lag_days), lambda salary, pct: percent_of(salary, pct)
    )


def manager_dismissed_check(db: Db, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Active employees whose manager is unknown or left on or before ``as_of``.

    The distinct manager ids are classified first (one row per manager), then
    joined back to the active employees.
    """
    as_of = as_date(as_of)
    active = db.employees.filter(
        F.col("dismiss_date").isNull()
        & F.col("manager_id").isNotNull()
        & (F.col("manager_id") != F.col("id"))
    ).select(F.col("id").alias("employee_id"), "manager_id")
    managers = active.select("manager_id").distinct()
    staff = db.employees.select(F.col("id").alias("manager_id"), F.col("dismiss_date").alias("_m_dismiss"), F.lit(True).alias("_known"))
    classified = managers.join(staff, "manager_id", "left").select(
        "manager_id",
        F.when(F.col("_known").isNull(), F.lit("manager_unknown"))
        .when(F.col("_m_dismiss") <= F.lit(as_of), F.lit("manager_dismissed"))
        .alias("issue"),
    ).filter(F.col("issue").isNotNull())
    return active.join(broadcast_if_few(classified), "manager_id").select("employee_id", "manager_id", "issue")


def late_salary_changes(db: Db, threshold_days: int = 30) -> DataFrame:
    """Changes recorded more than ``threshold_days`` after they took effect."""
    c = distinct_changes(db.salary_changes)
    delay = F.datediff(F.to_date("recorded_at"), F.col("effective_date"))
    return c.filter(delay > threshold_days).select(
        "seq", "employee_id", "effective_date", "recorded_at", delay.cast("int").alias("delay_days")
    )


def dated_runs(runs: DataFrame) -> DataFrame:
    """The payroll runs' log with ``day``: NULL unless the date is written ``yyyyMMdd`` or ``yyyy-MM-dd`` and exists."""
    written = F.col("payment_date").rlike(r"\A([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z")
    return runs.withColumn("day", F.when(written, parse_date("payment_date")))


def close_reconciliation(payroll: DataFrame, runs: DataFrame) -> DataFrame:
    """What the payroll runs reported against the ledger, per pay date and payment kind.

    ``runs`` carries ``day`` (see ``dated_runs``). The ledger is read only for dates
    that have runs, and summed per date and kind before it meets them.
    """
    reported = runs.filter("day is not null").groupBy("day", payment_kind("type").alias("kind")).agg(
        F.sum("payments").alias("run_payments"), F.sum("total").cast("decimal(38,2)").alias("run_total"))
    days = broadcast_if_few(reported.select(F.col("day").alias("payment_date")).distinct())
    posted = distinct_payments(
        payroll.select("id", "type", "amount", "payment_date").join(days, "payment_date", "left_semi")
    ).groupBy(F.col("payment_date").alias("day"), payment_kind("type").alias("kind")).agg(
        F.count(F.lit(1)).alias("ledger_payments"), F.sum("amount").cast("decimal(38,2)").alias("ledger_total"))
    both = reported.join(posted, ["day", "kind"], "left").fillna(0, ["ledger_payments"]).withColumn(
        "ledger_total", F.coalesce("ledger_total", F.lit(0).cast("decimal(38,2)")))
    agree = (F.col("run_payments") == F.col("ledger_payments")) & (F.col("run_total") == F.col("ledger_total"))
    return both.select(F.col("day").alias("payment_date"), "kind", "run_payments", "run_total",
                       "ledger_payments", "ledger_total", F.coalesce(agree, F.lit(False)).alias("reconciled"))


def snapshot_drift(employees: DataFrame, history: DataFrame, dismissals: DataFrame,
                   as_of: dt.date | str = AS_OF) -> DataFrame:
    """Employee fields that differ from the salary history and the dismissal log: one row per employee and field.

    The snapshot was taken as ``as_of`` began. Pay and position are compared with
    the version in force the day before, if there is one; the dismissal date with
    the last entry logged by then, none meaning that the employee is still there.
    """
    as_of = as_date(as_of)
    taken = F.lit(dt.datetime.combine(as_of, dt.time())).cast(T.TimestampNTZType())
    in_force = history_as_of(history, as_of - dt.timedelta(1)).withColumn("held", F.lit(True)).drop("date_from")
    logged = dismissals.filter(F.col("recorded_at") < taken).groupBy("employee_id").agg(
        F.max_by("dismiss_date", "id").alias("dismiss_date"))
    e, v, d = employees.alias("e"), in_force.alias("v"), logged.alias("d")
    both = e.join(v, F.col("e.id") == F.col("v.employee_id"), "left").join(
        d, F.col("e.id") == F.col("d.employee_id"), "left")

    def compared(field: str, source: str, written_as: str) -> Column:
        ours, theirs = (F.col(f"{side}.{field}").cast(written_as) for side in ("e", source))
        known = F.lit(True) if source == "d" else F.col("v.held").isNotNull()
        return F.struct(F.lit(field).alias("field"), ours.cast("string").alias("snapshot_value"),
                        theirs.cast("string").alias("logged_value"), (known & ~ours.eqNullSafe(theirs)).alias("differs"))

    fields = F.array(compared("salary", "v", "decimal(18,2)"), compared("bonus_percent", "v", "decimal(18,2)"),
                     compared("position_id", "v", "bigint"), compared("dismiss_date", "d", "date"))
    return both.select(F.col("e.id").alias("employee_id"), F.inline(fields)).filter("differs").drop("differs")
