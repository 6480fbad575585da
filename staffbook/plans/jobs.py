"""Jobs bound to a data-set folder: each takes ``(spark, root)``, reads the tables
under ``root`` with their declared schemas, runs one plan and writes its table
under the job workspace (``staffbook.sources.workspace``). The returned
DataFrame reads the written table, so callers see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staffbook.operators.ranking import assign_keys

from staffbook.plans import (
    analytics,
    attrition,
    build,
    checks,
    history,
    hr,
    ingest,
    mart,
    movement,
    org,
    payroll,
    reports,
    roll_forward,
)
from staffbook.sources.ledger import Ledger
from staffbook.sources.schemas import (
    CHANGE_COLUMNS,
    DISMISSAL_COLUMNS,
    EMPLOYEE_COLUMNS,
    PAYROLL_COLUMNS,
    SCHEMAS,
)
from staffbook.sources.sinks import append_batch, read_batches, replace, reserve_ids
from staffbook.sources.tables import Db
from staffbook.sources.workspace import job_dir
from staffbook.streaming import maintain


def write_result(spark: SparkSession, root: str, job: str, df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write a job's table (replacing an earlier run) and return it as stored."""
    return replace(df, job_dir(spark, root, job, out_dir))


# ---------------------------------------------------------------- reports


def report_overview(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-row overview: headcount, number of payments, first and last payment date."""
    return write_result(spark, root, "report_overview", reports.overview(Db(spark, root)), out_dir)


def report_latest_payments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The five most recent payments."""
    out = write_result(spark, root, "report_latest_payments", reports.latest_payments(Db(spark, root)), out_dir)
    return out.orderBy(F.desc("payment_date"), F.desc("id"))


def report_latest_dismissals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The five most recent dismissal-log entries."""
    out = write_result(spark, root, "report_latest_dismissals", reports.latest_dismissals(Db(spark, root)), out_dir)
    return out.orderBy(F.desc("dismiss_date"), F.desc("id"))


def mart_employee(spark: SparkSession, root: str) -> DataFrame:
    """The employee mart, registered as the ``employee_mart`` view."""
    return mart.run_employee_mart(spark, root)


def report_mart_preview(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The first five mart rows by employee id."""
    out = write_result(spark, root, "report_mart_preview", mart.mart_preview(Db(spark, root)), out_dir)
    return out.orderBy("employee_id")


def report_dept_cash(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cash-basis payroll by department for 2026-Q2."""
    out = write_result(spark, root, "report_dept_cash", reports.department_cash(Db(spark, root)), out_dir)
    return out.orderBy(F.desc("total"), "department_name")


def report_dept_accrual(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accrual-basis payroll by department for period Q2 2026."""
    out = write_result(spark, root, "report_dept_accrual", reports.department_accrual(Db(spark, root)), out_dir)
    return out.orderBy(F.desc("total"), "department_name")


def report_dept_churn(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime churn by department."""
    out = write_result(spark, root, "report_dept_churn", reports.department_churn(Db(spark, root)), out_dir)
    return out.orderBy(F.desc("churn_rate"), "department_name")


def report_employee_pay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accrual-basis pay per employee for Q2 2026 with quartile segments."""
    out = write_result(spark, root, "report_employee_pay", reports.employee_pay(Db(spark, root)), out_dir)
    return out.orderBy(F.asc_nulls_first("department_name"), F.desc("total"), "employee_id")


def dept_quarterly_series(spark: SparkSession, root: str) -> DataFrame:
    """The cash report for every department and quarter."""
    return reports.department_quarterly_series(Db(spark, root))


def accrual_vs_cash_gap(spark: SparkSession, root: str) -> DataFrame:
    """Accrual minus cash total per department for Q2 2026."""
    return reports.accrual_vs_cash_gap(Db(spark, root))


# -------------------------------------------------------------- analytics


def payroll_monthly_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payroll cost per department."""
    return analytics.payroll_monthly_by_department(Db(spark, root))


def approx_distinct_paid_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct employees paid per department and month."""
    return analytics.approx_distinct_paid_by_month(Db(spark, root))


def approx_pay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate salary quartile boundaries per department."""
    return analytics.approx_pay_percentiles(Db(spark, root))


def employee_monthly_pay(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pay statement per employee."""
    return analytics.employee_monthly_pay(Db(spark, root))


def bonus_payout_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Bonus payouts per quarter and bonus type."""
    return analytics.bonus_payout_by_type(Db(spark, root))


def headcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-end headcount per department."""
    return analytics.headcount_by_month(Db(spark, root))


def tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount by department and seniority."""
    return analytics.tenure_distribution(Db(spark, root))


def manager_span(spark: SparkSession, root: str) -> DataFrame:
    """Direct reports per manager."""
    return analytics.manager_span(Db(spark, root))


def dept_pay_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense pay rank within department."""
    return analytics.dept_pay_rank(Db(spark, root))


def salary_vs_position_median(spark: SparkSession, root: str) -> DataFrame:
    """Salary against the position median."""
    return analytics.salary_vs_position_median(Db(spark, root))


def dismissals_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Effective dismissals per department, reason and quarter."""
    return analytics.dismissals_by_reason(Db(spark, root))


def plan_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Hiring plan against current staffing."""
    return analytics.plan_fulfilment(Db(spark, root))


# ------------------------------------------------------- checks and audits


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys that are NULL or repeated, per source table."""
    return checks.primary_keys(Db(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values under the unique rules."""
    return checks.unique_values(Db(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys without a parent row."""
    return checks.foreign_keys(Db(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL cells in mandatory columns."""
    return checks.required_columns(Db(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Non-positive amounts and over-long texts."""
    return checks.domains(Db(spark, root))


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Possible double payments."""
    return checks.duplicate_payments(Db(spark, root))


def payments_after_dismissal(spark: SparkSession, root: str) -> DataFrame:
    """Payments dated after dismissal."""
    return checks.payments_after_dismissal(Db(spark, root))


def payroll_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Salary payments that disagree with the salary history."""
    return checks.payroll_reconciliation(Db(spark, root))


def bonus_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bonuses that disagree with the salary history."""
    return checks.bonus_reconciliation(Db(spark, root))


def manager_dismissed_check(spark: SparkSession, root: str) -> DataFrame:
    """Active employees whose manager has left or is unknown."""
    return checks.manager_dismissed_check(Db(spark, root))


def late_salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Salary changes recorded long after they took effect."""
    return checks.late_salary_changes(Db(spark, root))


# ---------------------------------------------------------------- history


def write_if_clean(spark: SparkSession, root: str, table: str, df: DataFrame, problems: DataFrame,
                   out_dir: str | None = None) -> bool:
    """Write ``df`` as ``table`` only when ``problems`` is empty; otherwise store the problems instead.

    Returns whether the table was written. The problems go to ``<table>_rejected``.
    """
    if problems.limit(1).count() > 0:
        replace(problems, job_dir(spark, root, f"tables/{table}_rejected", out_dir))
        return False
    replace(df, job_dir(spark, root, f"tables/{table}", out_dir))
    return True


def history_init(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Start salary history from the employees; written only without NULL salaries."""
    versions = history.init_history(Db(spark, root).employees)
    write_if_clean(spark, root, "salary_history", versions, history.null_salary_versions(versions), out_dir)
    return versions


def history_rebuild(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Discard salary history and reload it from current employees, keys from 1."""
    versions = history.rebuild_history(Db(spark, root).employees)
    write_if_clean(spark, root, "salary_history", versions, history.null_salary_versions(versions), out_dir)
    return versions


def history_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill every version's position from the employee's current position and replace the history."""
    db = Db(spark, root)
    filled = history.backfill_position(db.salary_history, db.employees)
    return replace(filled, job_dir(spark, root, "tables/salary_history", out_dir))


def history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Salary, bonus percent and position in force on 2026-03-31."""
    return history.history_as_of(Db(spark, root).salary_history)


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Broken salary histories."""
    db = Db(spark, root)
    return history.integrity_issues(db.salary_history, db.employees)


def raise_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Salary versions, raises and growth per employee."""
    return history.raise_summary(Db(spark, root).salary_history)


def history_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Salary history after applying the whole change feed."""
    db = Db(spark, root)
    changes = history.applicable_changes(db.salary_changes, db.employees)
    return history.apply_changes(db.salary_history, changes)


def employees_apply_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Employee snapshot in line with the history after the change feed, as of 2026-08-01."""
    db = Db(spark, root)
    changes = history.applicable_changes(db.salary_changes, db.employees)
    new_history = history.apply_changes(db.salary_history, changes)
    snapshot = replace(history.employees_in_line(db.employees, new_history), job_dir(spark, root, "tables/employees", out_dir))
    return snapshot.select("id", "salary", "bonus_percent", "position_id")


# ------------------------------------------------------ workforce changes

# Parameters of the standard workforce runs: the dismissal cohort, the manager
# rules (first match by position), the hire-date rules (first match wins), the
# promotion, and the personal indexation overrides (employee id, new salary).
COHORT = dict(position_id=202, hired_from="2024-06-01", hired_to="2025-01-01", dismiss_date="2026-09-15",
              reason_id=3, recorded_at=dt.datetime(2026, 8, 1))
MANAGER_RULES = (
    hr.ManagerRule(801, person=42),
    hr.ManagerRule(802, holder_of=899),
    hr.ManagerRule(101, person=None),
    hr.ManagerRule(102, person=None),
)
HIRE_DATE_RULES = (
    hr.HireDateRule(101, "2012-03-12"),
    hr.HireDateRule(102, "2012-03-01", first_name="Lidia"),
    hr.HireDateRule(102, "2013-01-15"),
)
PROMOTION = dict(from_position=1402, to_position=1403, salary="6000.00", min_years=3)
INDEX_OVERRIDES = ((2, "12000.00"), (3, "12000.00"), (42, "600.00"))


def batched_table(spark: SparkSession, root: str, table: str, exclude: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """A source table plus every batch the jobs appended to it (optionally leaving one out).

    Batches in one ``out_dir`` continue each other's keys.
    """
    base = Db(spark, root).table(table)
    extra = read_batches(spark, job_dir(spark, root, f"tables/{table}", out_dir), SCHEMAS[table], exclude)
    return base if extra is None else base.unionByName(extra.select(*base.columns))


def append_to(spark: SparkSession, root: str, table: str, rows: DataFrame, batch: str,
              out_dir: str | None = None) -> DataFrame:
    """Append ``rows`` to a table as the named batch; a rerun replaces the batch.

    ``rows`` are numbered after the ids that were there when they were made. If
    another batch has taken these ids since, they move on as a block; the batch
    keeps its ids when it is written again.
    """
    folder = job_dir(spark, root, f"tables/{table}", out_dir)
    first, last = rows.agg(F.min("id"), F.max("id")).first()
    if first is not None:
        start = reserve_ids(spark, folder, batch, first - 1, last - first + 1)
        rows = rows.withColumn("id", F.col("id") + F.lit(start - first))
    return append_batch(rows, folder, batch)


def hr_expand_plan(spark: SparkSession, root: str) -> DataFrame:
    """One placeholder employee row per planned seat."""
    return hr.expand_plan(Db(spark, root).hiring_plan)


def hr_hire(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hire the planned seats: new employees after the current maximum id; writes the snapshot."""
    db = Db(spark, root)
    seats = hr.expand_plan(db.hiring_plan)
    new = hr.hire(db.employees, seats)
    written = replace(db.employees.unionByName(new), job_dir(spark, root, "tables/employees_hired", out_dir))
    max_id = db.employees.agg(F.max("id")).first()[0] or 0
    return written.filter(F.col("id") > max_id)


def hr_assign_managers_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Managers set by position rules; an ambiguous holder fails the job with no rows."""
    db = Db(spark, root)
    try:
        return hr.assign_managers_by_position(db.employees, MANAGER_RULES)
    except hr.AmbiguousHolder:
        return spark.createDataFrame([], "id bigint, manager_id bigint")


def hr_correct_hire_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hire dates overridden by the ordered rule list."""
    return hr.correct_hire_dates(Db(spark, root).employees, HIRE_DATE_RULES)


def hr_dismiss_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Log the dismissal of a hiring cohort and append it to the dismissal log (restart-safe)."""
    db = Db(spark, root)
    batch = f"cohort-{COHORT['position_id']}-{COHORT['dismiss_date']}"
    out_dir = out_dir or job_dir(spark, root, "hr_dismiss_cohort")
    rows = hr.dismiss_cohort(db.employees, batched_table(spark, root, "dismissals", batch, out_dir), **COHORT)
    return append_to(spark, root, "dismissals", rows, batch, out_dir)


def hr_apply_dismissals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dismissal dates copied from the log onto employees; writes the snapshot."""
    db = Db(spark, root)
    snap = replace(hr.apply_dismissals(db.employees, db.dismissals), job_dir(spark, root, "tables/employees_dismissed", out_dir))
    return snap.select("id", "dismiss_date")


def hr_promote(spark: SparkSession, root: str) -> DataFrame:
    """Promotion changes for senior holders of one position."""
    return hr.promote(Db(spark, root).employees, as_of=hr.AS_OF, **PROMOTION)


def hr_index_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Yearly indexation changes for every active employee."""
    overrides = spark.createDataFrame(
        [(e, Decimal(s)) for e, s in INDEX_OVERRIDES], "employee_id bigint, salary decimal(18,2)"
    )
    return hr.index_salaries(Db(spark, root).employees, overrides, hr.AS_OF)


# ---------------------------------------------------------------- payroll


def payroll_salary_run(spark: SparkSession, root: str) -> DataFrame:
    """Salary run over the pay calendar; a failed run returns no rows."""
    db = Db(spark, root)
    try:
        return payroll.salary_run(db.employees, db.pay_calendar)
    except payroll.RejectedRun:
        return payroll.empty_run(spark)


def payroll_bonus_run(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bonus run over the pay calendar; a failed run returns no rows."""
    db = Db(spark, root)
    try:
        return payroll.bonus_run(db.employees, db.pay_calendar)
    except payroll.RejectedRun:
        return payroll.empty_run(spark)


def post_batch(spark: SparkSession, root: str, batch: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Validate an ad hoc payment batch, key it after the ledger maximum and append it.

    A rejected batch returns no rows and writes nothing; rerunning the same
    named batch replaces it, so nothing is appended twice. Keys follow the
    ledger at ``root`` and the other batches in ``out_dir``.
    """
    db = Db(spark, root)
    try:
        rows = payroll.post_payments(batched_table(spark, root, "payroll", name, out_dir), batch, db.employees, db.bonus_types)
    except payroll.RejectedRun:
        return payroll.empty_run(spark, with_id=True)
    return append_to(spark, root, "payroll", rows, name, out_dir)


def monthly_payroll_close(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Salary and bonus runs for the whole calendar, keyed and appended to the ledger (restart-safe)."""
    db = Db(spark, root)
    dates = payroll.pay_dates(db.pay_calendar)
    name = "close-" + "-".join(d.isoformat() for d in dates)
    out_dir = out_dir or job_dir(spark, root, "monthly_payroll_close")
    try:
        rows = payroll.monthly_close(db.employees, db.pay_calendar, batched_table(spark, root, "payroll", name, out_dir))
    except payroll.RejectedRun:
        return payroll.empty_run(spark, with_id=True)
    return append_to(spark, root, "payroll", rows, name, out_dir)


# The months whose pay is worked out again after late salary changes, and the day on which the rest is paid.
BACK_PAY = dict(first=dt.date(2025, 1, 5), last=dt.date(2026, 7, 5), pay_on=dt.date(2026, 10, 5))


def owed_back_pay(db: Db) -> DataFrame:
    """Payments, still without ids, that the accepted salary changes owe for past months."""
    changes = ingest.validate_changes(db.salary_changes, db.employees, db.positions).filter("accepted")
    return payroll.back_pay(db.payroll, db.employees, db.salary_history, changes, **BACK_PAY)


def back_pay_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pay what back-dated salary changes still owe, appended to the ledger (restart-safe)."""
    name = f"back-pay-{BACK_PAY['pay_on'].isoformat()}"
    out_dir = out_dir or job_dir(spark, root, "back_pay_run")
    last = batched_table(spark, root, "payroll", name, out_dir).agg(F.max("id")).first()[0] or 0
    rows = assign_keys(owed_back_pay(Db(spark, root)), [F.asc("employee_id"), F.asc("type")], last)
    return append_to(spark, root, "payroll", rows.select(*PAYROLL_COLUMNS), name, out_dir)


def post_at_once(spark: SparkSession, root: str, batches: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Post several payment batches to one ledger at the same time, each by a writer of its own.

    Every writer validates, numbers and appends its batch without waiting for the
    others. A batch that is refused posts nothing and holds back no other. Returns
    the payments as the ledger has them, with the ``batch`` they came in.
    """
    with ThreadPoolExecutor(max(1, len(batches))) as offices:
        posted = offices.map(lambda item: post_batch(spark, root, item[1], item[0], out_dir), batches.items())
        parts = [rows.select(F.lit(name).alias("batch"), *PAYROLL_COLUMNS) for name, rows in zip(batches, posted)]
    return reduce(DataFrame.unionByName, parts)


def payroll_month_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ledger stored by month, and the totals per employee and month that are kept with it."""
    ledger = Ledger(spark, job_dir(spark, root, "payroll_month_totals", out_dir))
    ledger.append(Db(spark, root).payroll, "extract")
    return ledger.monthly_pay()


LEDGER_WITH_POSITION = StructType([*SCHEMAS["payroll"], StructField("position_id", LongType())])


def payroll_add_position(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ledger with the position held on each payment's date as a new column.

    It is written as the first batch of a ledger with the wider schema. Batches
    that are appended without the column need no rewriting: they are read with
    null in it.
    """
    db = Db(spark, root)
    folder = job_dir(spark, root, "payroll_add_position", out_dir)
    append_batch(payroll.with_position(db.payroll, db.salary_history, db.employees), folder, "ledger")
    return read_batches(spark, folder, LEDGER_WITH_POSITION)


# -------------------------------------------------------------- ingestion


def write_split(spark: SparkSession, root: str, job: str, validated: DataFrame, columns: list[str],
                out_dir: str | None = None) -> DataFrame:
    """Write an ingestion job's rows once, partitioned by ``accepted``; return the clean rows.

    The quarantine is the ``accepted=false`` part, with the names of the broken
    rules. The table is a whole snapshot at a fixed path, so a restarted job
    rewrites it instead of adding rows twice.
    """
    path = job_dir(spark, root, job, out_dir)
    stored = replace(validated, path, ["accepted"])
    return stored.filter(F.col("accepted")).select(*columns)


def payroll_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean payment ledger: copies collapsed, type normalised, bad rows quarantined."""
    db = Db(spark, root)
    rows = ingest.validate_payroll(db.payroll, db.employees, db.bonus_types)
    return write_split(spark, root, "payroll_ingest", rows, PAYROLL_COLUMNS, out_dir)


def employees_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted employee snapshot; rows breaking column, uniqueness or reference rules quarantined."""
    db = Db(spark, root)
    rows = ingest.validate_employees(db.employees, db.positions)
    return write_split(spark, root, "employees_ingest", rows, EMPLOYEE_COLUMNS, out_dir)


def salary_changes_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean salary change feed: replays collapsed, inapplicable changes quarantined."""
    db = Db(spark, root)
    rows = ingest.validate_changes(db.salary_changes, db.employees, db.positions)
    return write_split(spark, root, "salary_changes_ingest", rows, CHANGE_COLUMNS, out_dir)


def dismissals_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean dismissal log: entries with unknown employees or reasons quarantined."""
    db = Db(spark, root)
    rows = ingest.validate_dismissals(db.dismissals, db.employees, db.dismissal_reasons)
    return write_split(spark, root, "dismissals_ingest", rows, DISMISSAL_COLUMNS, out_dir)


def salary_change_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the change feed, then write the new history and employee snapshot from the same changes.

    The new history is checked for several open versions and overlaps before
    anything is written. Replaying the batch on its own output changes nothing.
    """
    db = Db(spark, root)
    accepted = salary_changes_ingest(spark, root, out_dir)
    new_history = history.apply_changes(db.salary_history, accepted)
    new_history = new_history.checkpoint(eager=True)
    problems = history.open_version_problems(new_history)
    if problems.limit(1).count() > 0:
        replace(problems, job_dir(spark, root, "salary_change_batch/problems", out_dir))
        raise RuntimeError("the new salary history has overlapping or several open versions")
    written = replace(new_history, job_dir(spark, root, "salary_change_batch/salary_history", out_dir))
    replace(history.employees_in_line(db.employees, written), job_dir(spark, root, "salary_change_batch/employees", out_dir))
    return written


# ---------------------------------------------------------------- streams


def feed_path(root: str, table: str) -> str:
    """A pattern that a file stream resolves to the table's file, or to the part files of its folder."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Salary history kept current from the change feed read as a stream."""
    return maintain.maintain_history(spark, root, feed_path(root, "salary_changes"), job_dir(spark, root, "stream_history", out_dir))


def stream_dismissals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Employees' dismissal dates kept current from the dismissal log read as a stream."""
    return maintain.maintain_dismissals(spark, root, feed_path(root, "dismissals"), job_dir(spark, root, "stream_dismissals", out_dir))


def stream_payroll_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ledger ingested as a stream: validated, quarantined, appended exactly once."""
    return maintain.ingest_ledger(spark, root, feed_path(root, "payroll"), job_dir(spark, root, "stream_payroll_ingest", out_dir))


def stream_payroll_monthly_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running monthly payroll totals from the ledger read as a stream."""
    return maintain.monthly_totals(spark, feed_path(root, "payroll"), job_dir(spark, root, "stream_payroll_monthly_totals", out_dir))


def org_hierarchy_levels(spark: SparkSession, root: str) -> DataFrame:
    """Depth and top manager of every employee, cycles flagged."""
    return org.hierarchy_levels(Db(spark, root).employees)


# ------------------------------------------------------------- whole runs


def attrition_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Dismissal risk learned from past dismissals, scored for every active employee."""
    return attrition.score(Db(spark, root))


def analysis_report_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every report written as a table; returns the index of what was written."""
    return build.analysis_bundle(Db(spark, root), job_dir(spark, root, "analysis_report_bundle", out_dir))


def workforce_db_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end build of the HR and payroll database; returns the tables written per stage."""
    overrides = spark.createDataFrame(
        [(e, Decimal(s)) for e, s in INDEX_OVERRIDES], "employee_id bigint, salary decimal(18,2)"
    )
    return build.build_database(
        Db(spark, root), job_dir(spark, root, "workforce_db_build", out_dir),
        MANAGER_RULES, HIRE_DATE_RULES, COHORT, PROMOTION, overrides,
    )


def department_monthly_budget(spark: SparkSession, root: str) -> DataFrame:
    """Monthly salary and bonus cost of the active staff per department."""
    return analytics.department_monthly_budget(Db(spark, root))


def pay_jump_audit(spark: SparkSession, root: str) -> DataFrame:
    """Employee-months whose pay moved by half or more on the previous paid month."""
    return analytics.pay_jump_audit(Db(spark, root))


# ------------------------------------------- movement, forecasts and audits

# The raise that the pay runs of a half-year stand around, and the bonus paid before it.
RAISE_DATE = dt.date(2026, 10, 1)
ONE_OFF_BONUS = (3, "Bonus", Decimal("3000.00"), dt.date(2026, 9, 16), 3)


def staff_movement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Opening headcount, joiners, leavers, transfers and closing headcount per month and department."""
    return movement.staff_movement(Db(spark, root))


def retention_by_hire_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each hire year's employees still there after one, two, three and more years."""
    return movement.retention_by_hire_year(Db(spark, root))


def payroll_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Accrual payroll growth per department, split into joiners, leavers, salary and other changes."""
    return reports.payroll_growth_drivers(Db(spark, root))


def org_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and salary cost of everyone under each manager."""
    return org.cost_rollup(Db(spark, root).employees)


def payroll_period_close_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reported payroll runs against the ledger; runs with an unreadable date are set aside."""
    db = Db(spark, root)
    runs = checks.dated_runs(db.payroll_runs)
    unreadable = runs.filter("day is null").drop("day").withColumn("reason", F.lit("payment_date_unreadable"))
    replace(unreadable, job_dir(spark, root, "payroll_period_close_reconciliation/rejected_runs", out_dir))
    return checks.close_reconciliation(db.payroll, runs)


def history_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Applied salary changes with the versions they opened and closed and their approval."""
    db = Db(spark, root)
    merged = db.salary_history.select("employee_id").unionByName(db.salary_changes.select("employee_id"))
    return history.change_audit(history_apply_changes(spark, root), db.salary_changes, db.change_approvals, merged)


def workforce_roll_forward(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hires, dismissals and salary changes applied one after another; returns every employee afterwards."""
    staff, _ = roll_forward.roll_forward(Db(spark, root), job_dir(spark, root, "workforce_roll_forward", out_dir))
    return staff.select("id", "position_id", "hire_date", "salary", "bonus_percent", "dismiss_date")


def payroll_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Payroll cost per coming pay date and department, from the staff tables rolled forward."""
    db = Db(spark, root)
    staff, versions = roll_forward.roll_forward(db, job_dir(spark, root, "payroll_forecast", out_dir))
    return roll_forward.forecast(db, staff, versions)


def payroll_around_indexation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pay before and after a raise in one ledger batch; a refused step returns no rows and writes nothing.

    The payments are one named batch and the other tables whole snapshots, so a
    restart replaces what an interrupted run wrote.
    """
    db = Db(spark, root)
    out_dir = out_dir or job_dir(spark, root, "payroll_around_indexation")
    name = f"around-{RAISE_DATE.isoformat()}"
    columns = "employee_id bigint, type string, amount decimal(18,2), payment_date date, bonus_type_id bigint"
    one_off = spark.createDataFrame([ONE_OFF_BONUS], columns)
    overrides = spark.createDataFrame(
        [(e, Decimal(s)) for e, s in INDEX_OVERRIDES], "employee_id bigint, salary decimal(18,2)")
    ledger = batched_table(spark, root, "payroll", name, out_dir)
    try:
        payments, staff, versions = roll_forward.around_indexation(db, ledger, one_off, overrides, RAISE_DATE)
    except payroll.RejectedRun:
        return payroll.empty_run(spark, with_id=True)
    replace(staff, job_dir(spark, root, "tables/employees", out_dir))
    replace(versions, job_dir(spark, root, "tables/salary_history", out_dir))
    return append_to(spark, root, "payroll", payments, name, out_dir)


def manager_handover(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Everyone's manager once the staff of managers who have left are handed over; writes the snapshot."""
    staff = org.hand_over(Db(spark, root).employees)
    replace(staff.drop("changed"), job_dir(spark, root, "manager_handover", out_dir))
    return staff.select("id", "manager_id", "changed")


def hiring_offer_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Starting salaries that current pay suggests for the planned hires, against the planned ones."""
    db = Db(spark, root)
    return analytics.offer_salaries(db.hiring_plan, db.employees)


def staff_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Employee fields that have drifted from the salary history or the dismissal log."""
    db = Db(spark, root)
    return checks.snapshot_drift(db.employees, db.salary_history, db.dismissals)


def career_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves between positions with the usual time before them and the usual raise."""
    return movement.career_moves(Db(spark, root).salary_history)
