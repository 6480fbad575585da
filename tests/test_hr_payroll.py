"""Workforce changes and payroll runs against reference SQL, plus failure and restart rules."""

import datetime as dt
from decimal import Decimal

import pytest

from oracle import assert_matches
from staffbook.plans import jobs
from staffbook.sources.schemas import SCHEMAS

CASES = [
    "hr_expand_plan",
    "hr_hire",
    "hr_assign_managers_by_position",
    "hr_correct_hire_dates",
    "hr_dismiss_cohort",
    "hr_apply_dismissals",
    "hr_promote",
    "hr_index_salaries",
    "payroll_salary_run",
    "payroll_bonus_run",
    "monthly_payroll_close",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, name, out_dir):
    root = request.getfixturevalue(which)
    job = getattr(jobs, name)
    df = job(spark, root, out_dir) if "out_dir" in job.__code__.co_varnames else job(spark, root)
    assert_matches(df, name, root)


def _employees(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["employees"])


def test_rerun_of_a_close_appends_nothing_twice(spark, small_dir, out_dir):
    first = jobs.monthly_payroll_close(spark, small_dir, out_dir).count()
    jobs.monthly_payroll_close(spark, small_dir, out_dir)
    ledger = jobs.batched_table(spark, small_dir, "payroll", out_dir=out_dir)
    base = spark.read.parquet(f"{small_dir}/payroll.parquet").count()
    assert ledger.count() == base + first


def test_batches_in_one_ledger_continue_each_others_ids(spark, small_dir, out_dir):
    # Invented batch: one bonus for an employee of the data set.
    batch = spark.createDataFrame(
        [(42, "Bonus", Decimal("10.00"), dt.date(2026, 8, 14), 3)],
        "employee_id bigint, type string, amount decimal(18,2), payment_date date, bonus_type_id bigint",
    )

    def ids():
        jobs.monthly_payroll_close(spark, small_dir, out_dir)
        first = [r.id for r in jobs.post_batch(spark, small_dir, batch, "one", out_dir).collect()]
        second = [r.id for r in jobs.post_batch(spark, small_dir, batch, "two", out_dir).collect()]
        return first + second, jobs.batched_table(spark, small_dir, "payroll", out_dir=out_dir)

    first, ledger = ids()
    count, distinct = ledger.count(), ledger.select("id").distinct().count()
    base = spark.read.parquet(f"{small_dir}/payroll.parquet")
    assert distinct - base.select("id").distinct().count() == count - base.count() > 2
    again, ledger = ids()
    assert again == first and ledger.count() == count


def test_restarted_hire_and_cohort_add_nothing_twice(spark, small_dir, out_dir):
    new1 = jobs.hr_hire(spark, small_dir, out_dir).count()
    jobs.hr_hire(spark, small_dir, out_dir)
    snap = spark.read.parquet(f"{out_dir}/tables/employees_hired")
    base = spark.read.parquet(f"{small_dir}/employees.parquet").count()
    assert snap.count() == base + new1 == snap.select("id").distinct().count()
    first = jobs.hr_dismiss_cohort(spark, small_dir, out_dir).count()
    jobs.hr_dismiss_cohort(spark, small_dir, out_dir)
    log = jobs.batched_table(spark, small_dir, "dismissals", out_dir=out_dir)
    assert log.count() == spark.read.parquet(f"{small_dir}/dismissals.parquet").count() + first


def test_batch_with_unknown_employee_is_rejected_whole(spark, small_dir, out_dir):
    # Invented batch: one valid payment and one for an employee that does not exist.
    batch = spark.createDataFrame(
        [(1, "Bonus", Decimal("10.00"), dt.date(2026, 8, 14), 3), (10**12, "Bonus", Decimal("10.00"), dt.date(2026, 8, 14), 3)],
        "employee_id bigint, type string, amount decimal(18,2), payment_date date, bonus_type_id bigint",
    )
    assert jobs.post_batch(spark, small_dir, batch, "invented", out_dir).count() == 0
    assert jobs.batched_table(spark, small_dir, "payroll", out_dir=out_dir).count() == \
        spark.read.parquet(f"{small_dir}/payroll.parquet").count()
