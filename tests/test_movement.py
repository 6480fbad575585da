"""Staff movement, retention, growth drivers, roll-ups, audits and the roll-forward jobs."""

import datetime as dt

import pytest

from oracle import assert_matches, duck, normalise
from staffbook.plans import jobs, org

CASES = [
    "staff_movement_monthly",
    "retention_by_hire_year",
    "payroll_growth_drivers",
    "org_cost_rollup",
    "payroll_period_close_reconciliation",
    "history_change_audit",
    "workforce_roll_forward",
    "payroll_around_indexation",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root), name, root)


def test_rollup_counts_chains_cycles_and_own_managers(spark):
    # 1 <- 2 <- 3 <- ... <- 9; 20, 21 and 22 in a circle with 23 below 21; 30 manages itself and 31.
    links = [(1, None)] + [(i, i - 1) for i in range(2, 10)]
    links += [(20, 21), (21, 22), (22, 20), (23, 21), (30, 30), (31, 30), (40, 999)]
    left = dt.date(2026, 1, 1)
    rows = [(i, m, 10, left if i == 9 else None) for i, m in links]
    staff = spark.createDataFrame(rows, "id bigint, manager_id bigint, salary int, dismiss_date date")
    staff = staff.withColumn("salary", staff.salary.cast("decimal(18,2)"))
    got = {r.manager_id: (r.staff, r.active_staff, int(r.salary_total)) for r in org.cost_rollup(staff).collect()}
    want = {i: (9 - i, 8 - i, 10 * (8 - i)) for i in range(1, 9)}
    want |= {i: (3, 3, 30) for i in (20, 21, 22)} | {30: (1, 1, 10)}
    assert got == want


def test_rerun_hires_and_pays_nobody_twice(spark, small_dir, out_dir):
    for job in (jobs.workforce_roll_forward, jobs.payroll_around_indexation):
        first = sorted(job(spark, small_dir, out_dir).collect(), key=lambda r: r.id)
        assert first and first == sorted(job(spark, small_dir, out_dir).collect(), key=lambda r: r.id)


def test_forecast_agrees_with_the_rolled_forward_staff(spark, small_dir, out_dir):
    forecast = jobs.payroll_forecast(spark, small_dir, out_dir).collect()
    staff = jobs.workforce_roll_forward(spark, small_dir, out_dir).collect()
    for day in {r.pay_date for r in forecast}:
        there = [e for e in staff if e.hire_date <= day and (e.dismiss_date is None or e.dismiss_date >= day)]
        assert sum(r.headcount for r in forecast if r.pay_date == day) == len(there)


def test_forecast_amounts_follow_the_versions_in_force(spark, small_dir, out_dir):
    got = normalise(tuple(r) for r in jobs.payroll_forecast(spark, small_dir, out_dir).collect())
    written = f"{out_dir}/payroll_forecast"
    want = duck(small_dir).execute(f"""
        WITH due AS (
            SELECT c.pay_date, v.id IS NOT NULL AS found, e.salary AS s, e.bonus_percent AS b, e.position_id AS p,
                   v.salary, v.bonus_percent, v.position_id
            FROM '{written}/employees/*.parquet' e JOIN pay_calendar c
              ON e.hire_date <= c.pay_date AND (e.dismiss_date IS NULL OR e.dismiss_date >= c.pay_date)
            LEFT JOIN '{written}/salary_history/*.parquet' v ON v.employee_id = e.id
              AND v.date_from <= c.pay_date AND (v.date_to IS NULL OR v.date_to >= c.pay_date)
        ),
        rated AS (
            SELECT pay_date, if(found, salary, s) AS salary, if(found, position_id, p) AS position_id,
                   if(found, bonus_percent, b) AS percent FROM due
        )
        SELECT pay_date, d.name, count(*), coalesce(sum(salary), 0),
               coalesce(sum(CAST(CAST(salary * percent AS DECIMAL(38,4)) * 0.01 AS DECIMAL(38,2))), 0)
        FROM rated LEFT JOIN positions p ON p.id = position_id LEFT JOIN departments d ON d.id = p.department_id
        GROUP BY 1, 2""").fetchall()
    assert got == normalise(want)
