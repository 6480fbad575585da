"""Analytics jobs against their reference SQL; estimates against exact counts."""

import math

import pytest

from oracle import assert_matches, duck
from staffbook.plans import jobs

CASES = [
    "payroll_monthly_by_department",
    "employee_monthly_pay",
    "bonus_payout_by_type",
    "headcount_by_month",
    "tenure_distribution",
    "manager_span",
    "dept_pay_rank",
    "salary_vs_position_median",
    "dismissals_by_reason",
    "plan_fulfilment",
    "department_monthly_budget",
    "pay_jump_audit",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_analytics_match_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root), name, root)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_paid_estimate_is_close(spark, request, which):
    root = request.getfixturevalue(which)
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_paid_by_month(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in jobs.payroll_monthly_by_department(spark, root).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n, (k, est[k], n)
        else:
            assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_pay_percentiles_rank_within_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["department_name"]: r for r in jobs.approx_pay_percentiles(spark, root).collect()}
    con = duck(root)
    salaries = {}
    for dept, salary in con.execute(
        """SELECT d.name, e.salary FROM employees e JOIN positions p ON e.position_id = p.id
           JOIN departments d ON p.department_id = d.id
           WHERE e.dismiss_date IS NULL AND e.salary IS NOT NULL"""
    ).fetchall():
        salaries.setdefault(dept, []).append(salary)
    assert set(got) == set(salaries)
    for dept, values in salaries.items():
        values.sort()
        n = len(values)
        assert got[dept]["employees"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = math.ceil(q * n)
            value = got[dept][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (dept, col, value)
            if n <= 100:
                assert values[exact_rank - 1] == value
            else:
                assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_parse_date_reads_compact_and_iso_text(spark):
    import datetime as dt

    from staffbook.functions.dates import parse_date

    df = spark.createDataFrame([("20260401",), ("2026-04-01",), (" 2026-04-01 ",), ("April",), (None,)], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2026, 4, 1)] * 3 + [None, None]
