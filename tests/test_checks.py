"""Checks and audits against their reference SQL, and planted violations."""

import datetime as dt
from decimal import Decimal

import pytest

from oracle import assert_matches
from staffbook.operators import quality
from staffbook.plans import jobs
from staffbook.sources.schemas import SCHEMAS

CASES = [
    "check_primary_key",
    "check_unique",
    "check_foreign_key",
    "check_not_null",
    "check_domain",
    "duplicate_payments",
    "payments_after_dismissal",
    "payroll_reconciliation",
    "bonus_reconciliation",
    "manager_dismissed_check",
    "late_salary_changes",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_checks_match_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root), name, root)


def _payroll(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payroll"])


def test_planted_violations_are_found(spark):
    d = dt.date(2026, 1, 5)
    # Invented ledger rows: a repeated key, a NULL key, a non-positive amount, an over-long type.
    pay = _payroll(spark, [
        (1, 10, "Salary", Decimal("100.00"), d, None),
        (1, 10, "Salary", Decimal("100.00"), d, None),
        (None, 11, "Bonus", Decimal("5.00"), d, 1),
        (3, 12, "Salary", Decimal("0.00"), d, None),
        (4, 99, "x" * 21, None, None, 7),
    ])
    keys = {(r.key_value, r.row_count) for r in quality.check_key(pay).collect()}
    assert keys == {(1, 2), (None, 1)}
    assert [r.row_id for r in quality.check_rule(pay, pay.amount > 0).collect()] == [3]
    assert [r.row_id for r in quality.check_rule(pay, quality.max_length("type", 20)).collect()] == [4]
    assert {r.row_id for r in quality.check_required(pay, "amount").collect()} == {4}
    emps = spark.createDataFrame([(10,), (11,), (12,)], "id bigint")
    missing = {(r.child_id, r.missing_value) for r in quality.check_reference(pay, "employee_id", emps).collect()}
    assert missing == {(4, 99)}
    emails = spark.createDataFrame([("a@x",), ("a@x",), ("A@x",), (None,), (None,)], "email string")
    dup = {(r.repeated_value, r.row_count) for r in quality.check_unique(emails, emails.email).collect()}
    assert dup == {("a@x", 2), (None, 2)}
