"""Hand-worked golden figures on a small invented company (cash and accrual reports,
employee pay, mart names), covering truncation, exact rounding ties, period
edges, missing baselines and departments."""

import datetime as dt
from decimal import Decimal

import pytest

from staffbook.plans import mart, reports
from staffbook.sources.schemas import SCHEMAS
from staffbook.sources.tables import Db

D = dt.date


@pytest.fixture()
def db(spark):
    # Invented company: three departments (one empty), three positions, six people.
    deps = [(1, "Eng"), (2, "Ops"), (3, "Legal")]
    pos = [(10, "Lead", 1), (11, "Dev", 1), (20, "Clerk", 2)]
    emps = [
        (1, "Ada", "Stone", None, D(1990, 12, 31), "e1@example.com", 10, None, D(2022, 12, 31), Decimal("6000.00"), Decimal("25.00"), None),
        (2, "Bo", "Reed", "J", None, "e2@example.com", 11, 1, D(2024, 1, 1), Decimal("3000.00"), Decimal("20.00"), None),
        (3, "Cy", "Hale", None, None, "e3@example.com", 11, 1, D(2025, 6, 1), Decimal("3000.00"), Decimal("20.00"), D(2026, 3, 5)),
        (4, "Юля", "Мох", None, None, "e4@example.com", 20, 1, D(2025, 12, 31), Decimal("2000.00"), Decimal("10.00"), None),
        (5, "Ed", "Park", None, None, "e5@example.com", None, 2, D(2026, 5, 5), Decimal("1000.00"), Decimal("10.00"), None),
        (6, "Flo", "Vane", None, None, "e6@example.com", 20, 4, D(2026, 5, 6), Decimal("2000.00"), Decimal("10.00"), None),
    ]
    pays = [
        (1, 1, "Salary", Decimal("4000.00"), D(2026, 2, 5), None),
        (2, 1, "Salary", Decimal("4000.00"), D(2026, 4, 30), None),
        (3, 1, "Salary", Decimal("9000.00"), D(2026, 5, 1), None),
        (4, 2, "Salary", Decimal("3000.00"), D(2026, 3, 31), None),
        (5, 2, "Salary", Decimal("2000.99"), D(2026, 7, 31), None),
        (6, 3, "Salary", Decimal("3000.00"), D(2026, 3, 5), None),
        (7, 4, "Salary", Decimal("1000.00"), D(2026, 1, 31), None),
        (8, 4, "Salary", Decimal("2000.00"), D(2026, 6, 30), None),
        (9, 5, "Salary", Decimal("2000.00"), D(2026, 5, 5), None),
        (10, 6, "Salary", Decimal("0.99"), D(2026, 6, 5), None),
    ]
    tables = {
        "departments": spark.createDataFrame(deps, SCHEMAS["departments"]),
        "positions": spark.createDataFrame(pos, SCHEMAS["positions"]),
        "employees": spark.createDataFrame(emps, SCHEMAS["employees"]),
        "payroll": spark.createDataFrame(pays, SCHEMAS["payroll"]),
    }
    return Db(spark, "unused", tables)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


COLS = ["department_name", "staff_count", "total", "qoq_rate", "avg_monthly", "budget_share"]


def test_cash(db):
    assert _rows(reports.department_cash(db), COLS) == [
        ("Eng", 1, 13000, Decimal("0.30"), 4333, Decimal("0.87")),
        ("Ops", 2, 2000, Decimal("1.00"), 333, Decimal("0.13")),
    ]


def test_accrual(db):
    assert _rows(reports.department_accrual(db), COLS) == [
        ("Eng", 2, 11000, Decimal("-0.21"), 1833, Decimal("0.85")),
        ("Ops", 2, 2000, Decimal("1.00"), 333, Decimal("0.15")),
    ]
    strict = {r.department_name: r.qoq_rate for r in reports.department_accrual(db, baseline="previous_period").collect()}
    assert strict["Ops"] is None


def test_employee_pay(db):
    cols = ["employee_id", "department_name", "seniority_years", "total", "qoq_rate", "salary_segment", "dept_budget_share"]
    assert _rows(reports.employee_pay(db), cols) == [
        (5, None, 0, 2000, None, "Budget group", Decimal("1.00")),
        (1, "Eng", 4, 9000, Decimal("0.13"), "Top 25% (leaders)", Decimal("0.82")),
        (2, "Eng", 2, 2000, Decimal("-0.33"), "Above average", Decimal("0.18")),
        (4, "Ops", 1, 2000, Decimal("1.00"), "Below average", Decimal("1.00")),
    ]


def test_churn_overview_and_mart(db):
    churn = _rows(reports.department_churn(db), ["department_name", "total_ever", "total_dismissed", "churn_rate"])
    assert churn == [("Eng", 3, 1, Decimal("0.33")), ("Ops", 2, 0, Decimal("0.00"))]
    ov = reports.overview(db).first()
    assert (ov.active_count, ov.dismissed_count, ov.payment_count) == (5, 1, 10)
    assert (ov.first_payment_date, ov.last_payment_date) == (D(2026, 1, 31), D(2026, 7, 31))
    m = {r.employee_id: r for r in mart.employee_mart(db).collect()}
    assert m[1].full_name == "Stone Ada " and m[1].age == 36 and m[1].manager_short_name == "Top management"
    assert m[6].manager_short_name == "Мох Ю."
