"""The ledger stored by month and the totals kept with it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from staffbook.plans import analytics, jobs
from staffbook.sources.sinks import list_names
from staffbook.sources.tables import Db


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_match_reference(spark, request, which, out_dir):
    root = request.getfixturevalue(which)
    assert_matches(jobs.payroll_month_totals(spark, root, out_dir), "payroll_month_totals", root)


def test_sketches_merge_and_are_exact_below_their_size(spark, mid_dir):
    db = Db(spark, mid_dir)
    sketches = analytics.paid_sketches(db)
    found = {r[0]: r[1] for r in analytics.distinct_paid(sketches, "department_name").collect()}
    depts = analytics.employee_departments(db.employees, db.positions, db.departments, how="inner")
    exact = db.payroll.join(depts, "employee_id").groupBy("department_name").agg(F.count_distinct("employee_id"))
    assert found == {r[0]: float(r[1]) for r in exact.collect()}
