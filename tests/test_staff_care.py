"""Handing over staff, career paths, salary offers and the audit of the employee snapshot."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from oracle import assert_matches, duck
from staffbook.plans import analytics, checks, jobs, movement, org, reference_sql

WHICH = ["small_dir", "mid_dir", "odd_dir"]


@pytest.mark.parametrize("name", ["manager_handover", "career_moves", "staff_snapshot_audit"])
@pytest.mark.parametrize("which", WHICH)
def test_jobs_match_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root), name, root)


@pytest.mark.parametrize("which", WHICH)
def test_offers_match_reference(spark, request, which):
    root = request.getfixturevalue(which)
    want = {r[0]: r[1:] for r in duck(root).execute(reference_sql.sql("hiring_offer_salaries")).fetchall()}
    got = {r[0]: r[1:] for r in jobs.hiring_offer_salaries(spark, root).collect()}
    assert got.keys() == want.keys()
    for plan, row in got.items():
        assert row[:3] == want[plan][:3]
        for ours, theirs in zip(row[3:], want[plan][3:]):
            assert ours == theirs or math.isclose(ours, theirs, rel_tol=1e-9)


GONE, LATER = dt.date(2026, 8, 1), dt.date(2026, 8, 2)


def test_staff_go_to_the_next_manager_who_is_there(spark):
    rows = [(1, None, None)] + [(i, i - 1, GONE) for i in range(2, 40)]  # a long chain of leavers under 1
    rows += [
        (40, 39, None), (41, 41, None), (42, 43, None), (43, 42, GONE),  # 43's manager is 42
        (50, 51, GONE), (51, 50, GONE), (52, 50, None), (53, 999, None), (54, 55, None), (55, 999, GONE),
        (60, 2, LATER), (61, 60, None), (62, 2, GONE), (63, 64, None), (64, None, GONE), (65, None, None),
    ]
    staff = spark.createDataFrame(rows, "id bigint, manager_id bigint, dismiss_date date")
    after = {r.id: (r.manager_id, r.changed) for r in org.hand_over(staff).collect()}
    moved = {40: 1, 42: None, 52: None, 53: None, 54: None, 63: None}
    assert after == {i: (moved.get(i, m), i in moved) for i, m, _ in rows}


def test_handover_writes_the_whole_snapshot(spark, small_dir, out_dir):
    result = jobs.manager_handover(spark, small_dir, out_dir)
    stored = spark.read.parquet(f"{out_dir}/manager_handover")
    before = spark.read.parquet(f"{small_dir}/employees.parquet")
    assert sorted(stored.drop("manager_id").columns) == sorted(before.drop("manager_id").columns)
    assert stored.drop("manager_id").exceptAll(before.select(*stored.columns).drop("manager_id")).count() == 0
    assert stored.select("id", "manager_id").exceptAll(result.drop("changed")).count() == 0
    assert stored.count() == before.count()


def test_returning_to_a_position_starts_a_new_stay(spark):
    day = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(100)]
    rows = [(1, 7, day[0], 5, 10), (2, 7, day[10], 5, 12), (3, 7, day[30], 6, 11), (4, 7, day[35], None, 50),
            (5, 7, day[40], 5, 20), (6, 7, day[90], 6, 20), (7, 8, day[0], 5, 1), (8, 8, day[1], 5, 2)]
    versions = spark.createDataFrame(
        [(i, e, i, d, p, Decimal(s)) for i, e, d, p, s in rows],
        "id bigint, employee_id bigint, seq bigint, date_from date, position_id bigint, salary decimal(18,2)")
    got = {tuple(r) for r in movement.career_moves(versions).collect()}
    assert got == {(5, 6, 2, 30, Decimal("-1.00")), (6, 5, 1, 10, Decimal("9.00"))}


def test_offers_allow_for_seniority(spark):
    def pay(base, years):
        return Decimal(f"{base * math.exp(0.1 * years):.2f}")

    staff = [(1, y, pay(1000, y)) for y in (0, 5, 10)] + [(2, 20, pay(3000, 20))]
    staff = spark.createDataFrame(
        [(p, dt.date(2026 - y, 3, 1), s, None) for p, y, s in staff],
        "position_id bigint, hire_date date, salary decimal(18,2), dismiss_date date")
    plan = spark.createDataFrame(
        [(1, 1, 2, Decimal(500)), (2, 2, 1, None), (3, 3, 1, Decimal(9)), (4, 1, 0, Decimal(1))],
        "plan_id bigint, position_id bigint, qty int, salary decimal(18,2)")
    got = {r.plan_id: r for r in analytics.offer_salaries(plan, staff).collect()}
    assert sorted(got) == [1, 2, 3] and [got[i].staff for i in (1, 2, 3)] == [3, 1, 0]
    assert got[1].offer == pytest.approx(1000, rel=1e-4) and got[1].ratio == pytest.approx(0.5, rel=1e-4)
    assert got[2].offer == pytest.approx(3000, rel=1e-4) and got[2].ratio is None and got[3].offer is None
    # People hired in one year show no effect of seniority: the offer is their mean on the log scale.
    same = analytics.offer_salaries(plan, staff.filter("position_id = 2")).filter("plan_id = 2").first()
    assert same.offer == pytest.approx(float(pay(3000, 20)))


def test_audit_lists_every_field_that_drifted(spark):
    hired, cut = dt.date(2020, 1, 1), dt.datetime(2026, 8, 1)
    staff = spark.createDataFrame(
        [(1, Decimal(10), Decimal(5), 3, None), (2, Decimal(10), None, None, GONE), (3, Decimal(1), None, 1, None)],
        "id bigint, salary decimal(18,2), bonus_percent decimal(18,2), position_id bigint, dismiss_date date")
    versions = spark.createDataFrame(
        [(1, 1, 1, hired, None, Decimal(10), Decimal(5), 4), (2, 2, 2, hired, None, Decimal("10.5"), None, None),
         (3, 9, 3, hired, None, Decimal(1), None, 1)],
        "id bigint, employee_id bigint, seq bigint, date_from date, date_to date, salary decimal(18,2),"
        " bonus_percent decimal(5,2), position_id bigint")
    log = spark.createDataFrame(
        [(1, 3, hired, cut - dt.timedelta(1)), (2, 3, GONE, cut - dt.timedelta(2)), (3, 3, LATER, cut)],
        "id bigint, employee_id bigint, dismiss_date date, recorded_at timestamp_ntz")
    got = {tuple(r) for r in checks.snapshot_drift(staff, versions, log).collect()}
    assert got == {(1, "position_id", "3", "4"), (2, "salary", "10.00", "10.50"),
                   (2, "dismiss_date", "2026-08-01", None), (3, "dismiss_date", None, "2026-08-01")}
