"""Salary history jobs against reference SQL, and properties of applying changes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from staffbook.plans import history, jobs
from staffbook.sources.schemas import SCHEMAS

NO_ID = ["employee_id", "salary", "bonus_percent", "date_from", "date_to", "position_id", "seq"]
CASES = [
    ("history_init", NO_ID),
    ("history_rebuild", None),
    ("history_backfill", None),
    ("history_as_of", None),
    ("history_integrity_check", None),
    ("raise_history_summary", None),
    ("history_apply_changes", NO_ID),
    ("employees_apply_changes", None),
]


@pytest.mark.parametrize("name,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_matches_reference(spark, request, which, name, cols, out_dir):
    root = request.getfixturevalue(which)
    job = getattr(jobs, name)
    df = job(spark, root, out_dir) if "out_dir" in job.__code__.co_varnames else job(spark, root)
    assert_matches(df, name, root, cols)


def test_apply_changes_keeps_ids_and_adds_new_ones(spark, small_dir):
    db_hist = spark.read.schema(SCHEMAS["salary_history"]).parquet(f"{small_dir}/salary_history.parquet")
    out = jobs.history_apply_changes(spark, small_dir)
    max_id = db_hist.agg(F.max("id")).first()[0]
    stored = {r.id for r in db_hist.select("id").collect()}
    new_ids = [r.id for r in out.filter(F.col("id") > max_id).collect()]
    kept = [r.id for r in out.filter(F.col("id") <= max_id).collect()]
    assert len(set(new_ids)) == len(new_ids)
    assert set(kept) <= stored
    assert out.filter(F.col("id").isNull()).count() == 0


def _hist(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["salary_history"])


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["salary_changes"])


def test_day_last_change_wins_and_split_feed_is_the_same(spark):
    d = dt.date
    h = _hist(spark, [(1, 2, Decimal("3000.00"), Decimal("20.00"), d(2024, 1, 1), None, 11, -1)])
    t = dt.datetime(2026, 8, 1)
    c = _changes(spark, [
        (5, 2, d(2026, 8, 1), Decimal("3200.00"), Decimal("20.00"), 11, t),
        (6, 2, d(2026, 8, 1), Decimal("3400.00"), Decimal("20.00"), 11, t),
        (6, 2, d(2026, 8, 1), Decimal("3400.00"), Decimal("20.00"), 11, t),
    ])
    whole = history.apply_changes(h, c.dropDuplicates(["seq"]))
    rows = sorted((r.salary, r.date_from, r.date_to) for r in whole.collect())
    assert rows == [(Decimal("3000.00"), d(2024, 1, 1), d(2026, 7, 31)), (Decimal("3400.00"), d(2026, 8, 1), None)]
    # The same feed in two batches, with a replay of the second batch.
    first = history.apply_changes(h, c.filter("seq = 5"))
    second = history.apply_changes(first, c.filter("seq = 6").dropDuplicates(["seq"]))
    again = history.apply_changes(second, c.filter("seq = 6").dropDuplicates(["seq"]))
    key = lambda df: sorted((r.employee_id, r.date_from, r.date_to, r.salary, r.seq) for r in df.collect())
    assert key(second) == key(whole) == key(again)
    assert sorted(r.id for r in second.collect()) == sorted(r.id for r in again.collect())


def test_open_version_problems_flags_overlaps(spark):
    d = dt.date
    bad = _hist(spark, [
        (1, 7, Decimal("1.00"), None, d(2024, 1, 1), None, None, -1),
        (2, 7, Decimal("2.00"), None, d(2025, 1, 1), None, None, 3),
    ])
    found = history.open_version_problems(bad).collect()
    assert [(r.employee_id, r.open_versions, r.overlaps) for r in found] == [(7, 2, 1)]
