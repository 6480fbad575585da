"""Back pay, several writers on one ledger, and the ledger with a new column."""

import datetime as dt
from decimal import Decimal

import pytest

from oracle import assert_matches
from staffbook.plans import jobs
from staffbook.sources.sinks import append_batch, read_batches

BATCH = "employee_id bigint, type string, amount decimal(18,2), payment_date date, bonus_type_id bigint"


@pytest.mark.parametrize("name", ["back_pay_run", "payroll_add_position"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_reference(spark, request, which, name, out_dir):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root, out_dir), name, root)
    assert_matches(getattr(jobs, name)(spark, root, out_dir), name, root)


def test_batches_posted_at_once_share_no_id(spark, small_dir, out_dir):
    day = dt.date(2026, 9, 1)
    # Payments made up for the test; one batch has an amount that is refused.
    batches = {f"office {n}": spark.createDataFrame(
        [(i, "Bonus", Decimal(n), day, 4) for i in range(1, 30)], BATCH) for n in range(4)}
    for _ in range(2):
        rows = jobs.post_at_once(spark, small_dir, batches, out_dir).collect()
        assert {r["batch"] for r in rows} == {"office 1", "office 2", "office 3"}
        assert len(rows) == len({r["id"] for r in rows}) == 87
    ledger, base = (t.select("id") for t in (jobs.batched_table(spark, small_dir, "payroll", out_dir=out_dir),
                                             spark.read.parquet(f"{small_dir}/payroll.parquet")))
    assert ledger.count() == base.count() + 87
    assert min(r["id"] for r in rows) > base.agg({"id": "max"}).first()[0]


def test_payments_without_the_new_column_stay_readable(spark, small_dir, out_dir):
    before = jobs.payroll_add_position(spark, small_dir, out_dir).count()
    old = spark.createDataFrame([(1, "Bonus", Decimal(5), dt.date(2026, 9, 1), 4)], BATCH).selectExpr("-7L as id", "*")
    append_batch(old, f"{out_dir}/payroll_add_position", "september")
    ledger = read_batches(spark, f"{out_dir}/payroll_add_position", jobs.LEDGER_WITH_POSITION)
    assert ledger.count() == before + 1
    assert ledger.filter("id = -7").first()["position_id"] is None
