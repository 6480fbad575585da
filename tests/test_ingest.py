"""Ingestion jobs against reference SQL, quarantine contents and restart behaviour."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from staffbook.plans import history, jobs
from staffbook.sources.sinks import list_names

NO_ID = ["employee_id", "salary", "bonus_percent", "date_from", "date_to", "position_id", "seq"]
CASES = [
    ("payroll_ingest", None),
    ("employees_ingest", None),
    ("salary_changes_ingest", None),
    ("dismissals_ingest", None),
    ("salary_change_batch", NO_ID),
]


@pytest.mark.parametrize("name,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_reference(spark, request, which, name, cols, out_dir):
    root = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, root, out_dir), name, root, cols)


def test_quarantine_names_every_broken_rule(spark, odd_dir, out_dir):
    clean = jobs.payroll_ingest(spark, odd_dir, out_dir)
    bad = spark.read.parquet(f"{out_dir}/payroll_ingest").filter("NOT CAST(accepted AS BOOLEAN)")
    raw = spark.read.parquet(f"{odd_dir}/payroll.parquet").select("id").distinct().count()
    assert clean.count() + bad.count() == raw
    assert bad.filter(F.size("broken_rules") == 0).count() == 0
    rules = {r.rule for r in bad.select(F.explode("broken_rules").alias("rule")).distinct().collect()}
    assert rules <= {"type_unknown", "amount_null", "amount_not_positive", "payment_date_null",
                     "employee_unknown", "bonus_type_unknown"}


def test_rerun_and_replay_change_nothing(spark, small_dir, out_dir):
    first = sorted(tuple(r) for r in jobs.salary_change_batch(spark, small_dir, out_dir).collect())
    again = sorted(tuple(r) for r in jobs.salary_change_batch(spark, small_dir, out_dir).collect())
    assert first == again
    written = spark.read.parquet(f"{out_dir}/salary_change_batch/salary_history")
    accepted = spark.read.parquet(f"{out_dir}/salary_changes_ingest").filter("CAST(accepted AS BOOLEAN)").drop("accepted", "broken_rules")
    replayed = history.apply_changes(written, accepted)
    assert sorted(tuple(r) for r in replayed.collect()) == sorted(tuple(r) for r in written.collect())
    assert "employees" in list_names(spark, f"{out_dir}/salary_change_batch")
