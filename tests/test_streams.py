"""Streams equal their batch forms, whatever the batch boundaries, across restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, normalise
from staffbook.plans import history, jobs
from staffbook.sources.sinks import list_names
from staffbook.sources.tables import load
from staffbook.streaming import maintain

NO_ID = ["employee_id", "salary", "bonus_percent", "date_from", "date_to", "position_id", "seq"]


def _split_feed(spark, root, table, folder, parts):
    """Write ``table`` as ``parts`` files, shuffled so that arrival order differs from key order."""
    df = load(spark, root, table).withColumn("_r", F.rand(7)).orderBy("_r").drop("_r")
    tmp = folder + "_tmp"
    df.repartition(parts).write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return tmp, files


def _deliver(tmp, files, folder):
    for f in files:
        shutil.copy(os.path.join(tmp, f), os.path.join(folder, f))


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_history_stream_in_batches_with_restart_equals_batch(spark, small_dir, out_dir):
    feed = os.path.join(out_dir, "feed")
    tmp, files = _split_feed(spark, small_dir, "salary_changes", feed, 4)
    # First run sees half the files, the restart sees the rest plus a replay of one file.
    _deliver(tmp, files[:2], feed)
    maintain.maintain_history(spark, small_dir, feed, os.path.join(out_dir, "s"), max_files_per_trigger=1)
    _deliver(tmp, files[2:], feed)
    shutil.copy(os.path.join(tmp, files[0]), os.path.join(feed, "replay-" + files[0]))
    got = maintain.maintain_history(spark, small_dir, feed, os.path.join(out_dir, "s"), max_files_per_trigger=1)
    want = jobs.history_apply_changes(spark, small_dir)
    assert _rows(got, NO_ID) == _rows(want, NO_ID)
    assert got.select("id").distinct().count() == got.count()


def test_a_batch_for_one_employee_writes_one_bucket(spark, small_dir, out_dir):
    feed, out = os.path.join(out_dir, "feed"), os.path.join(out_dir, "s")
    changes = load(spark, small_dir, "salary_changes")
    one = history.applicable_changes(changes, load(spark, small_dir, "employees")).first()["employee_id"]
    for rows in (changes.filter(F.col("employee_id") != one), changes.filter(F.col("employee_id") == one)):
        rows.coalesce(1).write.mode("append").parquet(feed)
        got = maintain.maintain_history(spark, small_dir, feed, out)
    assert _rows(got, NO_ID) == _rows(jobs.history_apply_changes(spark, small_dir), NO_ID)
    first, second = ([n for n in list_names(spark, f"{out}/salary_history/batch={maintain.batch_name(i)}") if "bucket=" in n] for i in (0, 1))
    assert len(first) > 50 and len(second) == 1


def test_ledger_streams_in_batches_equal_batch(spark, odd_dir, out_dir):
    feed = os.path.join(out_dir, "ledger")
    tmp, files = _split_feed(spark, odd_dir, "payroll", feed, 5)
    _deliver(tmp, files, feed)
    shutil.copy(os.path.join(tmp, files[1]), os.path.join(feed, "again-" + files[1]))
    clean = maintain.ingest_ledger(spark, odd_dir, feed, os.path.join(out_dir, "i"), max_files_per_trigger=2)
    assert _rows(clean, clean.columns) == _rows(jobs.payroll_ingest(spark, odd_dir, out_dir), clean.columns)
    totals = maintain.monthly_totals(spark, feed, os.path.join(out_dir, "t"), max_files_per_trigger=1)
    assert_matches(totals, "stream_payroll_monthly_totals", odd_dir)


def test_the_clean_ledger_keeps_no_second_record_of_seen_ids(spark, odd_dir, out_dir):
    jobs.stream_payroll_ingest(spark, odd_dir, out_dir)
    checkpoint = os.path.join(out_dir, "stream_payroll_ingest", "_checkpoints", "ledger")
    assert os.path.isdir(os.path.join(checkpoint, "commits"))
    assert not os.path.exists(os.path.join(checkpoint, "state"))
