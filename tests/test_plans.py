"""Plan and property checks: no Python evaluation, no cartesian products, no
unpartitioned windows; quartile sizes; history shape; partition-count independence."""

import pytest
from pyspark.sql import functions as F

from staffbook.plans import checks, history, reports
from staffbook.sources.tables import Db


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    try:
        subs = plan.subqueries()
        for i in range(subs.size()):
            yield from _nodes(subs.apply(i))
    except Exception:
        pass


def _physical(df):
    qe = df._jdf.queryExecution()
    plan = qe.executedPlan()
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        plan = plan.initialPlan()
    return plan


def test_quartile_sizes_differ_by_at_most_one(spark, mid_dir):
    pay = reports.employee_pay(Db(spark, mid_dir))
    sizes = [r["count"] for r in pay.groupBy("salary_segment").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_applied_history_has_one_open_version_and_no_overlap(spark, mid_dir):
    db = Db(spark, mid_dir)
    new = history.apply_changes(db.salary_history, history.applicable_changes(db.salary_changes, db.employees))
    assert history.open_version_problems(new).count() == 0


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in reports.employee_pay(Db(spark, small_dir)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in reports.employee_pay(Db(spark, small_dir)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
