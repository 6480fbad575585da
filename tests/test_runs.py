"""Attrition scoring on held-out employees; the analysis bundle and the database build."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staffbook.plans import attrition, jobs
from staffbook.sources.tables import Db


def test_attrition_model_beats_chance_on_held_out_employees(spark, mid_dir):
    f = attrition.training_set(Db(spark, mid_dir)).checkpoint()
    fold = F.xxhash64("employee_id") % 5 == 0
    model = attrition.fit(f.filter(~fold))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(f.filter(fold)))
    assert model.stages[-1].summary.totalIterations < 200
    assert auc > 0.6


def test_attrition_features_ignore_what_happens_later(spark, small_dir):
    db = Db(spark, small_dir)
    later = F.lit("2025-08-02").cast("date")
    changed = Db(spark, small_dir, {
        "payroll": db.payroll.withColumn("amount", F.when(F.col("payment_date") < later, F.col("amount"))),
        "salary_history": db.salary_history.filter(F.col("date_from") < later),
        "employees": db.employees.withColumn("salary", F.lit(None).cast("decimal(18,2)")),
    })
    columns = ["employee_id", *attrition.FEATURES]
    before, after = (attrition.features(d, "2025-08-01").select(columns) for d in (db, changed))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_scores_cover_every_active_employee(spark, small_dir):
    scored = jobs.attrition_risk_scoring(spark, small_dir)
    active = spark.read.parquet(f"{small_dir}/employees.parquet").filter("dismiss_date IS NULL").count()
    assert scored.count() == active
    assert scored.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert {r.risk_decile for r in scored.select("risk_decile").distinct().collect()} <= set(range(1, 11))


def test_bundle_writes_every_report(spark, small_dir, out_dir):
    index = {r.report: r.rows for r in jobs.analysis_report_bundle(spark, small_dir, out_dir).collect()}
    assert len(index) == 8 and index["overview"] == 1
    assert index["department_cash"] == jobs.report_dept_cash(spark, small_dir, out_dir).count()


def test_database_build_runs_every_stage(spark, odd_dir, out_dir):
    stages = {r.stage for r in jobs.workforce_db_build(spark, odd_dir, out_dir).collect()}
    assert {"hire", "rules", "dismissals", "history", "promotion", "first_run", "indexation"} <= stages


def test_database_build_pays_again_after_the_raise(spark, small_dir, out_dir):
    written = {(r.stage, r.table): r.rows for r in jobs.workforce_db_build(spark, small_dir, out_dir).collect()}
    assert written["second_run", "payroll"] > written["first_run", "payroll"]

    def table(stage, name):
        return spark.read.parquet(f"{out_dir}/workforce_db_build/{stage}/{name}")

    assert table("hire", "rejected_seats").filter("salary > 0 or reason is null").count() == 0
    paid = table("second_run", "payroll").join(table("first_run", "payroll"), "id", "left_anti").filter("type = 'Salary'")
    now = table("indexation", "employees").select(F.col("id").alias("employee_id"), "salary")
    assert paid.count() and paid.join(now, "employee_id").filter("amount <> salary").count() == 0
    before = table("promotion", "employees").select(F.col("id").alias("employee_id"), F.col("salary").alias("old"))
    assert paid.join(before, "employee_id").filter("amount > old").count()
