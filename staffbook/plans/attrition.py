"""Attrition risk: learn from past dismissals, score every active employee.

The model looks at everyone employed a year before ``as_of``, with what was known
on that day, and learns who left in the year that followed. The same features,
taken on ``as_of``, then give the risk of the employees who are active now.
Salary, bonus percent and position come from the history version in force on the
day, raises from earlier versions, and the bonus share from the year's pay before
it. Training and scoring are distributed; nothing per employee goes through the
Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date
from staffbook.functions.text import payment_kind
from staffbook.operators.dedupe import distinct_payments
from staffbook.operators.lookup import bounded_broadcast, employee_departments
from staffbook.plans.history import history_as_of
from staffbook.plans.mart import AS_OF
from staffbook.sources.tables import Db
from staffbook.sources.workspace import shared_dir

FEATURES = [
    "pay_vs_position",
    "bonus_percent_f",
    "seniority_f",
    "versions_f",
    "raises_f",
    "days_since_change_f",
    "bonus_share_f",
]


def features(db: Db, day: dt.date | str) -> DataFrame:
    """One row per employee with a hire date up to ``day``: ``FEATURES`` as known on that day, and ``dismiss_date``."""
    day = as_date(day)
    now = history_as_of(db.salary_history, day).select(
        F.col("employee_id").alias("_e"), "salary", "bonus_percent", "position_id")
    median = (
        now.filter("salary is not null and position_id is not null").groupBy(F.col("position_id").alias("_p"))
        .agg(F.percentile_approx("salary", 0.5, 1000).alias("_median"))
    )
    versions = db.salary_history.filter(F.col("date_from") <= F.lit(day)).groupBy(F.col("employee_id").alias("_h")).agg(
        F.count(F.lit(1)).alias("_versions"), F.max("date_from").alias("_last_change"),
        F.countDistinct("salary").alias("_levels"))
    ledger = db.payroll.select("id", "employee_id", "type", "amount", "payment_date").filter(
        (F.col("payment_date") >= F.add_months(F.lit(day), -12)) & (F.col("payment_date") < F.lit(day)))
    pay = distinct_payments(ledger).groupBy(F.col("employee_id").alias("_l")).agg(
        F.sum(F.when(payment_kind("type") == "bonus", F.col("amount")).otherwise(0)).alias("_bonus"),
        F.sum("amount").alias("_all"))
    staff = db.employees.filter(F.col("hire_date") <= F.lit(day)).select(
        F.col("id").alias("employee_id"), "hire_date", "dismiss_date")
    out = (
        staff.join(now, F.col("employee_id") == F.col("_e"), "left")
        .join(bounded_broadcast(median), F.col("position_id") == F.col("_p"), "left")
        .join(versions, F.col("employee_id") == F.col("_h"), "left").join(pay, F.col("employee_id") == F.col("_l"), "left")
    )
    tenure = F.datediff(F.lit(day), F.col("hire_date"))
    return out.select(
        "employee_id", "dismiss_date",
        F.coalesce(F.col("salary") / F.col("_median"), F.lit(1.0)).cast("double").alias("pay_vs_position"),
        F.col("bonus_percent").cast("double").alias("bonus_percent_f"),
        (tenure / 365.25).cast("double").alias("seniority_f"),
        F.col("_versions").cast("double").alias("versions_f"),
        (F.col("_levels") - 1).cast("double").alias("raises_f"),
        F.coalesce(F.datediff(F.lit(day), F.col("_last_change")), tenure).cast("double").alias("days_since_change_f"),
        (F.col("_bonus") / F.when(F.col("_all") != 0, F.col("_all"))).cast("double").alias("bonus_share_f"),
    ).fillna(0.0, FEATURES)


def training_set(db: Db, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Everyone employed a year before ``as_of``, with ``label`` 1 for those who left by ``as_of``."""
    as_of = as_date(as_of)
    start = F.add_months(F.lit(as_of), -12)
    day = db.spark.range(1).select(start).first()[0]
    known = features(db, day).filter(F.col("dismiss_date").isNull() | (F.col("dismiss_date") > F.lit(day)))
    return known.withColumn("label", F.coalesce(F.col("dismiss_date") <= F.lit(as_of), F.lit(False)).cast("double"))


def fit(train: DataFrame):
    """A scaled logistic regression on ``FEATURES``."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
    ])
    return pipe.fit(train)


def score(db: Db, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Risk score (probability of dismissal) and risk decile for every active employee."""
    shared_dir(db.spark)
    # Training reads the features several times; a reliable checkpoint computes them once.
    model = fit(training_set(db, as_of).checkpoint(eager=True))
    active = db.employees.filter("dismiss_date is null").select(F.col("id").alias("employee_id"))
    current = active.join(features(db, as_of), "employee_id", "left").fillna(0.0, FEATURES)
    scored = model.transform(current)
    scored = scored.select("employee_id", vector_to_array("probability")[1].alias("risk_score"))
    depts = employee_departments(db.employees, db.positions, db.departments, how="left")
    scored = scored.join(depts, "employee_id", "left")
    bounds = scored.approxQuantile("risk_score", [i / 10 for i in range(1, 10)], 0.001)
    band = F.lit(10)
    for i, b in reversed(list(enumerate(bounds, start=1))):
        band = F.when(F.col("risk_score") <= F.lit(b), F.lit(i)).otherwise(band)
    return scored.select("employee_id", "department_name", "risk_score", band.cast("int").alias("risk_decile"))
