"""Salary history: a validity-interval (type-2) table of salary, bonus percent and
position per employee. Versions hold closed day intervals; the open version has
a NULL ``date_to`` and stays open after dismissal.

Applying changes: existing versions and changes are unioned and an aggregate
per (employee, date_from) keeps the day's last change (a change beats an
existing version only with a higher ``seq``; on equal ``seq`` the stored
version and its id are kept, so a replay changes nothing); ``date_to`` is then
recomputed from the next version's start (``operators.sequence``, which also
splits an employee with a huge number of versions over many tasks). New
versions get ids above the current maximum derived from their ``seq``, which
is unique per change, so no global numbering pass is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date
from staffbook.functions.money import growth2
from staffbook.operators.dedupe import distinct_changes
from staffbook.operators.intervals import covers
from staffbook.operators.ranking import assign_keys
from staffbook.operators.sequence import with_neighbours
from staffbook.sources.schemas import HISTORY_COLUMNS, PERCENT_HISTORY

INITIAL_SEQ = -1
HISTORY_AS_OF = dt.date(2026, 3, 31)
APPLY_AS_OF = dt.date(2026, 8, 1)


def _versions_from_employees(employees: DataFrame) -> DataFrame:
    return employees.select(
        F.col("id").alias("employee_id"),
        "salary",
        F.col("bonus_percent").cast(PERCENT_HISTORY).alias("bonus_percent"),
        F.col("hire_date").alias("date_from"),
        F.lit(None).cast("date").alias("date_to"),
        "position_id",
        F.lit(INITIAL_SEQ).cast("bigint").alias("seq"),
    )


def init_history(employees: DataFrame) -> DataFrame:
    """One open version per employee from the hire date; the employee id serves as version id."""
    v = _versions_from_employees(employees)
    return v.withColumn("id", F.col("employee_id")).select(*HISTORY_COLUMNS)


def rebuild_history(employees: DataFrame) -> DataFrame:
    """Fresh history from current employees with keys restarting at 1 in employee order."""
    v = _versions_from_employees(employees)
    return assign_keys(v, [F.asc("employee_id")], 0, "id").select(*HISTORY_COLUMNS)


def null_salary_versions(history: DataFrame) -> DataFrame:
    """Versions that may not be written: salary is mandatory."""
    return history.filter(F.col("salary").isNull())


def backfill_position(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Set ``position_id`` on every version from the employee's current position.

    Versions of unknown employees keep their stored position.
    """
    cur = employees.select(
        F.col("id").alias("employee_id"), F.col("position_id").alias("_pos"), F.lit(True).alias("_known")
    )
    out = history.join(cur, "employee_id", "left")
    return out.withColumn(
        "position_id", F.when(F.col("_known"), F.col("_pos")).otherwise(F.col("position_id"))
    ).select(*HISTORY_COLUMNS)


def history_as_of(history: DataFrame, day: dt.date | str = HISTORY_AS_OF) -> DataFrame:
    """Per employee the version in force on ``day`` (latest date_from, then seq, then id)."""
    d = F.lit(as_date(day))
    rank = F.struct("date_from", "seq", "id")
    best = history.filter(covers(d)).groupBy("employee_id").agg(
        F.max_by(F.struct("salary", "bonus_percent", "position_id", "date_from"), rank).alias("_v")
    )
    return best.select("employee_id", "_v.salary", "_v.bonus_percent", "_v.position_id", "_v.date_from")


def applicable_changes(changes: DataFrame, employees: DataFrame) -> DataFrame:
    """Changes that can become versions: known employee, salary present, one row per ``seq``."""
    known = employees.select(F.col("id").alias("employee_id"))
    c = distinct_changes(changes).filter(F.col("salary").isNotNull() & F.col("effective_date").isNotNull())
    return c.join(known, "employee_id", "left_semi")


def apply_changes(history: DataFrame, changes: DataFrame, max_id: int | None = None) -> DataFrame:
    """History after applying ``changes`` (already validated, one row per ``seq``).

    New version ids start above ``max_id`` (by default the largest id in ``history``).
    """
    if max_id is None:
        max_id = history.agg(F.max("id")).first()[0] or 0
    min_seq = changes.agg(F.min("seq")).first()[0]
    new = changes.select(
        F.lit(None).cast("bigint").alias("id"),
        "employee_id",
        "salary",
        F.col("bonus_percent").try_cast(PERCENT_HISTORY).alias("bonus_percent"),
        F.col("effective_date").alias("date_from"),
        F.lit(None).cast("date").alias("date_to"),
        "position_id",
        "seq",
    ).withColumn("_stored", F.lit(0))
    old = history.select(*HISTORY_COLUMNS).withColumn("_stored", F.lit(1))
    both = old.unionByName(new)
    # The day's last change: highest seq, the stored version on a tie (a replay), then the highest id.
    rank = F.struct("seq", "_stored", "id")
    value = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c not in ("employee_id", "date_from")])
    kept = both.groupBy("employee_id", "date_from").agg(F.max_by(value, rank).alias("_v")).select(
        "employee_id", "date_from", "_v.*"
    )
    out = with_neighbours(kept, "employee_id", ["date_from"], ["date_from"], sized_by=both.select("employee_id"))
    out = out.withColumn("date_to", F.date_sub(F.col("next_date_from"), 1))
    if min_seq is not None:
        out = out.withColumn(
            "id", F.coalesce(F.col("id"), F.lit(max_id) + F.col("seq") - F.lit(min_seq) + F.lit(1))
        )
    return out.select(*HISTORY_COLUMNS)


def open_version_problems(history: DataFrame) -> DataFrame:
    """Employees without exactly one open version, or with overlapping versions (must be empty)."""
    flagged = with_neighbours(history, "employee_id", ["date_from", "id"], ["date_from"])
    flagged = flagged.withColumnRenamed("next_date_from", "_next").drop("prev_date_from").withColumn(
        "_overlap",
        F.col("_next").isNotNull() & (F.col("date_to").isNull() | (F.col("date_to") >= F.col("_next"))),
    )
    per = flagged.groupBy("employee_id").agg(
        F.count_if(F.col("date_to").isNull()).alias("open_versions"),
        F.count_if("_overlap").alias("overlaps"),
    )
    return per.filter((F.col("open_versions") != 1) | (F.col("overlaps") > 0))


def employees_in_line(employees: DataFrame, history: DataFrame, as_of: dt.date | str = APPLY_AS_OF) -> DataFrame:
    """Employees with salary, bonus percent and position from the version in force on ``as_of``."""
    cur = history_as_of(history, as_of).select(
        "employee_id",
        F.col("salary").alias("_s"),
        F.col("bonus_percent").alias("_b"),
        F.col("position_id").alias("_p"),
        F.lit(True).alias("_hit"),
    )
    out = employees.join(cur, employees.id == cur.employee_id, "left")
    hit = F.col("_hit").isNotNull()
    return out.select(
        *[
            F.when(hit, F.col("_s")).otherwise(F.col("salary")).alias("salary") if c == "salary"
            else F.when(hit, F.col("_b").cast("decimal(18,2)")).otherwise(F.col("bonus_percent")).alias("bonus_percent")
            if c == "bonus_percent"
            else F.when(hit, F.col("_p")).otherwise(F.col("position_id")).alias("position_id") if c == "position_id"
            else F.col(c)
            for c in employees.columns
        ]
    )


def integrity_issues(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Broken histories: one row per employee and issue with the number of occurrences."""
    h = history.select("employee_id", "id", "date_from", "date_to")
    h = with_neighbours(h, "employee_id", ["date_from", "id"], ["date_from"])
    h = h.withColumnRenamed("next_date_from", "_next").drop("prev_date_from")
    hires = employees.select(F.col("id").alias("employee_id"), "hire_date")
    h = h.join(hires, "employee_id", "left")
    per = h.groupBy("employee_id").agg(
        F.count_if(F.col("date_to").isNull()).alias("_open"),
        F.count_if(F.col("_next").isNotNull() & (F.col("date_to").isNull() | (F.col("date_to") >= F.col("_next")))).alias("overlap"),
        F.count_if(F.col("_next").isNotNull() & (F.date_add("date_to", 1) < F.col("_next"))).alias("gap"),
        F.count_if(F.col("date_from") < F.col("hire_date")).alias("before_hire"),
    )
    issues = F.array(
        F.struct(F.lit("several_open").alias("issue"), F.when(F.col("_open") > 1, F.col("_open")).otherwise(0).alias("n")),
        F.struct(F.lit("overlap").alias("issue"), F.col("overlap").alias("n")),
        F.struct(F.lit("gap").alias("issue"), F.col("gap").alias("n")),
        F.struct(F.lit("no_open").alias("issue"), F.when(F.col("_open") == 0, 1).otherwise(0).alias("n")),
        F.struct(F.lit("before_hire").alias("issue"), F.col("before_hire").alias("n")),
    )
    found = per.select("employee_id", F.explode(issues).alias("_i")).select(
        "employee_id", F.col("_i.issue").alias("issue"), F.col("_i.n").cast("bigint").alias("occurrences")
    ).filter(F.col("occurrences") > 0)
    missing = employees.select(F.col("id").alias("employee_id")).join(
        history.select("employee_id"), "employee_id", "left_anti"
    ).select("employee_id", F.lit("no_history").alias("issue"), F.lit(1).cast("bigint").alias("occurrences"))
    return found.unionByName(missing.distinct())


def raise_summary(history: DataFrame) -> DataFrame:
    """Per employee: versions, first and current salary, raises and overall growth."""
    order = F.struct("date_from", "seq", "id")
    h = with_neighbours(history, "employee_id", ["date_from", "seq", "id"], ["salary"])
    h = h.withColumn("_raise", F.col("salary") > F.col("prev_salary"))
    per = h.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("salary", order).alias("first_salary"),
        F.max_by("salary", order).alias("current_salary"),
        F.count_if(F.coalesce(F.col("_raise"), F.lit(False))).alias("raises"),
    )
    return per.withColumn("growth", growth2("current_salary", "first_salary"))


def change_audit(history: DataFrame, changes: DataFrame, approvals: DataFrame,
                 sized_by: DataFrame | None = None) -> DataFrame:
    """The change behind every version that came from one: what it opened and closed, how late, who approved it.

    ``history`` is the history after the changes were applied; changes that
    another one of the same day overruled have no version and don't appear.
    ``sized_by`` holds the ``employee_id`` of every row it was made from
    (``operators.sequence``), so that the merge is not computed only to be counted.
    """
    carried = ["date_from", "seq", "salary"]
    opened = with_neighbours(history, "employee_id", ["date_from"], carried, sized_by=sized_by)
    change = distinct_changes(changes).select(
        "seq", "employee_id", F.col("effective_date").alias("date_from"), F.to_date("recorded_at").alias("recorded"))
    found = opened.join(change, ["seq", "employee_id", "date_from"])
    return found.join(approvals, "seq", "left").select(
        "seq", "employee_id",
        F.col("date_from").alias("opened_from"), F.col("date_to").alias("opened_to"), F.col("salary").alias("opened_salary"),
        F.col("prev_date_from").alias("closed_from"), F.col("prev_seq").alias("closed_seq"),
        F.col("prev_salary").alias("closed_salary"),
        F.date_diff("recorded", "date_from").alias("delay_days"), "approver_id", "reason",
    )
