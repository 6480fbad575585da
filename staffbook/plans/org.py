"""The organisation tree: depth of every employee below their top manager, what
everyone under a manager costs, and who takes over when managers leave.

Manager chains can be arbitrarily long and may contain cycles, so the walk
uses pointer jumping: every unfinished employee points at an ancestor and, in
each round, jumps to that ancestor's pointer, doubling the distance covered.
An employee finishes as soon as its pointer reaches a finished employee,
inheriting that employee's top manager and adding the depths. Each round is
one equi-join of the unfinished rows with the current state; the lineage is
cut with a reliable checkpoint after every round. Rounds are logarithmic in
the depth. When a round finishes nobody, every remaining employee's chain
runs into a cycle (a finished ancestor would otherwise finish the shallowest
of them), so they are flagged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.functions.dates import as_date
from staffbook.operators.lookup import broadcast_if_few
from staffbook.operators.tables import update_where
from staffbook.plans.mart import AS_OF
from staffbook.sources.workspace import shared_dir


def hierarchy_levels(employees: DataFrame) -> DataFrame:
    """``employee_id, depth, top_manager_id, in_cycle`` for every employee."""
    shared_dir(employees.sparkSession)
    e = employees.select(F.col("id").alias("employee_id"), "manager_id")
    ids = employees.select(F.col("id").alias("_pid"))
    parent = e.join(ids, e.manager_id == ids._pid, "left").select(
        "employee_id", F.when(F.col("_pid").isNotNull(), F.col("manager_id")).alias("parent")
    ).checkpoint(eager=True)
    done = parent.filter(F.col("parent").isNull()).select(
        "employee_id", F.lit(0).alias("depth"), F.col("employee_id").alias("top_manager_id")
    )
    active = parent.filter(F.col("parent").isNotNull()).select(
        "employee_id", F.col("parent").alias("ptr"), F.lit(1).alias("dist")
    ).checkpoint(eager=True)
    state_done = done.checkpoint(eager=True)
    remaining = active.count()
    while remaining:
        target = state_done.select(
            F.col("employee_id").alias("_t"), F.lit(True).alias("_done"),
            F.col("depth").alias("_t_depth"), F.col("top_manager_id").alias("_t_top"),
        ).unionByName(
            active.select(
                F.col("employee_id").alias("_t"), F.lit(False).alias("_done"),
                F.col("dist").alias("_t_depth"), F.col("ptr").alias("_t_top"),
            )
        )
        step = active.join(target, active.ptr == target._t).checkpoint(eager=True)
        newly = step.filter("_done").select(
            "employee_id", (F.col("dist") + F.col("_t_depth")).alias("depth"), F.col("_t_top").alias("top_manager_id")
        )
        nxt = step.filter(~F.col("_done")).select(
            "employee_id", F.col("_t_top").alias("ptr"), (F.col("dist") + F.col("_t_depth")).alias("dist")
        )
        left = nxt.count()
        if left == remaining:
            break
        state_done = state_done.unionByName(newly).checkpoint(eager=True)
        active, remaining = nxt, left
    out = state_done.select(
        "employee_id", F.col("depth").cast("int").alias("depth"), "top_manager_id", F.lit(False).alias("in_cycle")
    )
    if remaining:
        out = out.unionByName(active.select(
            "employee_id", F.lit(None).cast("int").alias("depth"), F.lit(None).cast("bigint").alias("top_manager_id"),
            F.lit(True).alias("in_cycle"),
        ))
    return out


def _cycle_members(links: DataFrame) -> DataFrame:
    """``id, cycle`` of everyone on a manager cycle, ``cycle`` being its smallest id.

    ``links`` holds ``id, up``. Every round doubles how far ``up`` reaches. Chains
    that end drop out, and people who only lead into a cycle stop being
    anybody's ancestor; when nothing changes any more, the ancestors left are the
    cycles' members.
    """
    reach = links.withColumn("cycle", F.col("up")).checkpoint(eager=True)
    before = None
    while True:
        now = reach.agg(F.count(F.lit(1)), F.count_distinct("up"), F.sum(F.col("cycle").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        further = reach.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("cycle").alias("_cycle"))
        reach = reach.join(further, "up").select(
            "id", F.col("_up").alias("up"), F.least("cycle", "_cycle").alias("cycle")).checkpoint(eager=True)
    return reach.join(reach.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "cycle")


def cost_rollup(employees: DataFrame) -> DataFrame:
    """Headcount and salaries of everyone under each manager, direct and indirect.

    Sums double their reach in every round: what lies within ``n`` links is added
    to the manager ``n`` links up, so no pairs of managers and subordinates are
    formed and a chain of any length takes a logarithmic number of rounds.
    Everyone on a cycle is under everyone else on it.
    """
    shared_dir(employees.sparkSession)
    active = F.col("dismiss_date").isNull()
    own = employees.select(
        "id", F.lit(1).cast("bigint").alias("staff"), active.cast("bigint").alias("active_staff"),
        F.when(active, F.coalesce("salary", F.lit(0))).otherwise(0).cast("decimal(38,2)").alias("salary_total"))
    measures = ["staff", "active_staff", "salary_total"]

    def added(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*[F.sum(c).cast(own.schema[c].dataType).alias(c) for c in measures])

    known = employees.select(F.col("id").alias("up"))
    links = employees.select("id", F.col("manager_id").alias("up")).filter("up is not null").join(known, "up", "left_semi")
    cycles = _cycle_members(links.select("id", "up")).checkpoint(eager=True)
    links = links.join(cycles, "id", "left_anti").select("id", "up").checkpoint(eager=True)
    under = own
    while links.count():
        passed = added(links.join(under, "id").drop("id"), "up").withColumnRenamed("up", "id")
        under = added(under.unionByName(passed), "id").checkpoint(eager=True)
        further = links.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        links = links.join(further, "up").select("id", F.col("_up").alias("up")).checkpoint(eager=True)
    whole = added(under.join(cycles, "id").drop("id"), "cycle")
    on_cycle = cycles.join(whole, "cycle").select("id", *measures)
    total = under.join(cycles, "id", "left_anti").unionByName(on_cycle)
    mine = own.select("id", *[F.col(c).alias(f"own_{c}") for c in measures])
    return total.join(mine, "id").select(
        F.col("id").alias("manager_id"),
        *[(F.col(c) - F.col(f"own_{c}")).cast(own.schema[c].dataType).alias(c) for c in measures]
    ).filter("staff > 0")


def _successors(employees: DataFrame, left: Column) -> DataFrame:
    """``manager_id, successor`` of everyone who has left: the nearest manager above them who is still there.

    Only leavers are walked. Each round doubles how far they look up the chain.
    Chains that end, or run in a circle of leavers, give NULL.
    """
    known = employees.select(F.col("id").alias("up"), left.alias("_left"))
    steps = employees.filter(left).select("id", F.col("manager_id").alias("up")).join(known, "up", "left").select(
        "id", F.when(F.col("_left").isNotNull(), F.col("up")).alias("up"), F.coalesce("_left", F.lit(False)).alias("open"),
    ).checkpoint(eager=True)
    before, waiting = None, steps.filter("open").count()
    while waiting and waiting != before:
        further = steps.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("open").alias("_open"))
        walked = steps.filter("open").join(further, "up").select("id", F.col("_up").alias("up"), F.col("_open").alias("open"))
        steps = steps.filter("not open").unionByName(walked).checkpoint(eager=True)
        before, waiting = waiting, steps.filter("open").count()
    return steps.select(F.col("id").alias("manager_id"), F.when(~F.col("open"), F.col("up")).alias("successor"))


def hand_over(employees: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Employees, with ``changed``, after the staff of managers who have left went to the next one up who is there.

    Applies to employees without a dismissal date. Without such a manager, or if
    it would be the employee, they have none; the same goes for unknown managers.
    """
    shared_dir(employees.sparkSession)
    left = F.coalesce(F.col("dismiss_date") <= F.lit(as_date(as_of)), F.lit(False))
    staff = employees.filter("dismiss_date is null and manager_id is not null")
    known = employees.select(F.col("id").alias("manager_id"), left.alias("_left"))
    absent = staff.select("manager_id").distinct().join(known, "manager_id", "left").filter("_left is null or _left")
    moves = broadcast_if_few(absent.join(_successors(employees, left), "manager_id", "left").select(
        "manager_id", "successor", F.lit(True).alias("_absent")))
    changed = F.col("dismiss_date").isNull() & F.col("_absent").isNotNull()
    found = employees.join(moves, "manager_id", "left").withColumn("changed", changed)
    successor = F.when(F.col("successor") != F.col("id"), F.col("successor"))
    return update_where(found, F.col("changed"), {"manager_id": successor}).select(*employees.columns, "changed")
