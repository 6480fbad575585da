"""Organisation depth against reference SQL and on invented chains with cycles."""

import pytest

from oracle import assert_matches
from staffbook.plans import jobs, org


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_hierarchy_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(jobs.org_hierarchy_levels(spark, root), "org_hierarchy_levels", root)


def test_long_chain_and_cycles(spark):
    # Invented tree: a chain 1 <- 2 <- ... <- 40, a self-manager 50, a 2-cycle 60 <-> 61 with 62 below it,
    # and 70 whose manager is not an employee.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)] + [(50, 50), (60, 61), (61, 60), (62, 60), (70, 999)]
    df = spark.createDataFrame(rows, "id bigint, manager_id bigint")
    got = {r.employee_id: (r.depth, r.top_manager_id, r.in_cycle) for r in org.hierarchy_levels(df).collect()}
    assert got[40] == (39, 1, False)
    assert got[1] == (0, 1, False)
    assert got[70] == (0, 70, False)
    for k in (50, 60, 61, 62):
        assert got[k] == (None, None, True)
