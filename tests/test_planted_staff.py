"""Rules that no one in the data sets meets, on staff made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from staffbook.plans import history, jobs
from staffbook.sources.schemas import SCHEMAS
from staffbook.sources.sinks import exists


def staff(spark, rows):
    """Employees from ``id, position_id, hire_date, salary``."""
    return spark.createDataFrame([
        (i, "A", "B", None, None, None, position, 7, hired, None if pay is None else Decimal(pay), Decimal(5), None)
        for i, position, hired, pay in rows], SCHEMAS["employees"])


@pytest.mark.parametrize("start", [history.init_history, history.rebuild_history])
def test_history_is_not_written_while_a_salary_is_missing(spark, out_dir, start):
    day = dt.date(2024, 1, 1)
    for pay, written in ((None, False), (10, True)):
        versions = start(staff(spark, [(1, 1, day, 10), (2, 1, day, pay)]))
        problems = history.null_salary_versions(versions)
        assert jobs.write_if_clean(spark, "made up", "salary_history", versions, problems, out_dir) is written
        assert exists(spark, f"{out_dir}/tables/salary_history") is written
