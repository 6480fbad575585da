"""How often the rows of the ledger are moved between tasks, on payments made up for the tests."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from staffbook.plans import analytics
from staffbook.sources.schemas import SCHEMAS
from staffbook.sources.tables import Db

DAY = dt.date(2026, 3, 5)


@pytest.fixture
def ledger(spark):
    rows = [(i, 1 + i % 3, " Salary" if i % 2 else "bonus", Decimal(i), DAY + dt.timedelta(i), None) for i in range(1, 41)]
    return spark.createDataFrame([*rows, *rows[:5]], SCHEMAS["payroll"])


def moves(df, column):
    """Shuffles that carry ``column``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return len(re.findall(rf"\) Exchange *\nInput \[\d+\]: \[[^\n]*\b{column}#", text))


def test_monthly_pay_moves_payments_once(spark, ledger):
    out = analytics.employee_monthly_pay(Db(spark, "", {"payroll": ledger}))
    assert moves(out, "employee_id") == 1
    march = {r.employee_id: (r.salary_amount, r.bonus_amount, r.total) for r in out.collect() if r.pay_month == dt.date(2026, 3, 1)}
    ids = {e: [i for i in range(1, 27) if 1 + i % 3 == e] for e in (1, 2, 3)}
    assert march == {e: (sum(i for i in x if i % 2), sum(i for i in x if i % 2 == 0), sum(x)) for e, x in ids.items()}
