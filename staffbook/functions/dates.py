"""Date expressions: calendar buckets, accrual periods and year-boundary counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffbook.functions.money import col_


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def parse_date(c: Column | str) -> Column:
    """A date from text written as ``yyyyMMdd`` or ISO ``yyyy-MM-dd``; NULL when it is neither."""
    text = F.trim(col_(c))
    compact = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    return F.coalesce(compact, F.try_to_date(text, "yyyy-MM-dd"))


def year_diff(later: Column | str | dt.date, earlier: Column | str) -> Column:
    """Year boundaries crossed between two dates: 31 Dec to 1 Jan counts as 1."""
    a = F.lit(as_date(later)) if isinstance(later, (dt.date,)) else col_(later)
    return (F.year(a) - F.year(col_(earlier))).cast("int")


def month_start(c: Column | str) -> Column:
    return F.trunc(col_(c), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(col_(c), "quarter")


class Period:
    """A named accrual period: an inclusive range of payment dates."""

    def __init__(self, name: str, start: dt.date | str, end: dt.date | str):
        self.name = name
        self.start = as_date(start)
        self.end = as_date(end)


# The accrual periods of the reports: pay dates shifted by one month, so that
# a payment is booked to the month worked.
ACCRUAL_2026 = (
    Period("Q1", "2026-02-01", "2026-04-30"),
    Period("Q2", "2026-05-01", "2026-07-31"),
)
OTHER_PERIOD = "Other"


def period_label(c: Column | str, periods: Sequence[Period] = ACCRUAL_2026) -> Column:
    """Label of the first period whose range holds the date, else ``Other``."""
    d = col_(c)
    expr = None
    for p in periods:
        cond = d.between(F.lit(p.start), F.lit(p.end))
        expr = F.when(cond, F.lit(p.name)) if expr is None else expr.when(cond, F.lit(p.name))
    return expr.otherwise(F.lit(OTHER_PERIOD))


def period_ordinal(c: Column | str, periods: Sequence[Period] = ACCRUAL_2026) -> Column:
    """Sort key of a period label: ``Other`` first (0), then the periods by name."""
    ordered = sorted(p.name for p in periods)
    expr = F.when(col_(c) == OTHER_PERIOD, F.lit(0))
    for i, name in enumerate(ordered, start=1):
        expr = expr.when(col_(c) == name, F.lit(i))
    return expr
