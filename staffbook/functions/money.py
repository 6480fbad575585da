"""Exact money arithmetic.

Reports truncate money to whole units and round ratios to two decimals, half
away from zero. Decimal division rounds the quotient to a fixed scale first,
which can move a value across a rounding tie, so ratios are computed on exact
integers: for integers ``n`` and ``d`` the ratio in hundredths is
``sign(n/d) * floor((200*|n| + |d|) / (2*|d|))``. The floor of a quotient of
non-negative integers is taken as ``(a - a % b) / b``, which is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """A value with at most two decimals as an exact whole number of hundredths."""
    return (col_(c) * 100).cast(WIDE)


def whole(c: Column | str) -> Column:
    """Truncate toward zero to a whole number (``bigint``)."""
    return col_(c).cast("bigint")


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole non-negative ``a`` and positive ``b``."""
    return ((a - a % b) / b).cast(WIDE)


def trunc_div(a: Column, b: Column) -> Column:
    """Exact whole quotient truncated toward zero, for whole ``a`` and ``b`` != 0."""
    q = floor_div(F.abs(a), F.abs(b))
    return F.when((a < 0) != (b < 0), -q).otherwise(q)


def ratio2(n: Column | str, d: Column | str) -> Column:
    """``n / d`` rounded to two decimals half away from zero, as ``decimal(10,2)``.

    Inputs are whole numbers or decimals with at most two places; the result is
    NULL when either side is NULL, ``d`` is zero, or the ratio is 100 million or more.
    """
    ni, di = cents(n), cents(d)
    an, ad = F.abs(ni), F.abs(di)
    hundredths = floor_div(an * 200 + ad, ad * 2)
    signed = F.when((ni < 0) != (di < 0), -hundredths).otherwise(hundredths)
    value = (signed * F.lit(Decimal("0.01"))).try_cast("decimal(10,2)")
    return F.when(di != 0, value)


def growth2(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1`` rounded once, half away from zero (NULL if previous is 0)."""
    c, p = col_(current), col_(previous)
    return ratio2(c - p, p)


def avg_whole(total: Column | str, divisor: Column | str) -> Column:
    """``total / divisor`` truncated toward zero, as ``bigint``; NULL for a zero divisor."""
    t, d = cents(total), cents(divisor)
    return F.when(d != 0, trunc_div(t, d).cast("bigint"))


def percent_of(amount: Column | str, percent: Column | str) -> Column:
    """``amount * percent / 100`` rounded to cents, half away from zero."""
    exact = col_(amount) * col_(percent)
    return F.round(exact / 100, 2).cast("decimal(18,2)")
