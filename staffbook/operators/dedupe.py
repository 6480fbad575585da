"""Collapsing redelivered copies.

The ledger and the change feed may carry exact copies of a row under the same
key. Dropping duplicates by key is a hash aggregate with a map-side partial
step, so local copies vanish before the shuffle; keys are unique, so no key is
hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Payments of which copies are looked for in one task; each takes up some 300 bytes there.
TASK_PAYMENTS = 1_500_000


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; rows sharing the key are copies, so any one is kept."""
    return df.dropDuplicates(list(keys))


def distinct_payments(payroll: DataFrame) -> DataFrame:
    """The ledger with redelivered copies collapsed: one row per payment id.

    ``payroll`` must hold the ``id``. Copies agree in every column, so whole
    rows are compared, which stays a hash aggregate with text columns too.
    """
    return payroll.distinct()


def payments_by(payroll: DataFrame, *keys: str) -> DataFrame:
    """``distinct_payments`` with the payments of equal ``keys`` together.

    Grouping or joining by these columns afterwards moves no payment again.
    Copies agree in the keys too, so they meet. Nothing is held in memory before
    the payments are dealt out, and a larger ledger is dealt to more tasks.
    """
    parts = max(payroll.count() // TASK_PAYMENTS + 1, payroll.sparkSession.sparkContext.defaultParallelism)
    return distinct_payments(payroll.repartition(parts, *keys))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with replayed copies collapsed: one row per ``seq``."""
    return distinct_by(changes, "seq")
