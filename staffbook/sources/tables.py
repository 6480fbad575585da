"""Table loaders.

``load`` scans one table under its declared schema, so Parquet column pruning
and predicate pushdown apply and no schema is inferred. ``Db`` bundles the
tables of one data set and loads each lazily on first use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffbook.sources.schemas import SCHEMAS


def table_path(root: str, table: str) -> str:
    """Path of a table below a data-set folder: ``<root>/<table>.parquet``."""
    return os.path.join(root, f"{table}.parquet")


def load(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan ``table`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table))


class Db:
    """The tables of one HR data set, loaded lazily from ``root``.

    Tables may be replaced (``db.with_table``) to run a job against a changed
    snapshot, and derived ones added for jobs that can use them: ``monthly_pay``
    (``staffbook.sources.ledger``) saves reports from reading the ledger.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def given(self, name: str) -> DataFrame | None:
        """A derived table, or None if the data set has none of that name."""
        return self._cache.get(name)

    def with_table(self, name: str, df: DataFrame) -> "Db":
        merged = dict(self._cache)
        merged[name] = df
        return Db(self.spark, self.root, merged)
