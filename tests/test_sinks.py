"""Writes that stop halfway or run at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from staffbook.sources import sinks


def test_a_write_that_stops_leaves_the_old_table(spark, out_dir):
    path = f"{out_dir}/table"
    sinks.replace(spark.range(5), path)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace(broken, path)
    assert spark.read.parquet(path).count() == 5


def test_a_table_may_be_replaced_by_what_is_read_from_it(spark, out_dir):
    path = f"{out_dir}/table"
    for size in (4, 8, 16):
        table = sinks.replace(spark.read.parquet(path), path) if size > 4 else sinks.replace(spark.range(4), path)
        table = sinks.replace(table.union(table), path) if size > 4 else table
        assert table.count() == size
    assert sinks.list_names(spark, out_dir) == ["table"]


def test_a_table_of_another_application_is_kept(spark, out_dir):
    path = f"{out_dir}/table"
    spark.range(3).write.parquet(path)
    sinks.replace(spark.range(7), path)
    old, new = sinks.list_names(spark, out_dir)
    assert new == "table" and spark.read.parquet(path).count() == 7
    assert old.startswith(".replaced-") and spark.read.parquet(f"{out_dir}/{old}").count() == 3


def test_batches_reserve_their_own_ids(spark, out_dir):
    with ThreadPoolExecutor(8) as pool:
        first = list(pool.map(lambda n: sinks.reserve_ids(spark, out_dir, f"b/{n}-x", 100, 10), range(12)))
    assert sorted(first) == list(range(101, 221, 10))
    assert sinks.reserve_ids(spark, out_dir, "b/3-x", 500, 10) == first[3]
    assert sinks.reserve_ids(spark, out_dir, "b/3-x", 100, 11) == 221
    assert sinks.reserve_ids(spark, out_dir, "b/3-x", 100, 8) == 221
    assert sinks.reserve_ids(spark, out_dir, "late", 1_000, 1) == 1_001
