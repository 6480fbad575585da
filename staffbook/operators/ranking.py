"""Global row numbering without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead the
rows are sorted (a range shuffle that splits on the full, unique sort key, so
a hot value is spread over many tasks), each row is tagged with its partition
and its position inside it, and the result is checkpointed so that the tags
are fixed. Per-partition counts, one row per partition, give each partition's
offset; that small table (one row per partition) is broadcast back. The rank is then consecutive over
the whole table: ``offset + position in partition + 1``.

Company-wide quartiles and new surrogate keys both use this numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.functions.money import floor_div
from staffbook.operators.lookup import broadcast_if_few
from staffbook.sources.workspace import shared_dir


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... N following ``order``, which must be a total order."""
    return ranked_with_total(df, order, rank_col)[0]


def ranked_with_total(df: DataFrame, order: list[Column], rank_col: str = "rank") -> tuple[DataFrame, int]:
    """``global_rank`` and the number of rows N, known from the per-partition counts."""
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition of ``tagged``: bounded by the partition count, so the
    # prefix sums are taken on the driver and the offsets are broadcast back.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], row["_m0"], running))
        running += row["_n"]
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, "_pid int, _m0 bigint, _off bigint")
    ranked = tagged.join(F.broadcast(table), "_pid")
    ranked = ranked.withColumn(rank_col, F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1))
    return ranked.drop("_pid", "_mid", "_m0", "_off"), running


def tile(rank: Column, n: Column, k: int) -> Column:
    """The ``ntile(k)`` bucket of 1-based ``rank`` among ``n`` rows; earlier buckets take the remainder."""
    r_ = rank.cast("decimal(20,0)")
    n_ = n.cast("decimal(20,0)")
    kk = F.lit(k).cast("decimal(20,0)")
    q = floor_div(n_, kk)
    r = n_ - q * kk
    big = r * (q + 1)
    first = floor_div(r_ - 1, q + 1) + 1
    rest = r + floor_div(r_ - 1 - big, F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(r_ <= big, first).otherwise(rest).cast("int")


def with_tile(df: DataFrame, order: list[Column], k: int, tile_col: str = "tile") -> DataFrame:
    """Add the ``ntile(k)`` bucket over the whole table in ``order`` (a total order)."""
    ranked, total = ranked_with_total(df, order, "_rank")
    out = ranked.withColumn(tile_col, tile(F.col("_rank"), F.lit(total), k))
    return out.drop("_rank")


def assign_keys(df: DataFrame, order: list[Column], start: Column | int, key_col: str = "id") -> DataFrame:
    """Give rows consecutive keys ``start + 1, start + 2, ...`` following ``order``."""
    ranked = global_rank(df, order, "_rank")
    base = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(key_col, (base + F.col("_rank")).cast("bigint")).drop("_rank")


def running_total(df: DataFrame, order: list[Column], weight: str, out_col: str = "running") -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows up to and including this one in ``order``.

    The same partition tagging as ``global_rank``: each range partition sums its
    rows in order, and the totals of earlier partitions (one number per
    partition) are added from a broadcast table.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sums = tagged.groupBy("_pid").agg(F.sum(weight).alias("_s")).collect()
    offsets, running = [], 0
    for row in sorted(sums, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_s"] or 0
    table = df.sparkSession.createDataFrame(offsets, "_pid int, _off bigint")
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(table), "_pid").withColumn(out_col, F.col("_off") + F.sum(weight).over(within))
    return out.drop("_pid", "_mid", "_off")


def lower_median(df: DataFrame, keys: list[str], value: str, out_col: str) -> DataFrame:
    """``keys, out_col``: each group's ceil(n/2)-th smallest ``value``; keys and values are never NULL.

    Rows are counted per distinct value. A running total over one global sort of
    these counts finds the first value that reaches half of its group, so no
    group is sorted in one task.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    run = running_total(counts, [F.asc(c) for c in (*keys, value)], "_cnt", "_cum")
    per = broadcast_if_few(run.groupBy(*keys).agg(
        F.sum("_cnt").alias("_n"), F.min(F.col("_cum") - F.col("_cnt")).alias("_start")))
    hit = run.join(per, keys).filter(F.col("_cum") - F.col("_start") >= F.ceil(F.col("_n") / 2))
    return hit.groupBy(*keys).agg(F.min(value).alias(out_col))
