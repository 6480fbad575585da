"""Shuffle a table uniformly into shards of exact sizes.

How many rows each input partition sends to each block of a shard is drawn
first, from the distribution that a shuffle of all rows would give: a matrix
whose row sums are the partitions' sizes and whose column sums are the blocks'.
Each task then deals out its own rows in random order by its row of the matrix,
the rows are exchanged once, and every block is put in random order again.

The matrix is never held whole. It is drawn by halving the set of partitions:
each half's share of every block follows from a seed, so a task finds its own row
in as many draws as the number of partitions has binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from staffbook.llm.workers import map_arrow

# NumPy draws exactly from populations below this size.
EXACT_BELOW = 1_000_000_000


def _draw(draw: np.random.Generator, capacity: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` random places lie in each block of the given capacities.

    Beyond a billion places a rounded normal distribution stands in for each
    hypergeometric one. The sums stay exact.
    """
    if capacity.sum() < EXACT_BELOW:
        return draw.multivariate_hypergeometric(capacity, rows)
    out, places = np.zeros_like(capacity), int(capacity.sum())
    for i, here in enumerate(map(int, capacity)):
        if places < EXACT_BELOW:
            out[i:] = draw.multivariate_hypergeometric(capacity[i:], rows)
            break
        share = here / places
        spread = (rows * share * (1 - share) * (places - rows) / max(1, places - 1)) ** 0.5
        taken = round(draw.normal(rows * share, spread))
        out[i] = min(here, rows, max(0, rows - (places - here), taken))
        rows, places = rows - int(out[i]), places - here
    return out


def sent_rows(sizes: np.ndarray, capacity: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Row ``partition`` of the matrix: how many of its rows go to each block."""
    first, last, before = 0, len(sizes), np.concatenate([[0], np.cumsum(sizes)])
    while last - first > 1:
        middle = (first + last) // 2
        left = _draw(np.random.default_rng([seed, first, last]), capacity, int(before[middle] - before[first]))
        if partition < middle:
            last, capacity = middle, left
        else:
            first, capacity = middle, capacity - left
    return capacity


def block_sizes(rows: int, shards: int, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard and the size of every block; shards, and the blocks of a shard, differ by one row at most."""
    shard, size = [], []
    for s in range(shards):
        here = rows // shards + (s < rows % shards)
        blocks = max(1, -(-here // block_rows))
        shard += [s] * blocks
        size += [here // blocks + (b < here % blocks) for b in range(blocks)]
    return np.array(shard), np.array(size, np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42, block_rows: int = 50_000) -> DataFrame:
    """The rows with their ``shard`` and ``slot``: each from 0, without gaps, every arrangement equally likely.

    Shards differ by one row at most. Content plays no part, so nulls, copies and
    long texts are dealt out like any other row; columns named ``shard`` or ``slot``
    are replaced; an empty table stays empty.

    ``rows`` must be read from files, with or without filters and computed columns:
    it is counted first and read again, and a lost task repeats its part. A table
    that comes from a join or grouping is to be written before. A partition that
    changes in between stops the job. Blocks of about ``block_rows`` rows are the
    unit of work after the exchange; the driver holds one number for each partition.
    """
    kept = rows.drop("shard", "slot")
    counted = kept.groupBy(F.spark_partition_id().alias("_p")).agg(F.count("*").alias("_n")).collect()
    if not counted:
        return kept.select("*", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    sizes = np.zeros(max(r["_p"] for r in counted) + 1, np.int64)
    for r in counted:
        sizes[r["_p"]] = r["_n"]
    shard, capacity = block_sizes(int(sizes.sum()), shards, block_rows)
    # The slot at which each block starts in its shard tells it from the others.
    start = np.cumsum(capacity) - capacity
    start -= start[np.searchsorted(shard, shard)]
    result = StructType([*kept.schema, StructField("shard", IntegerType()), StructField("_block_start", LongType()),
                         StructField("_block_order", LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, done = TaskContext.get().partitionId(), 0
        size = int(sizes[partition]) if partition < len(sizes) else 0
        draw = np.random.default_rng([seed, partition])
        if size:
            block = np.repeat(np.arange(len(capacity)), sent_rows(sizes, capacity, partition, seed))
            draw.shuffle(block)
        for batch in batches:
            if done + batch.num_rows > size:
                break
            here = block[done:done + batch.num_rows] if size else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard[here], pa.int32()), pa.array(start[here]),
                 pa.array(draw.integers(1 << 62, size=len(here)))], names=result.names)
            done += batch.num_rows
        else:
            if done == size:
                return
        raise RuntimeError("the input changed between two reads; write it as a table first")

    at = F.row_number().over(Window.partitionBy("shard", "_block_start").orderBy("_block_order"))
    return (
        map_arrow(kept, deal, result).withColumn("slot", F.col("_block_start") + at - 1)
        .drop("_block_start", "_block_order")
    )
