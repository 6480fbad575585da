"""Uniform shuffling into shards; rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffbook.llm import shards


@pytest.fixture()
def stored(spark, tmp_path):
    def write(rows):
        frame = spark.createDataFrame(rows, "doc_id bigint, text string, slot string").repartition(5)
        frame.write.parquet(str(tmp_path / "rows"))
        return spark.read.parquet(str(tmp_path / "rows"))
    return write


def test_matrix_rows_add_up_to_the_block_sizes():
    sizes = np.array([0, 7, 1, 300, 0, 92])
    shard, capacity = shards.block_sizes(400, 3, 50)
    assert capacity.sum() == 400 and np.ptp(capacity) <= 1
    assert np.ptp(np.bincount(shard, capacity)) <= 1
    matrix = np.array([shards.sent_rows(sizes, capacity, p, 1) for p in range(6)])
    assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == capacity).all() and (matrix >= 0).all()


def test_draws_beyond_a_billion_rows_keep_their_sums():
    sizes, capacity = np.array([2_000_000_000, 5, 3_000_000_000]), np.array([2_500_000_003, 2_500_000_001, 1])
    matrix = np.array([shards.sent_rows(sizes, capacity, p, 1) for p in range(3)])
    assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == capacity).all() and (matrix >= 0).all()
    assert abs(matrix[0, 0] - 1_000_000_000) < 200_000


def test_shards_hold_every_row_once_without_gaps(stored):
    rows = [(i if i % 3 else None, "same" if i % 2 else None, "old") for i in range(1_003)]
    placed = shards.shuffle_into_shards(stored(rows), 8, block_rows=20)
    found = placed.collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in found) == sorted((str(a), str(b)) for a, b, _ in rows)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {len(s) for s in slots.values()} == {125, 126} and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, placed.collect()), key=str)


def test_places_are_uniform(stored):
    table = stored([(i, None, None) for i in range(60)])
    counts = np.zeros((60, 4))
    for seed in range(40):
        for r in shards.shuffle_into_shards(table, 4, seed=seed, block_rows=5).select("doc_id", "shard").collect():
            counts[r["doc_id"], r["shard"]] += 1
    # 180 degrees of freedom: beyond 250 in one of 2,000 cases.
    assert ((counts - 10) ** 2 / 10).sum() < 250


def test_empty_and_changing_tables(spark, stored):
    empty = spark.createDataFrame([], "doc_id bigint")
    assert shards.shuffle_into_shards(empty, 8).columns == ["doc_id", "shard", "slot"]
    assert not shards.shuffle_into_shards(empty, 8).collect()
    changing = stored([(i, None, None) for i in range(500)]).filter(F.udf(lambda: random.random() < 0.5, "boolean").asNondeterministic()())
    with pytest.raises(Exception, match="changed between two reads"):
        shards.shuffle_into_shards(changing, 8).collect()
