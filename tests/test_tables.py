"""Table operations on small invented rows, including NULL updates."""

import datetime as dt

from pyspark.sql import functions as F

from staffbook.operators import tables
from staffbook.operators.ranking import assign_keys, with_tile


def test_update_where_and_update_from(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")], "id bigint, v int, s string")
    got = tables.update_where(df, F.col("v") > 15, {"s": F.lit("big")})
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, "a"), (2, 20, "big"), (3, None, "c")]
    ch = spark.createDataFrame([(1, None), (3, 7)], "id bigint, v int")
    got = tables.update_from(df, ch, "id", ["v"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, "a"), (2, 20, "b"), (3, 7, "c")]


def test_add_column_and_defaults(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    now = dt.datetime(2026, 8, 1)
    out = tables.with_defaults(tables.add_column(df, "position_id", "bigint"), now)
    row = out.collect()[0]
    assert row.position_id is None and row.recorded_at == now


def test_keys_and_tiles_match_brute_force(spark):
    n = 23
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(n)], "id bigint, v int").repartition(4)
    keyed = assign_keys(df, [F.desc("v"), F.asc("id")], 100, "key").collect()
    order = sorted(range(n), key=lambda i: (-((i * 7) % 5), i))
    assert {r.id: r.key for r in keyed} == {i: 101 + pos for pos, i in enumerate(order)}
    tiles = {r.id: r.tile for r in with_tile(df, [F.desc("v"), F.asc("id")], 4).collect()}
    sizes = [6, 6, 6, 5]
    expect, pos = {}, 0
    for t, size in enumerate(sizes, start=1):
        for i in order[pos:pos + size]:
            expect[i] = t
        pos += size
    assert tiles == expect


def test_running_total_matches_brute_force(spark):
    from staffbook.operators.ranking import running_total

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(g, v, (g * 31 + v) % 7 + 1) for g in range(3) for v in range(40)]
        df = spark.createDataFrame(rows, "g int, v int, w bigint").repartition(5)
        got = {(r.g, r.v): r.running for r in running_total(df, [F.asc("g"), F.asc("v")], "w").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total, want = 0, {}
    for g, v, w in sorted(rows):
        total += w
        want[(g, v)] = total
    assert got == want
