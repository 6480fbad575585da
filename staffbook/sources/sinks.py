"""Snapshot sinks.

Parquet tables have no row-level writes, so every change produces a new
snapshot folder. Appends are written as named batches inside a table folder
(``batch=<name>``): rerunning a batch after a stop replaces it instead of adding
its rows twice. Folders are listed through the
Hadoop file system of the session, so the same code works on shared storage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from itertools import count
from threading import Lock
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from staffbook.sources.workspace import run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


# Tables written by this application. What replaces them may remove them.
_WRITTEN: set[str] = set()
_RENAMING = Lock()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = _fs(spark, source)
    if not fs.rename(jpath, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return the written table.

    The rows are written beside the old table, which is renamed only when they
    are complete: a job that stops while writing leaves it as it was, and ``df``
    may read the table that it replaces. An old table of another application stays
    beside the new one under a hidden name (``.replaced-...``), also if the job
    stops between the two renames.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    tag = run_id()
    staged = posixpath.join(parent, f".writing-{tag}-{name}")
    df.write.partitionBy(*partition_by).parquet(staged)
    with _RENAMING:
        put_in_place(spark, staged, path, posixpath.join(parent, f".replaced-{tag}-{name}"))
    return spark.read.schema(df.schema).parquet(path)


def put_in_place(spark: SparkSession, staged: str, path: str, aside: str) -> None:
    """Rename a complete table to ``path``, and the one that is there to ``aside``."""
    nested = posixpath.join(path, posixpath.basename(staged))
    for turn in count():
        if exists(spark, path):
            old = f"{aside}-{turn}"
            _move(spark, path, old)
            if path in _WRITTEN:
                fs, jpath = _fs(spark, old)
                fs.delete(jpath, True)
        _move(spark, staged, path)
        # If another application was faster, the file system has put this table into its folder, where readers skip it.
        if not exists(spark, nested):
            _WRITTEN.add(path)
            return
        _move(spark, nested, staged)


def reserve_ids(spark: SparkSession, table_dir: str, batch: str, after: int, number: int) -> int:
    """The first of ``number`` consecutive ids above ``after`` that no other batch of the table gets.

    Reservations are numbered folders below ``<table_dir>/_ids``. Each starts
    after the one before it, and only one writer can put a folder in a place,
    however many try at once. A batch that is written again keeps its ids, unless
    it has grown beyond them.
    """
    registry, tag = posixpath.join(table_dir, "_ids"), run_id()
    while True:
        taken = {}
        for place in list_names(spark, registry):
            if place.isdigit():
                held = next(n for n in list_names(spark, posixpath.join(registry, place)) if not n.startswith("."))
                first, size, _, owner = held.split("-", 3)
                taken[int(place)] = (int(first), int(size), unquote(owner))
        own = [first for first, size, owner in taken.values() if owner == batch and size >= number]
        if own:
            return own[-1]
        last = taken[max(taken)] if taken else (0, 0, "")
        first = max(after + 1, last[0] + last[1])
        held = f"{first}-{number}-{tag}-{quote(batch, safe='')}"
        staged, place = posixpath.join(registry, f".{tag}"), posixpath.join(registry, f"{max(taken, default=0) + 1:08d}")
        fs, jpath = _fs(spark, posixpath.join(staged, held))
        fs.create(jpath).close()
        # Into a folder that exists already, the rename fails or moves this one below it.
        fs.rename(jpath.getParent(), _fs(spark, place)[1])
        if held in list_names(spark, place):
            return first


def append_batch(df: DataFrame, table_dir: str, batch: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` to a batched table as batch ``batch``; a rerun replaces the batch."""
    return replace(df, posixpath.join(table_dir, f"batch={batch}"), partition_by)


def committed_batches(spark: SparkSession, table_dir: str, exclude: str | None = None) -> list[str]:
    """Paths of the complete batches of a batched table, optionally leaving one out."""
    out = []
    for name in list_names(spark, table_dir):
        if not name.startswith("batch=") or name == f"batch={exclude}":
            continue
        path = posixpath.join(table_dir, name)
        if exists(spark, posixpath.join(path, "_SUCCESS")):
            out.append(path)
    return out


def newest_parts(spark: SparkSession, table_dir: str, before: str | None = None) -> dict[str, str]:
    """The newest folder of each partition of a table whose batches rewrite only some of them.

    Batches (``batch=<name>``) follow each other by name. With ``before``, only
    those before that name count.
    """
    newest: dict[str, str] = {}
    for path in committed_batches(spark, table_dir):
        if before is None or posixpath.basename(path) < f"batch={before}":
            newest |= {name: posixpath.join(path, name) for name in list_names(spark, path) if "=" in name[1:] and name[0] != "."}
    return newest


def read_parts(spark: SparkSession, table_dir: str, schema, before: str | None = None) -> DataFrame | None:
    """The newest state of a table whose batches rewrite only some of its partitions, or None."""
    parts = newest_parts(spark, table_dir, before)
    if not parts:
        return None
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*parts.values()).drop("batch")


def read_batches(spark: SparkSession, table_dir: str, schema, exclude: str | None = None) -> DataFrame | None:
    """All complete batches appended to ``table_dir`` (optionally leaving one out), or None."""
    paths = committed_batches(spark, table_dir, exclude)
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)
