"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan ``<folder>/<table>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece hold about ``max_bytes``, a longer text alone in its piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [batch.num_rows]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(start), int(end - start))


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, a null as an empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def table(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch under ``schema`` from arrays or lists."""
    arrays = [columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every (start, length), one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)


def unique_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``text`` with one row per id: nulls as empty texts, the greatest text of a repeated id, no null ids."""
    known = documents.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if known.groupBy("id").count().filter("count > 1").limit(1).count():
        known = known.groupBy("id").agg(F.max("text").alias("text"))
    return known
