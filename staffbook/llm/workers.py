"""Arrow functions over DataFrames whose workers need this package."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import staffbook
from staffbook.llm.batches import slices, table, texts
from staffbook.llm.store import fresh_folder, make_folder, open_output

_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the session's Python workers this package, once per application.

    Workers on other machines, or started with another search path, could not
    import it otherwise. The archive lies in the shared folder.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    root = os.path.dirname(os.path.abspath(staffbook.__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(root)))
    folder = fresh_folder(spark, "package")
    make_folder(folder)
    with open_output(f"{folder}/staffbook.zip") as out:
        out.write(packed.getvalue())
    context.addPyFile(f"{folder}/staffbook.zip")
    _SENT.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_columns(df: DataFrame, text: str, added: str, function: Callable[[], Callable[[list[str]], dict[str, list]]],
                keep: list[str] | None = None) -> DataFrame:
    """Columns computed from whole texts, beside the columns of ``df`` (or only those in ``keep``).

    ``added`` declares the new columns; existing ones of the same names are
    replaced. ``function`` is called once in a task and returns the function
    from texts to columns. A null text is given as an empty one.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names and (keep is None or f.name in keep)]
    result = StructType([*kept, *new])
    schema = df.sparkSession.createDataFrame([], result).toArrow().schema
    chosen = df.select(*[f"`{f.name}`" for f in kept], df[text].alias("_text"))

    def scan(batches):
        compute = function()
        for batch in slices(batches, "_text"):
            yield table({f.name: batch.column(f.name) for f in kept} | compute(texts(batch, "_text")), schema)

    return map_arrow(chosen, scan, result)
