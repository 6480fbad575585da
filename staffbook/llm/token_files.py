"""Token ids of a corpus as flat binary files for training readers.

A part is three files side by side: ``.ids``, unsigned little-endian integers
one after another (16 bits where the vocabulary allows it, else 32);
``.offsets``, unsigned 64-bit places where each document begins, one entry more
than documents; and ``.docs``, the signed 64-bit document ids. Parts follow
each other in ascending document id. Where a part's ids begin in the whole
corpus comes from prefix sums over the parts' sizes, one row per part.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.batches import slices
from staffbook.llm.store import make_folder, open_input, open_output
from staffbook.llm.tokens import BATCH_BYTES, encoder
from staffbook.llm.workers import map_arrow

READ_TOKENS = 4 << 20
_PARTS = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()),
                    ("tokens", pa.int64()), ("width", pa.int32())])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the corpus below ``folder`` and return one row per part with its ``base``.

    Each document's ids are followed by ``end_id``; a null text is empty and
    rows without a key are left out, since no file entry could name them. Rows
    that repeat a key are written each, ordered by text. A part is written by one task
    under a new name, and only parts of finished tasks are listed, so lost
    executors and repeated tasks do no harm.
    """
    spark = documents.sparkSession
    make_folder(folder)

    def write(batches):
        with encoder(tokenizer) as encode:
            yield from write_part(encode, batches)

    def write_part(encode, batches):
        width = 2 if max(encode.vocab_size - 1, end_id) < 1 << 16 else 4
        path = f"{folder}/{uuid.uuid4().hex}"
        sizes, keys, out = [], [], None
        for batch in slices(batches, "text", BATCH_BYTES):
            out = out or open_output(f"{path}.ids")
            ids, offsets = encode.encode(batch.column("text"))
            ends = offsets[1:]
            out.write(np.insert(ids, ends, end_id).astype(f"<u{width}").tobytes())
            sizes.append(np.diff(offsets) + 1)
            keys.append(batch.column("key").to_numpy())
        if out is None:
            return
        out.close()
        places = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        documents_of = np.concatenate(keys)
        for name, values in (("offsets", places.astype("<u8")), ("docs", documents_of.astype("<i8"))):
            with open_output(f"{path}.{name}") as other:
                other.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "path": path, "first_doc": int(documents_of[0]), "documents": len(documents_of),
            "tokens": int(places[-1]), "width": width,
        }], _PARTS)

    ordered = (
        documents.filter(F.col(key).isNotNull())
        .select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key", "text")
    )
    listed = f"{folder}/parts.parquet"
    map_arrow(
        ordered, write, "path string, first_doc bigint, documents bigint, tokens bigint, width int"
    ).write.parquet(listed)
    parts = sorted(spark.read.parquet(listed).collect(), key=lambda r: r["first_doc"])
    bases = np.cumsum([0, *(r["tokens"] for r in parts)]).tolist()
    return spark.createDataFrame(
        [(*r, base) for r, base in zip(parts, bases)],
        "path string, first_doc bigint, documents bigint, tokens bigint, width int, base bigint",
    )


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document of the written parts: where it starts, its length and a checksum of its ids.

    The files are memory-mapped and read a few million ids at a time.
    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches):
        for part in (row for batch in batches for row in batch.to_pylist()):
            with open_input(f"{part['path']}.offsets") as file:
                places = np.frombuffer(file.read(), "<u8").astype(np.int64)
            with open_input(f"{part['path']}.docs") as file:
                keys = np.frombuffer(file.read(), "<i8")
            width = part["width"]
            with open_input(f"{part['path']}.ids") as file:
                cuts = np.flatnonzero(np.diff(places[:-1] // READ_TOKENS)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                    block = file.read_at(int(places[b] - places[a]) * width, int(places[a]) * width)
                    ids = np.frombuffer(block, f"<u{width}").astype("<u4")
                    local = places[a:b + 1] - places[a]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[a:b]), pa.array(part["base"] + places[a:b]), pa.array(np.diff(local)),
                        pa.array([zlib.crc32(ids[x:y]) for x, y in zip(local[:-1], local[1:])], pa.int64()),
                    ], schema=schema)

    spread = parts.repartition(max(1, parts.count()))
    return map_arrow(spread, read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
