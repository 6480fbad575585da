"""Pack token pieces of documents into training sequences of a fixed length.

How pieces are combined depends on their lengths only. A length is at most the
sequence length, so the count of pieces per length is a small table whatever
the corpus, and the plan is made on it: sequences are filled exactly wherever
one, two or three available lengths add up to the gap beside the longest piece,
as often as the counts allow, and the rest is packed by best fit. The pieces
then find their places in parallel, by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.batches import slices
from staffbook.llm.store import fresh_folder
from staffbook.llm.tokens import BATCH_BYTES, encoder
from staffbook.llm.workers import map_arrow

# Pieces of one length are ranked in so many groups, each in a task of its own.
RANK_GROUPS = 64


class Stock:
    """Numbers of pieces by length, with the available lengths and their complements as bit sets."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.counts = Counter()
        self.there = self.mirrored = 0
        for length, n in counts.items():
            self.add(length, n)

    def add(self, length: int, n: int) -> None:
        self.counts[length] += n
        bit, mirror = 1 << length, 1 << (self.capacity - length)
        if self.counts[length]:
            self.there, self.mirrored = self.there | bit, self.mirrored | mirror
        else:
            self.there, self.mirrored = self.there & ~bit, self.mirrored & ~mirror

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        return max(0, (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1) if most > 0 else 0

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available pieces of ``total`` together, the longer one as long as possible."""
        both = self.there & (self.mirrored >> (self.capacity - total)) & ((1 << total) - 1) & ~1
        a = both.bit_length() - 1
        return (a, total - a) if a > 0 and (2 * a != total or self.counts[a] > 1) else None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available pieces that fill ``gap`` exactly."""
        if self.there >> gap & 1:
            return (gap,)
        if two := self.pair(gap):
            return two
        a = self.longest(gap - 2)
        while a >= gap / 3 and a > 0:
            self.add(a, -1)
            two = self.pair(gap - a)
            self.add(a, 1)
            if two:
                return (a, *two)
            a = self.longest(a - 1)
        return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are filled so."""
    stock = Stock(counts, capacity)
    plan = []

    def take(lengths: tuple[int, ...]) -> None:
        times = min(stock.counts[x] // n for x, n in Counter(lengths).items())
        for x in lengths:
            stock.add(x, -times)
        plan.append((lengths, times))

    for length in sorted(counts, reverse=True):
        while stock.counts[length]:
            stock.add(length, -1)
            filling = stock.filling(capacity - length) if length < capacity else ()
            stock.add(length, 1)
            if filling is None:
                break
            take((length, *filling))
    while longest := stock.longest(capacity):
        lengths, gap = [], capacity
        while fitting := longest if not lengths else stock.longest(gap):
            stock.add(fitting, -1)
            lengths.append(fitting)
            gap -= fitting
        for x in lengths:
            stock.add(x, 1)
        take(tuple(lengths))
    return plan


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` into pieces.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Returns ``doc_id``, ``piece`` from 0, ``start``, ``length`` and
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches):
        with encoder(tokenizer) as encode:
            for batch in slices(batches, "text", BATCH_BYTES):
                ids, offsets = encode.encode(batch.column("text"))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                rows = [
                    (key, n, start - begin, min(capacity, end - start), zlib.crc32(ids[start:min(start + capacity, end)]))
                    for key, begin, end in zip(batch.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())
                    for n, start in enumerate(range(begin, end, capacity))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    chosen = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return map_arrow(chosen, cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int, folder: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every piece gets one place; places in a sequence follow each other without
    gaps. Lengths must lie between 1 and ``capacity``. The pieces are first
    written to ``folder`` (a new one in the shared folder by default), so that
    they are computed once. No pieces give an empty result.
    """
    spark = pieces.sparkSession
    folder = folder or fresh_folder(spark, "pieces")
    pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # At most capacity x RANK_GROUPS rows.
    found = sorted((r["length"], r["_group"], r["count"]) for r in stored.groupBy("length", "_group").count().collect())
    lengths = np.array([r[0] for r in found], np.int64)
    number = np.array([r[2] for r in found], np.int64)
    before = np.cumsum(number) - number
    first = np.searchsorted(lengths, lengths)
    groups = lengths * RANK_GROUPS + np.array([r[1] for r in found], np.int64)
    base = before - before[first] if len(found) else before
    counts = Counter()
    for length, _, n in found:
        counts[length] += n
    used, places, sequences = Counter(), [], 0
    for together, times in pack_lengths(counts, capacity):
        offset = 0
        for length in together:
            places.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    sent = spark.sparkContext.broadcast((groups, base, places))
    schema = pieces.limit(0).toArrow().schema.append(pa.field("sequence_id", pa.int64())).append(pa.field("offset", pa.int64()))

    def place(batches):
        groups, base, places = sent.value
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            group = batch.column("_group").to_numpy()
            rank = batch.column("_rank").to_numpy() - 1 + base[np.searchsorted(groups, length * RANK_GROUPS + group)]
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            added = {"sequence_id": pa.array(places[at, 2] + rank - places[at, 1]), "offset": pa.array(places[at, 3])}
            yield pa.RecordBatch.from_arrays(
                [added[f.name] if f.name in added else batch.column(f.name) for f in schema], schema=schema)

    order = [c for c in pieces.columns if c not in ("length", "doc_id", "piece")]
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", *order)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_arrow(
        stored.withColumn("_rank", F.row_number().over(within)), place, f"{fields}, sequence_id bigint, offset bigint")
