"""Near-duplicate documents by SimHash fingerprints and trees over Hamming distance.

Fingerprints within ``r`` bits of each other agree in two of ``r + 2`` blocks of
bits, whichever bits differ. Each distinct fingerprint is therefore dealt to one
shard per pair of blocks, by the bits in them. A shard's fingerprints form a
BK-tree, in which a node's children are keyed by their distance to it, and a
search follows only the edges that can lead to fingerprints within the radius.
Shards grow with the corpus, so their trees are built where the shuffle brings
them and are not broadcast. Shards of more than ``SHARD`` fingerprints are split
into parts, and every two parts meet in one task of their own.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.batches import slices, texts
from staffbook.llm.components import components
from staffbook.llm.workers import map_arrow
from staffbook.sources.workspace import shared_dir

SHARD = 20_000
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = len(words) - size + 1
    parts = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[size - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), "<u8", n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = 2 * bits.sum(axis=0, dtype=np.int32) > n
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def scan(batches):
        for batch in slices(batches, "text"):
            found = [fingerprint(t, shingle) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], schema=schema)

    chosen = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return map_arrow(chosen, scan, "doc_id bigint, fingerprint bigint")


class BKTree:
    """Unsigned fingerprints searchable by Hamming distance."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, last = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while node != last:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), last)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the fingerprints at most ``radius`` bits away, in the order they were added."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            if children:
                open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def _blocks(radius: int) -> list[int]:
    """Masks of ``radius + 2`` blocks that share out the 64 bits."""
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts[:-1], cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``doc_id`` of distinct fingerprints at most ``radius`` bits apart.

    Within a shard, links that close a ring are left out, so what comes back
    connects the same fingerprints but stays linear in their number.
    """
    pairs = [_signed(x | y) for x, y in combinations(_blocks(radius), 2)]
    dealt = distinct.select(
        "doc_id", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in pairs])).alias("pair", "bits"),
    )
    sizes = dealt.groupBy("pair", "bits").count().filter("count > 1")
    parts = F.ceil(F.col("count") / SHARD).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    shards = (
        dealt.join(sizes.select("pair", "bits", parts.alias("parts")), ["pair", "bits"])
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("pair", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
                "fingerprint", "doc_id")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def connect(values: list[int], ids: list[int]) -> list[tuple[int, int]]:
        tree, group, out = BKTree(), list(range(len(values))), []

        def top(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for i, value in enumerate(values):
            for j in tree.within(value, radius):
                a, b = top(i), top(j)
                if a != b:
                    group[max(a, b)] = min(a, b)
                    out.append((ids[i], ids[j]))
            tree.add(value)
        return out

    def search(batches):
        rest = np.empty((0, 3), np.int64)
        for last, batch in _with_last(batches):
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], 1)]) if batch is not None else rest
            cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
            ends = [*cuts.tolist(), len(rows)] if last else cuts.tolist()
            out, start = [], 0
            for end in ends:
                if end - start > 1:
                    out += connect(rows[start:end, 1].astype(np.uint64).tolist(), rows[start:end, 2].tolist())
                start = end
            rest = rows[start:]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=schema)

    together = shards.repartition("shard").sortWithinPartitions("shard", "fingerprint")
    return map_arrow(together, search, "a bigint, b bigint")


def _with_last(batches):
    """Each batch with False, then None with True."""
    for batch in batches:
        yield False, batch
    yield True, None


def near_duplicates(documents: DataFrame, shingle: int, radius: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id reachable over fingerprints at most
    ``radius`` bits apart. Texts are lower-cased (A-Z) and cut at ASCII white
    space. A null or empty text has fingerprint zero and is linked like any
    other. Rows without an id are left out, since no group could name them.
    """
    marked = fingerprints(documents.filter(F.col(key).isNotNull()), shingle, key, text)
    marked = _stored(marked)
    distinct = _stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = components(link(distinct, radius))
    named = distinct.join(roots, distinct["doc_id"] == roots["node"], "left").select(
        distinct["fingerprint"], F.coalesce("root", "doc_id").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()
