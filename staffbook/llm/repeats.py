"""Remove text that an earlier document already has, to the byte.

A byte goes if some string of ``length`` bytes that covers it also stands in a
document with a smaller id. Strings are compared in the neighbourhood of anchors:
of the pieces of 40 % of its length, the one with the smallest hash is an
anchor, so equal strings have equal anchors wherever they stand. Only anchors of
two or more documents are looked at further. The bytes before and after them are
sorted by suffix arrays, one in each direction, and neighbours in the arrays show
how far two documents agree around an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.batches import ranges, slices, texts, unique_texts
from staffbook.llm.suffixes import suffix_array
from staffbook.llm.workers import map_arrow

SCAN_BYTES = 1 << 20
# The share of a string that an anchor takes up: shorter ones are fewer, but more texts share them by chance.
ANCHOR_SHARE = 0.4
BLOCK_ROWS = 20_000
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _reach(values: np.ndarray, width: int, pick, back: bool) -> np.ndarray:
    """``pick`` (minimum or maximum) over each value and the ``width - 1`` after it, or before it."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        if back:
            out[step:] = pick(out[step:], out[:-step].copy())
        else:
            out[:-step] = pick(out[:-step], out[step:].copy())
        done += step
    return out


def anchors(raw: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts: their hashes, texts and places, and all bytes one after another."""
    size = int(length * ANCHOR_SHARE)
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(t) for t in raw], np.int64)
    owner = np.repeat(np.arange(len(raw)), sizes)
    if len(data) < length:
        return np.empty(0, np.int64), owner[:0], np.empty(0, np.int64), data
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    # Hashes of 1, 2, 4, ... bytes make up the hash of ``size`` bytes.
    part, whole, hashed, span = (data + np.uint64(1)) * _MIX, None, 0, 1
    while hashed < size:
        if size & span:
            if whole is None:
                whole = part.copy()
            else:
                whole = whole * np.uint64(pow(int(_MIX), span, 1 << 64))
                whole[:-hashed] += part[hashed:]
            hashed += span
        longer = part * np.uint64(pow(int(_MIX), span, 1 << 64) | 1)
        longer[:-span] += part[span:]
        part, span = longer, span * 2
        if span > len(data):
            break
    whole ^= whole >> np.uint64(32)
    whole *= _MIX
    whole ^= whole >> np.uint64(29)
    width = length - size + 1
    least = np.where(left >= length, _reach(whole, width, np.minimum, False), np.uint64(0))
    at = np.flatnonzero((whole <= _reach(least, width, np.maximum, True)) & (left >= size))
    return whole[at].view(np.int64), owner[at], at, data


def _strings(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of bytes as binary strings of equal length."""
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])


def _classes(anchor: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows agree in their anchor and the first ``d`` bytes, for every ``d``: classes by ``d`` and string, and each row's string."""
    n, width = sides.shape
    keys = np.concatenate([anchor.astype(">i8").view(np.uint8).reshape(n, 8), sides], 1)
    coded = _strings(keys).dictionary_encode()
    distinct = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8).reshape(-1, width + 8)
    _, named, times = np.unique(distinct[:, :8].copy().view(">i8")[:, 0], return_inverse=True, return_counts=True)
    # A string that its anchor always has is a class of its own; only the others need sorting.
    many = np.flatnonzero(times[named] > 1)
    classes = np.zeros((width + 1, len(distinct)), np.int64)
    classes[:, times[named] == 1] = np.arange(len(many), len(distinct))
    if not len(many):
        return classes, coded.indices.to_numpy(zero_copy_only=False)
    # Seven bytes make a symbol; a string begins with its anchor, above all other symbols.
    words = -(-width // 7)
    packed = np.zeros((len(many), words * 7), np.uint8)
    packed[:, :width] = distinct[many, 8:]
    packed = np.pad(packed.reshape(-1, words, 7), ((0, 0), (0, 0), (1, 0)))
    symbols = np.empty((len(many), words + 1), np.int64)
    symbols[:, 0] = (1 << 56) + named[many]
    symbols[:, 1:] = packed.reshape(-1, 8).copy().view(">i8").reshape(-1, words)
    order = np.array(suffix_array(symbols.reshape(-1).tolist()))
    order = many[order[order % (words + 1) == 0] // (words + 1)]
    there = distinct[order]
    differ = np.concatenate([there[1:] != there[:-1], np.ones((len(order) - 1, 1), bool)], 1).argmax(axis=1) - 8
    for d in range(width + 1):
        classes[d, order[1:]] = np.cumsum(differ < d)
    return classes, coded.indices.to_numpy(zero_copy_only=False)


def repeated_runs(anchor: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray,
                  n_before: np.ndarray, n_after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges covered by strings that a smaller id has around the same anchor: rows, starts and ends from the anchor.

    ``before`` holds the bytes before each anchor, nearest first, and ``after``
    those behind the anchor itself; ``n_before`` and ``n_after`` say how
    many of them belong to the text.
    """
    width = before.shape[1]
    (left, left_of), (right, right_of) = _classes(anchor, before), _classes(anchor, after)
    repeated = np.zeros((len(ids), width + 3), np.int8)
    for d in range(width + 1):
        rows = np.flatnonzero((n_before >= d) & (n_after >= width - d))
        if len(rows):
            key = left[d, left_of[rows]] * (right.shape[1] + 1) + right[width - d, right_of[rows]]
            _, same = np.unique(key, return_inverse=True)
            first = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, same, ids[rows])
            repeated[rows, d + 1] = first[same] < ids[rows]
    row, edge = np.nonzero(np.diff(repeated, axis=1))
    row, low, high = row[::2], edge[::2], edge[1::2] - 1
    return row, -high, length - low


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in the order of their starts, with those that overlap or touch made one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(new[1:], True)[:len(start)]]


def _listed(values: np.ndarray, owner: np.ndarray, kind: pa.DataType) -> tuple[np.ndarray, pa.Array]:
    """Values gathered in a list for each owner; equal owners must stand together."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[first], pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)), pa.int32()), pa.array(values, kind))


def remove_repeats(documents: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated strings of ``length`` bytes (even, 8 or more) out of all documents but the first that has them.

    Texts are taken as UTF-8 bytes, a null as no bytes. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (maximal runs of removed bytes as ``[start, end)``)
    and ``kept``, the remaining bytes. Strings are judged on the given texts, not
    on what is left of them. Repeats within one document stay. Of rows that
    repeat an id, the one with the greatest text counts; rows without an id are left out.
    """
    size = int(length * ANCHOR_SHARE)
    width = length - size
    known = unique_texts(documents, key, text)

    def mark(batches):
        schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("shared", pa.list_(pa.int64()))])
        for batch in slices(batches, "text", SCAN_BYTES):
            hashes, owner, _, _ = anchors([t.encode("utf-8") for t in texts(batch, "text")], length)
            # Once for each text and anchor, by anchor.
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[new], owner[new]
            first = np.ones(len(hashes), bool)
            first[1:] = hashes[1:] != hashes[:-1]
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[first]), ids.take(pa.array(owner[first])), pa.nulls(int(first.sum()), schema.field("shared").type)],
                schema=schema)
            # Anchors that two texts of this batch have need no further search.
            known = ~first
            known[:-1] |= ~first[1:]
            hashes, owner = hashes[known], owner[known]
            order = np.argsort(owner, kind="stable")
            owners, lists = _listed(hashes[order], owner[order], pa.int64())
            ids = ids.take(pa.array(owners))
            yield pa.RecordBatch.from_arrays([ids, ids, lists], schema=schema)

    # Whole copies need no search: every string of theirs stands in the first of them.
    first = known.groupBy(F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id")
    originals = known.join(first, "id")
    same = Window.partitionBy("anchor")
    wanted = (
        map_arrow(originals, mark, "anchor bigint, id bigint, shared array<bigint>")
        .withColumn("low", F.min("id").over(same)).withColumn("high", F.max("id").over(same))
        .filter("low < high or shared is not null")
        .groupBy("id").agg(F.flatten(F.collect_list(F.coalesce("shared", F.array("anchor")))).alias("anchors"))
    )

    def surround(batches):
        schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("at", pa.list_(pa.int32())), ("around", pa.binary())])
        for batch in slices(batches, "text", SCAN_BYTES):
            raw = [t.encode("utf-8") for t in texts(batch, "text")]
            hashes, owner, at, data = anchors(raw, length)
            lists = batch.column("anchors")
            offsets = lists.offsets.to_numpy()
            of = np.repeat(np.arange(len(raw)), np.diff(offsets))
            wanted = _mixed(of, lists.flatten().to_numpy())
            rows = np.flatnonzero(np.isin(_mixed(owner, hashes), wanted))
            if not len(rows):
                continue
            hashes, owner, at = hashes[rows], owner[rows], at[rows]
            ends = np.cumsum([len(t) for t in raw])
            starts = ends - np.array([len(t) for t in raw])
            n_before = np.minimum(at - starts[owner], width)
            n_after = np.minimum(ends[owner] - at - size, width)
            step = np.arange(width)
            before = np.where(step < n_before[:, None], data[np.maximum(at[:, None] - 1 - step, 0)], 0)
            after = np.where(step < n_after[:, None], data[np.minimum(at[:, None] + size + step, len(data) - 1)], 0)
            around = np.concatenate(
                [hashes.view(np.uint8).reshape(-1, 8), before, after, n_before[:, None], n_after[:, None]], 1).astype(np.uint8)
            coded = _strings(around).dictionary_encode()
            code = coded.indices.to_numpy(zero_copy_only=False)
            ids = batch.column("id").to_numpy()
            first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(first, code, ids[owner])
            # The first text with these surroundings is compared with others elsewhere.
            is_first = first[code] == ids[owner]
            rows = np.flatnonzero(is_first)[np.argsort(code[is_first], kind="stable")]
            codes, places = _listed((at - starts[owner])[rows], code[rows], pa.int32())
            heads = rows[np.flatnonzero(np.diff(code[rows], prepend=-1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[heads]), pa.array(first[codes]), places, _strings(around[heads, 8:]).cast(pa.binary())],
                schema=schema)
            # In the others, every string around the anchor is a repeat. Texts stand one byte apart here.
            low, high = np.maximum(width - n_after, 0), n_before
            rest = np.flatnonzero(~is_first & (low <= high))
            begin, end = _merged((at - high + owner)[rest], (at - low + length + owner)[rest])
            of = np.searchsorted(starts + np.arange(len(raw)), begin, side="right") - 1
            edges = (np.stack([begin, end], 1) - (starts + np.arange(len(raw)))[of][:, None]).reshape(-1)
            owners, lists = _listed(edges, np.repeat(of, 2), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owners]), pa.array(ids[owners]), lists, pa.nulls(len(owners), pa.binary())], schema=schema)

    contexts = map_arrow(
        originals.join(wanted, "id"), surround, "anchor bigint, id bigint, at array<int>, around binary")

    def compare(batches):
        schema = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> pa.RecordBatch:
            # Rows without surroundings hold ranges that are settled already.
            known = pc.is_null(table["around"])
            done, table = table.filter(known), table.filter(pc.invert(known))
            edges = pc.list_flatten(done["at"]).to_numpy().reshape(-1, 2)
            of = done["id"].to_numpy()[pc.list_parent_indices(done["at"]).to_numpy()[::2]]
            if table.num_rows:
                anchor, ids = table["anchor"].to_numpy(), table["id"].to_numpy()
                around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(-1, 2 * width + 2)
                n_before, n_after = around[:, -2:].T.astype(np.int64)
                row, start, end = repeated_runs(
                    anchor, ids, around[:, :width], around[:, width:2 * width], n_before, n_after, length)
                # Each range once for every place where the text has these surroundings.
                number = pc.list_value_length(table["at"]).to_numpy()
                at = pc.list_flatten(table["at"]).to_numpy()[ranges((np.cumsum(number) - number)[row], number[row])]
                found = np.stack([at + np.repeat(start, number[row]), at + np.repeat(end, number[row])], 1)
                edges, of = np.concatenate([edges, found]), np.concatenate([of, np.repeat(ids[row], number[row])])
            return pa.RecordBatch.from_arrays(
                [pa.array(of), pa.array(edges[:, 0], pa.int32()), pa.array(edges[:, 1], pa.int32())], schema=schema)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    runs = map_arrow(
        contexts.repartition("anchor").sortWithinPartitions("anchor"), compare, "id bigint, start int, end int"
    ).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches):
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", span), ("kept", pa.binary())])
        for batch in slices(batches, "text"):
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("runs", "original"))
            for t, found, original in zip(texts(batch, "text"), *columns):
                raw, removed, kept, last = t.encode("utf-8"), [], [], 0
                if not original and len(raw) >= length:
                    found = [{"start": 0, "end": len(raw)}]
                for run in sorted(found or (), key=lambda r: r["start"]):
                    if removed and run["start"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], run["end"])
                    else:
                        removed.append(run)
                for run in removed:
                    kept.append(raw[last:run["start"]])
                    last = run["end"]
                rows.append((len(raw), removed, b"".join([*kept, raw[last:]])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])]], schema=schema)

    original = first.withColumn("original", F.lit(True))
    return map_arrow(known.join(original, "id", "left").join(runs, "id", "left"), cut,
                     "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")


def _mixed(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a text and an anchor; a rare clash only brings in an anchor that is not shared."""
    return hashes.view(np.uint64) ^ (owner.astype(np.uint64) + np.uint64(1)) * _MIX
