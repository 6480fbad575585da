"""How quality filters overlap, and what each one removes in every order.

A document is known by the set of filters that it fails (its mask). In one
order of the filters it is removed at the first that it fails: the minimum,
over its filters, of their places in the order. All masks and orders together
are a min-plus product of two small matrices. Only counts per mask are needed
for it, so documents are counted first and never compared with orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffbook.llm.workers import add_columns, map_arrow

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
BLOCK = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"


def _word_counts(raw: bytes) -> tuple[int, int]:
    """The words of a text and the different ones among them, split block by block."""
    total, distinct, start = 0, set(), 0
    while start < len(raw):
        end = start + BLOCK
        while end < len(raw) and raw[end] not in WHITE_SPACE:
            end += 1
        words = raw[start:end].split()
        total += len(words)
        distinct.update(words)
        start = end
    return total, len(distinct)


def _measure(texts: list[str]) -> dict[str, list]:
    found = []
    for text in texts:
        raw = text.encode()
        words, distinct = _word_counts(raw)
        found.append((words, distinct, len(text), len(raw) - len(raw.translate(None, CAPITALS)),
                      len(raw) != len(raw.translate(None, MARKUP))))
    return dict(zip(("_words", "_distinct", "_chars", "_capitals", "_markup"), zip(*found)))


def text_faults(documents: DataFrame, text: str = "text", min_words: int = 200, min_distinct: int = 50,
                max_capitals: int = 3) -> DataFrame:
    """The documents without their text, with one column for each filter that tells whether they fail it.

    ``short``: fewer than ``min_words`` words. ``repetitive``: under
    ``min_distinct`` percent different words. ``shouting``: over ``max_capitals``
    percent capitals A to Z. ``markup``: any of ``#$%&*|``. ``digest`` is the
    text's SHA-256, for finding copies. A null text counts as empty.
    """
    measured = add_columns(
        documents.withColumn("digest", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))), text,
        "_words bigint, _distinct bigint, _chars bigint, _capitals bigint, _markup boolean",
        lambda: _measure, keep=[c for c in documents.columns if c != text] + ["digest"])
    return measured.withColumns({
        "short": F.col("_words") < min_words,
        "repetitive": 100 * F.col("_distinct") < min_distinct * F.col("_words"),
        "shouting": 100 * F.col("_capitals") > max_capitals * F.col("_chars"),
        "markup": F.col("_markup"),
    }).drop("_words", "_distinct", "_chars", "_capitals", "_markup")


def count_masks(documents: DataFrame, labels: DataFrame, part: Column, key: str = "doc_id") -> DataFrame:
    """Documents counted by ``part``, ``mask``, ``good`` and ``toxic``; ``documents`` come from ``text_faults``.

    Bits 0 to 3 of a mask are the faults in their order there, and bit 4 is a copy:
    a smaller key has the same text, in whatever part. Rows without a key come
    after all others. Several labels of one key count as good or toxic if one is.

    Copies are counted, not joined: rows of one text that agree in all else
    shrink to one before they meet, however many there are.
    """
    known = labels.groupBy(F.col(key).alias("_key")).agg(
        F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    faults = ["short", "repetitive", "shouting", "markup"]
    mask = sum((F.col(c).cast("int") * (1 << bit) for bit, c in enumerate(faults)), F.lit(0))
    rows = documents.select(F.col(key).alias("_id"), part.alias("part"), mask.alias("mask"), "digest")
    alike = ["digest", "part", "mask", "good", "toxic"]
    by_text = (
        rows.join(known, F.col("_id") == F.col("_key"), "left")
        .select("_id", "part", "mask", "digest", F.coalesce("_good", F.lit(False)).alias("good"),
                F.coalesce("_toxic", F.lit(False)).alias("toxic"))
        .groupBy("_id", *alike).agg(F.count("*").alias("_n"))
        .withColumn("_order", F.struct(F.col("_id").isNull().alias("last"), F.col("_id").alias("id")))
        .groupBy(*alike).agg(F.sum("_n").alias("_rows"), F.min(F.struct("_order", "_n")).alias("_first"))
    )
    # Rows that have the smallest key of their text are no copies.
    least = F.min("_first._order").over(Window.partitionBy("digest"))
    kept = F.when(F.col("_first._order") == F.col("_least"), F.col("_first._n")).otherwise(0)
    split = F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), kept.alias("n")),
        F.struct((F.col("mask") + (1 << len(faults))).alias("mask"), (F.col("_rows") - kept).alias("n"))))
    return (
        by_text.withColumn("_least", least).select("part", "good", "toxic", split.alias("_s"))
        .groupBy("part", F.col("_s.mask").alias("mask"), "good", "toxic").agg(F.sum("_s.n").alias("n"))
    )


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each mask is removed in each order.

    A mask that fails nothing has step ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))))
    places = np.argsort(orders, axis=1)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    barred = np.where(fails, 0, n_filters)
    steps = np.full((len(fails), len(orders)), n_filters)
    for f in range(n_filters):
        np.minimum(steps, barred[:, f, None] + places[None, :, f], out=steps)
    return orders, steps


def audit_orders(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What every filter removes in every order, for each part.

    ``counts`` has ``part, mask, good, toxic, n``; bit i of a mask is the filter
    ``names[i]``. Returns for each part, order and step (from 1) the documents
    that are ``kept`` after it and ``removed`` by it, those that fail its filter
    but were gone already (``redundant``) or fail no other (``unique_fails``), the
    good and toxic ones removed, and ``shapley``, what its filter removes summed
    over all orders. A part has at most four counts a mask.
    """
    n, measures = len(names), ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    result = "part string, filter_order string, step int, " + ", ".join(f"{m} bigint" for m in measures)
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = removal_steps(n)
        which = np.arange(len(orders))
        fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(bool)
        labels = ["".join(names[f] for f in order) for order in orders]
        for batch in batches:
            for part, found in zip(*(c.to_pylist() for c in batch.columns)):
                # Documents, good ones and toxic ones of each mask.
                weights = np.zeros((3, 1 << n), np.int64)
                for cell in found:
                    weights[:, cell["mask"]] += cell["n"] * np.array([1, cell["good"], cell["toxic"]])
                gone = np.zeros((3, len(orders), n + 1), np.int64)
                for mask in np.flatnonzero(weights[0]):
                    gone[:, which, steps[mask]] += weights[:, mask, None]
                removed = gone[0, :, :n]
                failing = (weights[0][:, None] * fails).sum(axis=0)[orders]
                shapley = np.zeros(n, np.int64)
                np.add.at(shapley, orders, removed)
                values = [
                    weights[0].sum() - np.cumsum(removed, axis=1), removed, failing - removed,
                    weights[0][1 << orders], gone[1, :, :n], gone[2, :, :n], shapley[orders],
                ]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * orders.size, pa.string()), pa.array(np.repeat(labels, n), pa.string()),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                    *[pa.array(v.ravel()) for v in values],
                ], names=["part", "filter_order", "step", *measures])

    return map_arrow(cells, scan, result)
