"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int,
                    key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """About ``max_rows`` labelled texts of at most about ``max_bytes`` in all, in the order of their ids.

    The sample is drawn by a hash of the id, so a rerun draws the same rows.
    Only the drawn ids are joined to the documents, whose texts are not
    shuffled. Rows without id, label or text are passed over.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).dropna().distinct()
    rows = known.count()
    if not rows:
        return []
    share = min(1.0, max_rows / rows)
    while True:
        chosen = known.filter(F.pmod(F.xxhash64("_key"), F.lit(1 << 32)) < int(share * (1 << 32)))
        found = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text")).filter("_text is not null").join(
            F.broadcast(chosen), F.col("_id") == F.col("_key"))
        size = found.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
        if size <= max_bytes:
            return [(r["_text"], r["_label"]) for r in sorted(found.select("_key", "_text", "_label").collect())]
        share *= 0.9 * max_bytes / size
