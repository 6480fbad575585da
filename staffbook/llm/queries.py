"""The corpus operators applied to whole tables of a data-set folder.

Each function takes a session and the folder, runs one operator with its
production settings and derives a compact report per row, with digests of
the outputs that are too large to list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.llm import (
    decontaminate, filter_audit, labelled, packing, quality, repeats, revisions, secrets, shards, simhash, token_files,
    toxicity, web_archive,
)
from staffbook.llm.batches import read_table
from staffbook.llm.store import fresh_folder


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by SimHash over 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, radius=4)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test-set passages of 10 words or more in each document."""
    found = decontaminate.find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), n=10, keep=["doc_id"])
    covered = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus written as flat token-id files, and what the files hold per document."""
    parts = token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), fresh_folder(spark, "tokens"), end_id=2)
    return token_files.read_token_files(parts)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(
        read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.pack(pieces, capacity=4096)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: matches of known patterns, and strings in formats learned from them."""
    documents = read_table(spark, sf_dir, "documents")
    found = secrets.find_secrets(documents, secrets.learn_formats(documents), keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to web archives in ZIP packages, and the records read back from them."""
    return web_archive.read_archives(web_archive.write_archives(read_table(spark, sf_dir, "pages"), fresh_folder(spark, "archives")))


# Labelled documents that a classifier is fitted on, at most.
FIT_ROWS, FIT_BYTES = 15_000, 100 << 20


def fit_sample(documents: DataFrame, sf_dir: str, label: str, folds: int, held: int) -> list[tuple[str, int]]:
    """A sample of labelled documents outside the held-out fold."""
    spark = documents.sparkSession
    labels = read_table(spark, sf_dir, "labels").filter(F.crc32(F.col("doc_id").cast("string")) % folds != held)
    return labelled.labelled_sample(documents, labels, label, FIT_ROWS, FIT_BYTES)


def _scored(spark: SparkSession, sf_dir: str, model, folds: int, held: int) -> DataFrame:
    scores = quality.score_texts(read_table(spark, sf_dir, "documents"), model, keep=["doc_id"])
    return scores.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is good text; a fifth of the labels is held out for measuring."""
    sample = fit_sample(read_table(spark, sf_dir, "documents"), sf_dir, "quality", 5, 0)
    return _scored(spark, sf_dir, quality.fit_quality(sample), 5, 0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic; a quarter of the labels is held out for measuring."""
    sample = fit_sample(read_table(spark, sf_dir, "documents"), sf_dir, "toxic", 4, 2)
    return _scored(spark, sf_dir, toxicity.fit_toxicity(sample), 4, 2)


def revision_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How near each document is to a half-rewritten version of it, and to the next document."""
    return revisions.compare_revisions(read_table(spark, sf_dir, "documents"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document has."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of the filters."""
    documents = filter_audit.text_faults(read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text"))
    return filter_audit.audit_orders(filter_audit.count_masks(
        documents, read_table(spark, sf_dir, "labels"), F.coalesce("lang", F.lit(""))))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents shuffled into eight shards, with each one's place and a checksum of its text."""
    placed = shards.shuffle_into_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
