"""Prepare a text corpus for training: filter, deduplicate, clean and pack it.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one returns the places of their token pieces in
training sequences. Between stages the documents are written as Parquet to the
shared folder, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffbook.llm import decontaminate, packing, quality, queries, secrets, simhash
from staffbook.llm.batches import read_table
from staffbook.llm.store import fresh_folder, remove_folder


def _with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted anew, after their texts have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject; all of them if the labels are all of one kind."""
    model = quality.fit_quality(queries.fit_sample(docs, sf_dir, "quality", 5, 0))
    if not model.fitted:
        return docs
    return quality.score_texts(docs, model).filter("score >= 0.3").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may be missing or repeated: every row has a number of its own here. Rows
    without an id come last in their group, and the number decides between equal ids.
    """
    # Written once, so that the numbers stay the same however often the rows are read.
    folder = fresh_folder(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicates(numbered, shingle=4, radius=4, key="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min_by("_row", order).alias("_row")).select("_row")
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def no_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _with_length(decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"), n=10))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _with_length(secrets.redact(docs, secrets.learn_formats(docs)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    pieces = packing.token_pieces(docs, queries.tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.pack(pieces, capacity=4096)


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_test_passages),
    ("secret scan", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents below ``sf_dir`` and return the last one's result.

    What a stage wrote is removed once the next one has written its own.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(f"{folder}/{number - 1}")
    return docs
