"""The folder of the public tokenizers comes from ``TOKENIZER_DIR``."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty texts, copies, long texts and columns with clashing names."""
    passage = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [
        (1, f"First things. {passage} and more.", "x"), (2, None, None), (3, "", "y"), (4, "", "y"),
        (5, f"Another start, {passage.upper()}!", "x"), (6, f"Same bytes: {passage} at the end", None),
        (7, f"First things. {passage} and more.", "x"), (8, "word " * 30_000, "x"), (9, "Straße\n\n  мир 漢字 \t", None),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")
