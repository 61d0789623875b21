import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, repeats, an empty and a long text, and columns with clashing names."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today"),
        (3, None), (4, ""), (None, "words without an id"), (5, "12 34 !?"), (6, "naïve café 日本語 🙂 \u0000 <|endoftext|>"),
        (7, "long " * 60_000), (8, " \t\n "),
    ]
    rows = [(i, t, "en", 0.5, t, 1) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, words string, row int")
