"""Small documents with odd rows, and the tokenizers' folder."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, start int, ids string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty and blank texts, a null id, repeated rows, a very long text, and columns named like results."""
    long_text = " ".join(f"word{i % 977} {i}" for i in range(20_000))
    texts = [(1, None), (2, ""), (3, " \n "), (4, "a  b "), (5, "one two three four five six"), (5, "one two three four five six"), (None, "no id here"), (6, long_text), (7, "</s> <|endoftext|> ▁x́ ﬁ")]
    return spark.createDataFrame([(i, t, 9, "x") for i, t in texts], SCHEMA)
