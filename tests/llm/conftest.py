"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from made_up_text import prose

@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and a column with a clashing name."""
    long = prose(5, 40_000)
    rows = [
        (1, prose(1, 60), "en", "a", "x"), (1, prose(1, 60), "en", "a", "x"), (2, prose(1, 60) + " end", "en", None, "x"),
        (3, None, "en", "a", None), (4, "", None, "a", "x"), (5, " \t\n", "en", "a", "x"), (6, "Two words", "en", "a", "x"),
        (7, "two  WORDS", None, None, "x"), (8, long, "en", "a", "x"), (9, long + " more", "en", "b", "x"),
        (None, prose(2, 50), "en", "a", "x"), (10, "## $$ 12 !!", "de", "b", "x"), (11, prose(3, 30), "de", "b", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")
