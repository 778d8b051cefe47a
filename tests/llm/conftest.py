"""Small tables for the document operators. All texts are made up for these tests."""

from __future__ import annotations

import pytest

from paylens.llm.token_ids import tokenizer_file

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 3",
    "One  two\nthree\n\nthree\n",
    "Größe été mañana 日本語 it's <|endoftext|> don't",
    "the same words again and again " * 40,
    "the same words again and again " * 40,
    "word " * 30000,
]
DOCS = "doc_id long, text string, score string, secrets int, size double"


@pytest.fixture
def odd(spark):
    """Null, empty, very long, repeated and multilingual texts, with columns named like the operators' own."""
    rows = [(i, text, "x", 1, 0.5) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture
def word_vocabulary() -> str:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture
def byte_vocabulary() -> str:
    return tokenizer_file("byte_bpe_50k.json")
