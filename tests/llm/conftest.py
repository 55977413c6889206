"""Odd texts, all made up for the tests, as rows with ids that repeat and a column that clashes."""

from __future__ import annotations

import pytest

WORDS = [f"w{i * 7919 % 10007}x" for i in range(4000)]
BASE = " ".join(WORDS[:120]) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [None, "", " \n\t", "A", "Hello, World!", BASE, BASE, BASE.replace("w0x", "other"), " ".join(WORDS), "ÉTÉ été ß", "x\ny\nx", None]
    rows = [(i % 9, text, "en", 1) for i, text in enumerate(texts)] + [(None, BASE, None, 1), (5, BASE, "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
