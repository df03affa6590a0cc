"""Small document tables with odd rows, shared by the corpus operator tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int"

# Made up for the tests: nulls, white space only, repeated rows and ids, a text without spaces.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (None, "a row without an id"), (None, None), (4, "equal rows"), (4, "equal rows"),
    (5, "one id"), (5, "and two texts"), (-7, "x" * 30_000), (6, "word " * 9_000), (7, "naïve café 😀 — “quoted”"),
]


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) rows, with extra columns named like results."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, 0.5, 1) for i, t in rows], SCHEMA)

    return make
