"""Small document tables with odd rows, shared by the corpus tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _found string, part int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, a null id, and columns named like the operators' own."""
    rows = [
        (1, "The cat sat on the mat, and the dog lay by the door of the old house.", "en", "a", 1, "x", 1),
        (1, "The cat sat on the mat, and the dog lay by the door of the old house.", "en", "a", 1, "x", 1),
        (2, None, None, None, None, None, None),
        (3, "", "en", "b", 0, "", 0),
        (4, "word " * 300_000, None, "b", 5, "x", 2),
        (5, "12 ... !?", "de", None, 9, None, 3),
        (None, "Ein Hund und eine Katze", "de", "c", 3, None, 4),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
