"""Small document tables made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, root string, words long, row string, found string, kept string, target string, host_rate string, copies string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source); two more columns have names that the jobs use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own", 7, *["own"] * 6) for i, t, s in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids, texts and sources, an empty text, a very long one, and repeated rows."""
    long = " ".join(f"w{k % 5003}" for k in range(60_000))
    return [(1, None, "a"), (2, "", None), (3, long, "a"), (None, "no id here", "b"), (4, "twice", "b"), (4, "twice", "b")]
