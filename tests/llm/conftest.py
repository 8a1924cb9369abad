"""Rows that the tests of text operators share."""

import pytest

DOCUMENT = "doc_id long, text string, n_chars int, kinds string, digests string"


@pytest.fixture()
def documents(spark):
    """Makes documents from (doc_id, text) pairs, with extra columns named like internal ones."""

    def make(rows):
        return spark.createDataFrame([(i, t, len(t or ""), "k", "d") for i, t in rows], DOCUMENT)

    return make


@pytest.fixture()
def odd_rows():
    """Null and empty texts, a missing id, a repeated row, blanks only, and one very long text."""
    return [(1, None), (2, ""), (3, " \n\t"), (None, "no id here"), (4, "same row"), (4, "same row"), (5, "word " * 60_000), (6, "ünï çödé 漢字")]
