import os

import pytest


@pytest.fixture(scope="session")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    """Enough labelled rows to measure a classifier on held-out ones."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "web", len(t) if t is not None else None) for i, t in rows]
        return spark.createDataFrame(rows, DOCS)
    return build
