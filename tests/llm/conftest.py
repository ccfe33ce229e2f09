import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def small(spark):
    """The folder of the smallest tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, or from (doc_id, text) pairs, with an extra column."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
