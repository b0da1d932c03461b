import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text, source) rows; the other columns follow."""
    def make(rows, extra=""):
        full = [(i, t, "en", s, None if t is None else len(t)) + ((7,) * extra.count(",")) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENT + extra)
    return make
