import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key string"


@pytest.fixture()
def documents(spark):
    """Rows of the corpus table, with an extra column whose name the operators use for themselves."""
    def make(texts, langs=None):
        return spark.createDataFrame(
            [(k, t, (langs or {}).get(k), None, len(t or ""), "k") for k, t in enumerate(texts)], DOCUMENT)
    return make
