import pytest

DOCS = "doc_id long, text string, lang string, source string, row_key long, id string, hash int, taken int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with columns named like those that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], DOCS)

    return make
