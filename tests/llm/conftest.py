import pytest


@pytest.fixture()
def docs(spark):
    """A function that makes a documents table, with a column that clashes with results' names."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), "x") for i, t, lang, source in rows], schema)

    return make
