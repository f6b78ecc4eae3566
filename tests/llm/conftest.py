import pytest

ODD_TEXTS = [
    (1, "One two three four five six seven eight nine ten."),
    (1, "One two three four five six seven eight nine ten."),
    (None, "no id here"),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "x" * 30_000),
    (6, "word " * 30_000),
    (7, "ñandú ça va 日本語 👍🏽 é"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, repeated rows, very long texts, and columns named like results."""
    rows = [(i, t, "en", "s", 1, 0.5, "x", True) for i, t in ODD_TEXTS]
    ddl = "doc_id long, text string, lang string, source string, n_words long, score double, items string, kept boolean"
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
