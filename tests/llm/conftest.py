import pytest

DOCS = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows for the tests: nulls, empty and long texts, repeated rows and a column named like a result."""
    line = "Seven words stand in this plain line."
    rows = [
        (1, None, "en", "x"), (2, "", "en", "x"), (3, " \n\t ", None, "x"), (4, line, "en", "x"), (4, line, "en", "x"),
        (5, f"{line}\nAnother line that nobody else has written.", "de", None), (None, line, "xx", "x"),
        (6, "word " * 60_000, "en", "x"), (7, "a\x00b é 😀 日本", "fr", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
