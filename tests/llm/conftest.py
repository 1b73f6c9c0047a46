import pytest


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: nulls, blanks, repeats, a very long text, and a column named like a result."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27),
            (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n ", "de", None, 3), (None, "no id here", "en", "b", 10),
            (5, long, "en", "b", len(long)), (6, "...!!!", None, "b", 6)]
    return spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, size int")
