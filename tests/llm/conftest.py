import pytest

COLUMNS = "doc_id long, text string, source string, keep_id string, component_id string, _u string, row string, score string"
LONG = "Lange Wörter und mehr " * 20_000 + "x" * 50_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with NULLs, empty and very long texts, ties, repeats, and columns named like those that operators add."""
    extra = ("k", "c", "u", "r", "s")
    rows = [
        (1, "one two three four five", "a", *extra),
        (1, "one two three four five", "a", *extra),
        (2, "one  two\tthree four\nfive", "a", *extra),
        (3, "", "b", *extra),
        (4, None, "b", *extra),
        (5, " \n ", None, *extra),
        (6, LONG, "b", *extra),
        (7, LONG, None, *extra),
        (8, "Ünïcode 漢字 😀 <|endoftext|> end", "c", *extra),
        (8, "another text under the same id", "c", *extra),
        (None, "one two three four five", None, *extra),
        (None, None, None, None, None, None, None, None),
        (9, "AKIA secret= 'word'", "c", *extra),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
