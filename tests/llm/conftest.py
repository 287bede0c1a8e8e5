import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts with the awkward cases every operator has to take: nulls in any column, empty,
# blank and very long texts, ties, exact repeats, repeated ids, other scripts.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today.", "en", "a", 3),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today.", "en", "a", 3),
    (3, None, "en", "a", None),
    (4, "", None, None, 0),
    (5, " \t\n ", "fr", "b", 4),
    (6, "word " * 40_000, "en", "a", 200_000),
    (7, "日本語のテキスト。🎉 été", "ja", None, 9),
    (None, "A row without an id, but with words enough to be judged like all the others here.", "en", "b", 5),
    (8, "twice", "en", "b", 5),
    (8, "twice", "en", "b", 5),
    (9, "x" * 70_000, "en", "b", 70_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
