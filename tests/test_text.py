"""Cleaning and match-term derivation on small hand-made rows."""

from pyspark.sql import functions as F

from searchlink.functions.text import clean_text, flatten_paragraphs, link_terms, plural_stem, positioned_terms


def test_clean_text(spark):
    # Titles made up for the test.
    cases = [
        ("New_York_City", "New York City"),
        ("São_Paulo_(city)", "So Paulo city"),
        ("Coca-Cola", "CocaCola"),
        ("C++", "C"),
        ("!!!", ""),
        (None, None),
        ("a\tb  c", "a\tb  c"),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    got = df.select(clean_text("raw").alias("c"), "want").collect()
    assert all(r.c == r.want for r in got)


def test_flatten_paragraphs(spark):
    df = spark.createDataFrame(
        [(1, ["a_b.", "c"]), (2, ["a", None, "b"]), (3, []), (4, None)], "id int, p array<string>"
    )
    got = {r.id: r.body for r in df.select("id", flatten_paragraphs("p").alias("body")).collect()}
    assert got == {1: "a b c", 2: "a b", 3: "", 4: None}


def test_link_terms(spark):
    cases = [
        ("New York", ["York"]),
        ("St. Louis", ["Louis"]),
        ("Winston-Salem", ["WinstonSalem"]),
        ("San_Jose", ["SanJose"]),
        ("Walla Walla", ["Walla", "Walla"]),
        ("Rye", []),
        ("Ely.", []),
        ("", []),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "name string, want array<string>")
    for r in df.select(link_terms("name").alias("t"), "want").collect():
        assert r.t == r.want


def test_link_terms_lower_without_stop_words(spark):
    df = spark.createDataFrame([("With This Lake Town",)], "name string")
    got = df.select(link_terms("name", lower=True, stop_words=["this", "with"]).alias("t")).first().t
    assert got == ["lake", "town"]


def test_positions_count_stop_words(spark):
    df = spark.createDataFrame([("Fox of the red fox",)], "t string")
    got = df.select(positioned_terms("t").alias("x")).first().x
    assert [(x.term, x.pos) for x in got] == [("fox", 0), ("red", 3), ("fox", 4)]


def test_plural_stem(spark):
    cases = [("ponies", "pony"), ("aies", "aie"), ("boxes", "boxe"), ("toes", "toe"), ("flies", "fly"), ("trees", "tree"),
             ("cats", "cat"), ("glass", "glass"), ("status", "status"), ("dog", "dog")]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(plural_stem("t").alias("s"), "want").collect():
        assert r.s == r.want
