import random

from searchlink.llm.url_rules import Cascade, judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x", "block"), ("b.a.org", "/x/y", "allow"), ("net", "", "block")]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [(-len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_a_scan_of_all_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://ORG/", "https://B.A.org/x/yz?q=/x#f", "ftp://a.org/xx", "http://a.org", "http://xa.org/x", "http://b.net",
            "http://net?x", "x://y://a.org/x", "http://a.org/" + "x" * 50_000, "http://" + "b." * 3000 + "a.org/x", "http://a.org/x", "http://a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), "page_id").collect()
    assert {r.page_id: tuple(r)[1:] for r in out} == {i: expected(u) for i, u in enumerate(urls)}


def test_cascade_is_exact_for_the_corpus(spark):
    rng = random.Random(1)
    universe = [f"host{rng.randrange(10**9)}.org/" for _ in range(4000)]
    listed = set(universe[:300])
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = Cascade("f", table(listed), table(universe))
    assert len(cascade.levels) > 1
    asked = cascade.beside(table(universe))
    assert {r[0] for r in asked.where(cascade.holds(asked["key"])).select("key").collect()} == listed


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), "page_id").collect()] == ["allow"]
    assert judge_urls(pages.limit(0), rules, "page_id").collect() == []
