import random

from searchlink.llm.quality import judge_quality, repeated_words, text_statistics


def brute_repeated(words, n=5):
    runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len({i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(n)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for size in (0, 3, 5, 6, 30, 60):
        for _ in range(20):
            words = [rng.choice("ab") for _ in range(size)]
            assert repeated_words(words) == brute_repeated(words)


def test_statistics_of_a_small_text():
    n_words, chars, symbols, dup_lines, *_ = text_statistics("a #b\n\na #b\nc|d ***\n \n \n")
    assert (n_words, chars, symbols, dup_lines) == (6, 12, 6, 1)


def test_limits_follow_the_source(spark):
    # Source "tables" is full of symbols by nature, source "prose" is not.
    rng = random.Random(2)
    text = lambda mark: " ".join(f"{rng.randrange(10**6)}{mark}" for _ in range(40))
    rows = [(i, text("|"), "en", "tables") for i in range(150)] + [(i, text(""), "en", "prose") for i in range(150, 300)]
    docs = spark.createDataFrame([*rows, (999, text("|"), "en", "prose")], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, "doc_id").collect()}
    assert not kept.pop(999)
    assert all(kept.values())


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = judge_quality(odd_docs, "doc_id").collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[3].n_words == by_id[4].n_words == by_id[5].n_words == 0 and by_id[3].base_failed
    assert by_id[6].n_repeat_words == 40_000 and not by_id[6].kept
    assert by_id[1].kept and by_id[None].kept
    assert judge_quality(no_docs, "doc_id").collect() == []
