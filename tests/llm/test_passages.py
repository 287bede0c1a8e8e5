import random

from searchlink.llm.passages import remove_repeated_passages


def prose(rng, sentences):
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(4, 30))) + "." for _ in range(sentences))


def test_only_the_first_copy_of_a_passage_stays(spark):
    rng = random.Random(4)
    passage = prose(rng, 6)
    own = {i: (prose(rng, 5), prose(rng, 5)) for i in range(30)}
    rows = [(i, f"{a}\n{passage}\n{b}", i * 2) for i, (a, b) in own.items()] + [(99, prose(rng, 9), 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, at long").repartition(4)
    out = {r.doc_id: r for r in remove_repeated_passages(table).collect()}
    assert out[0].text == rows[0][1] and out[99].text == rows[-1][1]
    for i, (a, b) in own.items():
        assert out[i].text.split() == (f"{a} {passage} {b}" if i == 0 else f"{a} {b}").split()
        assert out[i].at == i * 2


def test_a_passage_of_one_long_sentence_goes_as_well(spark):
    rng = random.Random(6)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + "."
    rows = [(i, f"{prose(rng, 3)} {passage} {prose(rng, 3)}") for i in (3, 1)]
    out = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert passage in out[1] and passage not in out[3]


def test_a_passage_within_a_longer_sentence_goes_wherever_it_starts(spark):
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [some(50) for _ in range(20)]
    own = {(i, offset): (some(offset), some(9 + offset % 5)) for i in range(20) for offset in range(13)}
    rows = [(100 * offset + i, " ".join([*a, *passages[i], *b]) + ".") for (i, offset), (a, b) in own.items()]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (i, offset), (a, b) in own.items():
        r = out[100 * offset + i]
        if offset == 0:
            assert r.removed_words == 0
        else:
            assert 26 <= r.removed_words <= 50
            assert r.text.startswith(" ".join(a)) and r.text.endswith(" ".join(b) + ".")


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    before, after = ({(r.doc_id, r.text) for r in t.collect()} for t in (odd_docs, remove_repeated_passages(odd_docs).drop("removed_words")))
    assert {x for x in before if x[0] not in (2, 6)} <= after
    assert dict(after)[6].split() != [] and len(dict(after)[6]) < 1000  # repeats itself
    assert remove_repeated_passages(no_docs).collect() == []
