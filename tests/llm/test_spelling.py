import random
import re
from collections import Counter

from pyspark.sql import functions as F

from searchlink.llm.spelling import group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def brute_force(texts, least_length=6, least_uses=5, ratio=5):
    lower = {c: c + 32 for c in range(65, 91)}
    uses = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in uses.items() if len(w) >= least_length and n >= least_uses}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= ratio * n else None for w, n in words.items()}
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def made_up_texts(rng, n):
    # Made-up words with typing errors: chains of variants, ties, anagrams, accents and capitals.
    stems = ["caravan", "caravane", "Überfahrt", "garden", "danger", "gander", "étééété", "x" * 5000, "lantern"]
    texts = []
    for _ in range(n):
        word = rng.choice(stems)
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            at = rng.randrange(min(len(word), 8))
            word = word[:at] + rng.choice(["", "a", "é", "éà"]) + word[at + rng.choice([0, 1]) :]
        texts.append(f"{word}, {word.upper()} und {word}!")
    return texts


def test_groups_equal_brute_force(spark):
    texts = [*made_up_texts(random.Random(1), 1500), None, "", " - ", "short words are not of use", "caravan " * 3000]
    want = brute_force(texts)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"n": F.lit(1), "word": F.lit("a")})
    assert {root for _, _, root, *_ in want} != {w for w, *_ in want} and len(want) > 30
    for block in (2048, 7):
        got = group_spellings(docs.repartition(3), block=block).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_of_forms_lead_to_one_root(spark):
    uses = {"station": 700, "statio": 0, "stationn": 130, "stationnn": 25, "stationnnn": 5, "stadion": 140}
    rows = [(" ".join([w] * n),) for w, n in uses.items()]
    got = {r.word: (r.form, r.root) for r in group_spellings(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {"station": (None, "station"), "stationn": ("station", "station"), "stationnn": ("stationn", "station"),
                   "stationnnn": ("stationnn", "station"), "stadion": ("station", "station")}


def test_no_words(no_docs):
    assert group_spellings(no_docs).collect() == []
