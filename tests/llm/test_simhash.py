import random
from itertools import combinations

import xxhash

from searchlink.llm.simhash import covering_sets, fingerprint, fingerprint_links, near_duplicate_groups


def test_fingerprint_equals_bit_by_bit_majority():
    text = "Some Words here, and some words THERE; some words here"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \n") == 0
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)


def test_any_shared_bytes_contain_an_index_key():
    for shared, size in ((5, 4), (5, 3), (6, 4)):
        sets = covering_sets(shared, size)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), shared))


def components(values, links):
    part = {v: v for v in values}
    root = lambda v: v if part[v] == v else root(part[v])
    for a, b in links:
        part[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(200)}
    base = rng.getrandbits(64)
    # A crowd of several hundred near copies, chains of three flipped bits, and loners.
    values |= {base ^ sum(1 << b for b in rng.sample(range(12), rng.randrange(4))) for _ in range(500)}
    chain = rng.getrandbits(64)
    for _ in range(40):
        chain ^= sum(1 << b for b in rng.sample(range(64), 3))
        values.add(chain)
    brute = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    found = fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), short=8).collect()
    links = [(r.src % 2**64, r.dst % 2**64) for r in found]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert components(values, links) == components(values, brute)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[1] == groups[2] == 1
    assert groups[3] == groups[4] == groups[5] == 3  # without words
    assert groups[None] is None and groups[8] == 8
    assert near_duplicate_groups(no_docs).collect() == []
