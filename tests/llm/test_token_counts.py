import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlink.llm.jobs import token_counts
from searchlink.llm.token_counts import TokenCounter, count_merged, count_tokens, read_tokenizer, whole_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_public_library(path, library):
    vocabulary, merges, specials = read_tokenizer(path)
    counter = TokenCounter(whole_tokens(vocabulary, merges), merges, specials, most_pieces=300)
    rng = random.Random(3)
    texts = ["", " ", "a" * 5001, "ab" * 900, "don't we'll", "x  <|endoftext|>  y<|endoftext|>", "<|endoftext", "日本語🎉é́" * 9, "\x1c \x85 x\xa0y ²½", " \n\n  x \t"]
    texts += ["".join(rng.choice("abcdest inrou'.,\n") for _ in range(300)) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 127), rng.randrange(160, 0xD7FF)])) for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert counter.count(text) == library(text), text


def test_pairs_merge_by_rank_then_from_the_left():
    # A made-up vocabulary in which a merge creates a pair of a lower rank than its own.
    merges = {(b"b", b"ab"): 0, (b"a", b"b"): 1, (b"ab", b"ab"): 2, (b"b", b"c"): 3, (b"a", b"bc"): 4}
    assert [count_merged(p, merges) for p in (b"", b"a", b"ab", b"bab", b"abab", b"babab")] == [0, 1, 1, 1, 1, 2]
    # "abc" is in the vocabulary, yet "ab" merges first and leaves two tokens.
    assert whole_tokens([b"abc", b"bab", b"a", b"\xff"], merges) == ["bab", "a"]


def test_odd_rows_and_empty_table(odd_docs, no_docs, path, library):
    extra = odd_docs.withColumns({"n_tokens": F.lit(-1), "c0": F.lit("x")})
    rows = count_tokens(extra, path, "doc_id", "text", "c0").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), library(r.text or "")) and r.c0 == "x"
    assert count_tokens(no_docs, path, "doc_id").collect() == []


def test_every_document_is_counted(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: r for r in token_counts(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        n = library(text)
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (len(text.encode()), n, n > 512)
