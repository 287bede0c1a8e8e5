import hashlib
import os
import random

import pytest
import tiktoken

from searchlink.llm.bpe import PATTERN, ByteBpe, encode_texts, read_ranks


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(path):
    ranks = {t: i for i, t in enumerate(read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_library(path, reference):
    rng = random.Random(5)
    texts = ["", "a", "a" * 3001, "ab" * 500, "  \n\n  x", "<|endoftext|> we'll", " " * 99, "aaabaaab" * 9, "日本語🎉é́" * 5, "\x1c \x85 x\xa0y ²½"]
    texts += ["".join(rng.choice("abcdest inrou'") for _ in range(200)) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF)])) for _ in range(50)) for _ in range(300)]
    bpe = ByteBpe(read_ranks(path), most_pieces=500)
    for part in range(0, len(texts), 100):  # later calls reuse or forget earlier pieces
        some = texts[part : part + 100]
        for text, ids in zip(some, bpe.encode(iter(some)), strict=True):
            assert ids.tolist() == reference.encode_ordinary(text)
            assert bpe.decode(ids) == text.encode()


def test_low_ranked_neighbours_merge_first():
    # A made-up vocabulary in which a merge creates a pair of a lower rank than its own.
    tokens = [bytes([b]) for b in range(256)] + [b"bab", b"ab", b"abab"]
    own = tiktoken.Encoding("tiny", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["abab", "babab", "bababab", "abababab", "aabbab"]
    for text, ids in zip(texts, ByteBpe(tokens).encode(iter(texts)), strict=True):
        assert ids.tolist() == own.encode_ordinary(text), text


def test_odd_rows_and_empty_table(odd_docs, no_docs, path, reference):
    rows = encode_texts(odd_docs, path, "doc_id", "text").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r.text or ""
        assert r.ids == reference.encode_ordinary(text) and r.decoded == text and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert encode_texts(no_docs, path, "doc_id").collect() == []
