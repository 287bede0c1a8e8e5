"""Token counts of whole texts without encoding them.

Most words of ordinary text are tokens of their own. Before a job starts, every string of the
vocabulary is merged once from its bytes; those that end as a single token are proven to count as
one wherever they stand alone. Tasks look up the pieces of each text among them and replay merges
only for the rest, remembering what they found. No rows are shuffled.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import BEYOND_LATIN, LATIN_PATTERN, PATTERN, slices
from .staging import column_types, texts_beside

Merges = dict[tuple[bytes, bytes], int]

#: A task remembers the counts of so many pieces before it starts afresh; longer pieces than this
#: many characters seldom recur and are never remembered.
MOST_PIECES, LONGEST_KEPT = 400_000, 100


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> tuple[list[bytes], Merges, list[str]]:
    """Vocabulary, merge ranks and added tokens of a byte-level BPE in the ``tokenizers`` format."""
    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    model, before, added = settings["model"], settings["pre_tokenizer"] or {}, settings["added_tokens"]
    plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
    if model["type"] != "BPE" or not plain or settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    alphabet = byte_alphabet()
    to_bytes = lambda token: bytes(alphabet[c] for c in token)
    specials = [t["content"] for t in added]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merges = {(to_bytes(left), to_bytes(right)): rank for rank, (left, right) in enumerate(pairs)}
    return [to_bytes(t) for t in model["vocab"] if t not in specials], merges, specials


def count_merged(piece: bytes, merges: Merges) -> int:
    """Tokens left of ``piece`` when its best-ranked pair merges, leftmost first, until none does."""
    tokens = [piece[i : i + 1] for i in range(len(piece))]
    before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
    waiting = [(merges[pair], i, pair) for i, pair in enumerate(pairwise(tokens)) if pair in merges]
    heapq.heapify(waiting)
    left = len(tokens)
    while waiting:
        _, at, pair = heapq.heappop(waiting)
        gone = after[at]
        if gone >= len(tokens) or (tokens[at], tokens[gone]) != pair:
            continue  # one of the two has merged with another neighbour since
        tokens[at], tokens[gone] = pair[0] + pair[1], b""
        after[at] = beyond = after[gone]
        left -= 1
        if beyond < len(tokens):
            before[beyond] = at
        for start, end in ((before[at], at), (at, beyond)):
            if start >= 0 and end < len(tokens) and (new := (tokens[start], tokens[end])) in merges:
                heapq.heappush(waiting, (merges[new], start, new))
    return left


def whole_tokens(vocabulary: list[bytes], merges: Merges) -> list[str]:
    """The strings of the vocabulary that encode alone as one token."""
    alone = (t for t in vocabulary if count_merged(t, merges) == 1)
    return [text for t in alone if (text := t.decode(errors="ignore")).encode() == t]


class PieceCounts(dict):
    """Tokens of each piece: one for whole tokens, and the replayed merges' result for the rest."""

    def __init__(self, whole: list[str], merges: Merges, most_pieces: int = MOST_PIECES):
        super().__init__()
        self.whole, self.merges, self.most_pieces = dict.fromkeys(whole, 1), merges, most_pieces
        self.update(self.whole)

    def __missing__(self, piece: str) -> int:
        n = count_merged(piece.encode(), self.merges)
        if len(self) > self.most_pieces + len(self.whole):
            self.clear()
            self.update(self.whole)
        if len(piece) <= LONGEST_KEPT:
            self[piece] = n
        return n


class TokenCounter:
    def __init__(self, whole: list[str], merges: Merges, specials: list[str], most_pieces: int = MOST_PIECES):
        self.counts = PieceCounts(whole, merges, most_pieces)
        longest_first = sorted(specials, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self.any_pieces, self.latin_pieces = regex.compile(PATTERN).findall, re.compile(LATIN_PATTERN).findall

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string within it is one."""
        pieces = self.any_pieces if BEYOND_LATIN.search(text) else self.latin_pieces
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, pieces(part))) for part in parts)


def count_tokens(docs: DataFrame, tokenizer_path: str, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole ``text`` of every row.

    Counts equal the lengths of the encodings that the ``tokenizers`` library gives without
    beginning or end tokens. A null text counts as empty: no bytes, no tokens. Repeated rows are
    counted alike, an empty table stays empty, and other columns of ``docs`` don't matter.
    """
    vocabulary, merges, specials = read_tokenizer(tokenizer_path)
    # Both tables are as large as the vocabulary, whatever the texts.
    shared = docs.sparkSession.sparkContext.broadcast((whole_tokens(vocabulary, merges), merges, specials))
    source, text = texts_beside(docs, keep)
    k = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in slices(batches, text):
            counts = [(len(t.encode()), counter.count(t)) for t in (v.as_py() or "" for v in batch.column(text))]
            sizes = [pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:k], *sizes], names=[*names, "n_bytes", "n_tokens"])

    names = [f"c{i}" for i in range(k)]
    out = [f"c{i} {t.split(' ', 1)[1]}" for i, t in enumerate(column_types(docs, keep))]
    counted = source.mapInArrow(run, ", ".join([*out, "n_bytes long", "n_tokens long"]))
    return counted.select(*(F.col(c).alias(name) for c, name in zip(names, keep, strict=True)), "n_bytes", "n_tokens")
