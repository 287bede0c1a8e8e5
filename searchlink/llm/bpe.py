"""Byte-level BPE encoding and decoding of whole tables by replaying merges over a vocabulary.

Texts are split into pieces by the tokenizer's pattern. Each batch of documents becomes a small
corpus: its distinct pieces, as arrays of byte tokens. An inverted index maps every pair of
neighbouring tokens to its positions, and the merges are replayed over all pieces at once in rank
order; a merge touches only its own positions and their two neighbours, whose new pairs enter the
index. Every document's ids are then gathered from its pieces. No rows are shuffled, so a source
or text that recurs in a third of the table is no heavier than any other.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .staging import column_types, texts_beside

#: How the tokenizers of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts in basic and extended Latin script only, with the three classes
# written out; the standard library's expressions then split such texts over twice as fast.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = f" ?[{_L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
BEYOND_LATIN = re.compile("[^\0-\u024f]")

#: A task remembers the ids of so many distinct pieces before it starts afresh.
MOST_PIECES = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the slices ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class ByteBpe:
    """Merge tables of one vocabulary, with encoding and decoding of batches of texts."""

    def __init__(self, tokens: list[bytes], most_pieces: int = MOST_PIECES):
        ids = {t: i for i, t in enumerate(tokens)}
        self.any_pieces, self.latin_pieces = regex.compile(PATTERN).findall, re.compile(LATIN_PATTERN).findall
        self.most_pieces = most_pieces
        self.forget()
        self.size = len(tokens)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        byte_pairs = self.ranks_of(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        self.byte_pair_ranks = byte_pairs.astype(np.int32)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or -1 where the pair never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def replay(self, vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number of ids of each piece."""
        sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        data = np.frombuffer(b"".join(vocabulary), np.uint8)
        ids, n = self.byte_ids[data], len(data)
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        # Position n is a sentinel outside every piece; a merged-away position has id -1.
        ids, piece = np.append(ids, -1), np.append(piece, np.int32(-1))
        after = np.arange(1, n + 2, dtype=np.int32)
        before = np.arange(-1, n, dtype=np.int32)
        before[0], after[n] = n, n

        # The inverted index: merged token -> positions of the left half of its pair.
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def enter(at: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts), strict=True):
                if rank not in index:
                    heapq.heappush(waiting, rank)
                index[rank].append(group)

        def mergeable(at: np.ndarray) -> np.ndarray:
            """Merged token of the pair starting at each position; -1 at the end of a piece."""
            right = after[at]
            ranks = self.ranks_of(ids[at], ids[right])
            return np.where((piece[at] == piece[right]) & (ids[at] >= 0), ranks, -1)

        first = self.byte_pair_ranks[data[:-1].astype(np.int32) * 256 + data[1:]] if n else np.empty(0, np.int32)
        first = np.where(piece[: max(n - 1, 0)] == piece[1:n], first, -1)
        if (first >= 0).any():
            enter(np.flatnonzero(first >= 0).astype(np.int32), first[first >= 0])
        while waiting:
            rank = heapq.heappop(waiting)
            groups = index.pop(rank)
            at = np.sort(np.concatenate(groups))
            at = at[np.concatenate(([True], at[1:] != at[:-1])) & (mergeable(at) == rank)]
            if not len(at):
                continue
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():
                # In a run of overlapping pairs, every other one merges, from the left.
                start = np.flatnonzero(np.concatenate(([True], ~chained)))
                offset = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
                at = at[offset % 2 == 0]
            merged = self.merge(at, rank, ids, piece, before, after)
            if (merged < rank).any():
                # A new neighbour pair goes before this merge: redo one merge per piece at a time.
                self.undo(at, ids, before, after)
                later = np.concatenate(([False], piece[at[1:]] == piece[at[:-1]]))
                rest, at = at[later], at[~later]
                merged = self.merge(at, rank, ids, piece, before, after)
                if len(rest):
                    enter(rest, np.full(len(rest), rank))
            near = np.concatenate((before[at], at))
            near = near[near < n]
            ranks = mergeable(near)
            if (ranks >= 0).any():
                enter(near[ranks >= 0], ranks[ranks >= 0])
        alive = ids[:n] >= 0
        return ids[:n][alive], np.bincount(piece[:n][alive], minlength=len(sizes))

    def merge(self, at, rank, ids, piece, before, after) -> np.ndarray:
        """Merge the pairs at ``at``; returns the ranks of the new neighbour pairs that merge."""
        self.saved = ids[at].copy(), after[at].copy(), ids[after[at]].copy()
        gone = after[at]
        beyond = after[gone]
        ids[at], ids[gone] = rank, -1
        after[at] = beyond
        inside = beyond < len(ids) - 1
        before[beyond[inside]] = at[inside]
        left = before[at]
        new = np.concatenate((
            self.ranks_of(ids[left], ids[at])[piece[left] == piece[at]],
            self.ranks_of(ids[at], ids[beyond])[piece[beyond] == piece[at]],
        ))
        return new[new >= 0]

    def undo(self, at, ids, before, after) -> None:
        left, gone, right = self.saved
        beyond = after[at]
        ids[at], ids[gone], after[at] = left, right, gone
        inside = beyond < len(ids) - 1
        before[beyond[inside]] = gone[inside]

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.lengths = np.empty(0, "<u4"), np.empty(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        return self.any_pieces(text) if BEYOND_LATIN.search(text) else self.latin_pieces(text)

    def encode(self, texts: Iterator[str]) -> list[np.ndarray]:
        """The token ids of each text, as unsigned 32-bit integers.

        Merges are replayed over the pieces that no earlier call has met.
        """
        if len(self.numbers) > self.most_pieces:
            self.forget()
        known, coded = len(self.numbers), []
        for text in texts:
            found = self.pieces(text)
            coded.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        ids, lengths = self.replay([p.encode() for p in islice(self.numbers, known, None)])
        self.ids = np.concatenate((self.ids, ids.astype("<u4")))
        self.lengths = np.concatenate((self.lengths, lengths))
        starts = np.cumsum(self.lengths) - self.lengths
        return [self.ids[gather(starts[c], self.lengths[c])] for c in coded]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.token_bytes[gather(self.token_starts[ids], self.token_lengths[ids])].tobytes()


_LOADED: dict[str, ByteBpe] = {}


def _vocabulary(shared, key: str) -> ByteBpe:
    """The merge tables of a broadcast vocabulary, built once per Python worker."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(shared.value)
    return _LOADED[key]


def slices(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts take about ``most_bytes`` at most, never within a row."""
    for batch in batches:
        ends = np.cumsum(np.nan_to_num(np.array(pc.binary_length(batch.column(text)).to_pylist(), float)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_texts(docs: DataFrame, ranks_path: str, *keep: str, ids: bool = True, decoded: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it back.

    Returns the columns ``keep``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes), and on request the
    ``ids`` and the ``decoded`` text themselves. Special tokens are plain text. A null text counts
    as empty and has no tokens; repeated rows are encoded alike; an empty table stays empty.
    """
    tokens = read_ranks(ranks_path)
    shared, key = docs.sparkSession.sparkContext.broadcast(tokens), hashlib.sha256(b"\0".join(tokens)).hexdigest()
    k = len(keep)
    source, text = texts_beside(docs, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared, key)
        for batch in slices(batches, text):
            encoded = bpe.encode(v.as_py() or "" for v in batch.column(text))
            plain = [bpe.decode(x) for x in encoded]
            columns = {
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in encoded], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in plain], pa.string()),
            }
            if ids:
                columns["ids"] = pa.array(encoded, pa.list_(pa.int32()))
            if decoded:
                columns["decoded"] = pa.array([x.decode() for x in plain], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:k], *columns.values()], names=[*keep, *columns])
        bpe.forget()

    out = column_types(docs, keep)
    out += ["n_tokens long", "ids_sha256 string", "decoded_sha256 string"] + ["ids array<int>"] * ids + ["decoded string"] * decoded
    return source.mapInArrow(run, ", ".join(out))
