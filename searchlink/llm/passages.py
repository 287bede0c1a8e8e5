"""Removal of repeated passages, found as sliding spans of consecutive sentences.

Every run of a few consecutive sentences is hashed, in every document, and the hashes meet in one
global aggregation that finds the document which has each span first (the smallest id). A sentence
goes when a span that covers it was first seen elsewhere, or earlier in the same document. So one
copy of each passage stays whole, wherever its other copies stand.

A long sentence counts as several, cut where its words say so and not at a distance from its start.
All copies of a passage are therefore cut alike, also where it begins or ends within a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

#: A word with the line break that may follow it.
PARTS = re.compile(r"[^\x20\x09-\x0D]+(?:[\x20\x09\x0B-\x0D]*\n)?")
SENTENCE_END = frozenset(".!?\n…。！？")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def sentence_bounds(words: list[str], longest: int) -> np.ndarray:
    """Start of every sentence in ``words``, and the end of the last.

    Sentences of ``longest`` words or more are cut: of any ``longest`` words in a row, after the one whose hash
    with the word before it is the smallest. So no piece is longer, and equal runs of words have equal cuts.
    """
    ends = np.array([i for i, w in enumerate(words, 1) if w[-1] in SENTENCE_END], np.int64)
    if not len(ends) or ends[-1] != len(words):
        ends = np.append(ends, len(words))
    starts = np.concatenate(([0], ends[:-1]))
    if (ends - starts).max() < longest:
        return np.append(starts, len(words))
    each = np.array([xxhash.xxh32_intdigest(w.rstrip()) for w in words], np.uint64)
    before = np.concatenate((each[:1], each[:-1]))
    before[starts] = 0
    mixed = (each * MULTIPLIERS[0]) ^ (before * MULTIPLIERS[1])
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[2]
    # The low half holds the distance to the end of the text: it settles ties and tells the word's place.
    low = np.uint64(0xFFFFFFFF)
    ranked = (mixed & ~low) | np.arange(len(words), 0, -1).astype(np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(ranked, longest).min(axis=1)
    sentence = np.repeat(np.arange(len(ends)), ends - starts)
    within = sentence[: len(least)] == sentence[longest - 1 :]
    cuts = len(words) + 1 - (least[within] & low).astype(np.int64)
    return np.unique(np.concatenate((starts, ends, cuts)))


def span_hashes(text: str, run: int, longest: int) -> np.ndarray:
    """A hash for every run of ``run`` consecutive sentences, in order."""
    words = PARTS.findall(text)
    if not words:
        return np.empty(0, np.uint64)
    bounds = sentence_bounds(words, longest).tolist()
    if len(bounds) <= run:
        return np.empty(0, np.uint64)
    digest, words = xxhash.xxh64_intdigest, [w.rstrip() if w[-1] == "\n" else w for w in words]
    each = np.array([digest(" ".join(words[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)], np.uint64)
    total = np.zeros(len(each) - run + 1, np.uint64)
    for i in range(run):
        total = (total ^ each[i : i + len(total)]) * MULTIPLIERS[i % 4]
        total ^= total >> np.uint64(29)
    return total


def without_spans(text: str, drop: list[dict], run: int, longest: int, least_words: int) -> tuple[str, int]:
    """``text`` without the sentences of the spans ``drop``, and how many words went.

    A stretch of fewer than ``least_words`` covered words stays: stock phrases are no passages.
    """
    hashes = span_hashes(text, run, longest).view(np.int64)
    at = np.array([d["at"] for d in drop if d["at"] < len(hashes) and hashes[d["at"]] == d["span"]], np.int64)
    if not len(at):
        return text, 0
    found = list(PARTS.finditer(text))
    bounds = sentence_bounds([m.group() for m in found], longest)
    covered = np.zeros(len(bounds) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + run, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0, [0]))))
    kept, start, gone = [], 0, 0
    for a, b in edges.reshape(-1, 2).tolist():
        first, last = int(bounds[a]), int(bounds[b])
        if last - first >= least_words:
            kept.append(text[start : found[first].start()])
            start, gone = found[last].start() if last < len(found) else len(text), gone + last - first
    return "".join([*kept, text[start:]]), gone


def document_spans(docs: DataFrame, id_column: str, run: int, longest: int) -> DataFrame:
    """``span``, ``id``, ``at`` and ``again`` (seen earlier in the same text) for every span."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 2000):
                rows = batch.slice(part, 2000)
                spans = [span_hashes(v.as_py() or "", run, longest) for v in rows.column(1)]
                again = []
                for s in spans:
                    repeat = np.ones(len(s), bool)
                    repeat[np.unique(s, return_index=True)[1]] = False
                    again.append(repeat)
                sizes = np.array([len(s) for s in spans], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(spans).view(np.int64)),
                        rows.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                        pa.array((np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)),
                        pa.array(np.concatenate(again)),
                    ],
                    names=["span", "id", "at", "again"],
                )

    named = docs.where(F.col(id_column).isNotNull()).select(id_column, "text")
    return named.mapInArrow(cut, f"span long, id {id_type}, at int, again boolean")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", run: int = 3, longest: int = 12, least_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_words`` beside it.

    ``run`` consecutive sentences of at most ``longest`` words each form a span. Of several documents
    with a span, the one with the smallest ``id_column`` keeps it; within a document the first
    occurrence stays. Only stretches of ``least_words`` or more covered words go. Repeated rows count
    as one document and are cleaned alike; rows without an id, null, empty and clean texts come back
    unchanged; further columns of any name are carried; an empty table gives an empty result.
    """
    spans = staged(document_spans(docs, id_column, run, longest), "passage-spans")
    owners = spans.groupBy("span").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.max("again").alias("within"))
    # Staged, so that the join below may split a span that very many documents share.
    owners = staged(owners.where((F.col("owner") < F.col("last")) | F.col("within")).select("span", "owner"), "passage-owners")
    repeated = spans.join(owners, "span").where(F.col("again") | (F.col("id") != F.col("owner")))
    drops = repeated.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("at", "span")).alias("drop"))
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    text = names.index("text")
    joined = plain.join(drops, F.col(f"c{names.index(id_column)}") == F.col("of"), "left").drop("of")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, gone, drop = batch.column(text).to_pylist(), [0] * batch.num_rows, batch.column(len(names))
            for i in np.flatnonzero(drop.is_valid().to_numpy(zero_copy_only=False)).tolist():
                if out[i]:
                    out[i], gone[i] = without_spans(out[i], drop[i].as_py(), run, longest, least_words)
            columns = [*batch.columns[: len(names)], pa.array(gone, pa.int64())]
            columns[text] = pa.array(out, batch.column(text).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "removed_words"])

    schema = [f"{f.name} {f.dataType.simpleString()}" for f in plain.schema]
    return joined.mapInArrow(clean, ", ".join([*schema, "removed_words long"])).toDF(*names, "removed_words")
