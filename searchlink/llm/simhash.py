"""Near duplicates by SimHash, found through an inverted index of fingerprint bytes.

A fingerprint holds the majority bit of all shingle hashes of a text. Two 64-bit fingerprints that
differ in at most ``d`` bits share at least ``8 - d`` of their 8 bytes at the same positions. The
index therefore lists fingerprints under small sets of positional bytes, chosen so that every
possible group of ``8 - d`` shared bytes contains one of the sets. Within a list, shared bytes are
counted, pairs below the guaranteed minimum are dropped, and the bit distance decides.

Equal fingerprints collapse before anything is compared, and a list passes on only links that
connect its groups, never all pairs, so thousands of near copies cost little more than a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .staging import BYTE_WORDS, column_types, staged, texts_beside

BYTES = 8


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of ``text``: ASCII letters lower-cased, ``shingle`` words joined by blanks."""
    words = BYTE_WORDS.findall(text.encode().lower())
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, *keep: str, shingle: int = 3) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (a long with the same 64 bits) of every row."""
    k = len(keep)
    source, text = texts_beside(docs, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(v.as_py() or "", shingle) for v in batch.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:k], pa.array(prints.view(np.int64))], names=[*keep, "fingerprint"])

    out = column_types(docs, keep)
    return source.mapInArrow(run, ", ".join([*out, "fingerprint long"]))


def covering_sets(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions of which every ``shared`` positions contain at least one."""
    missing, chosen = set(combinations(range(BYTES), shared)), []
    options = [(set(c), c) for c in combinations(range(BYTES), size)]
    while missing:
        best = max(options, key=lambda o: sum(o[0] <= set(m) for m in missing))
        chosen.append(best[1])
        missing = {m for m in missing if not best[0] <= set(m)}
    return chosen


def linked(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in at most ``most_bits`` bits."""
    differ = a ^ b
    shared = (differ.reshape(-1, 1).view(np.uint8) == 0).sum(axis=1)
    near = shared >= BYTES - most_bits
    near[near] = np.bitwise_count(differ[near]) <= most_bits
    return near


def connecting_links(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every group of one list: each fingerprint is reached once."""
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = linked(rest, np.full(len(rest), at), most_bits)
            found, rest = rest[near], rest[~near]
            if len(found):
                yield np.full(len(found), at), found
                frontier.extend(found)


def fingerprint_links(prints: DataFrame, most_bits: int = 3, set_size: int = 4, short: int = 32) -> DataFrame:
    """``src``, ``dst`` links between distinct fingerprints that keep every group connected."""
    keys = [
        F.struct(
            F.lit(i).cast("byte").alias("s"),
            sum((F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) * F.lit(1 << 8 * j) for j, p in enumerate(s)), F.lit(0)).alias("b"),
        )
        for i, s in enumerate(covering_sets(BYTES - most_bits, set_size))
    ]
    index = (
        prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .select((F.col("key.b") * 256 + F.col("key.s")).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def compare(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        for s, n in zip(starts[sizes > short], sizes[sizes > short], strict=True):
            yield from connecting_links(prints[s : s + n], most_bits)
        few = np.repeat(sizes <= short, sizes)
        keys, prints = keys[few], prints[few]
        for step in range(1, short):
            same = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(same):
                break
            a, b = prints[same], prints[same + step]
            near = linked(a, b, most_bits)
            yield a[near], b[near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def results(upto: int | None) -> Iterator[pa.RecordBatch]:
            keys, prints = (np.concatenate(x) for x in zip(*held, strict=True))
            cut = len(keys) if upto is None else int(np.searchsorted(keys, upto))
            held[:] = [(keys[cut:], prints[cut:])]
            for a, b in compare(keys[:cut], prints[:cut]) if cut else ():
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            if not len(keys):
                continue
            held.append((keys, batch.column(1).to_numpy().view(np.uint64)))
            if held[0][0].size == 0 or keys[-1] != held[0][0][0]:  # a list may go on in the next batch
                yield from results(keys[-1])
        if held:
            yield from results(None)

    return index.mapInArrow(run, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Texts without words (null, empty or
    blank) have fingerprint zero and are linked like any other; a text shorter than a shingle
    counts as one shingle; repeated rows get the same answer; a group whose rows all lack an id has
    a null ``component_id``; an empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, id_column, shingle=shingle), "simhash-fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "simhash-classes")
    links = staged(fingerprint_links(classes.select("fingerprint"), most_bits).distinct(), "simhash-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    parts = connected_components(ends, links).toDF("fingerprint", "part")
    joined = classes.join(parts, "fingerprint", "left").withColumn("part", F.coalesce("part", "fingerprint"))
    firsts = joined.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(firsts, "part").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
