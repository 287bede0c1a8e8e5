"""Groups of words that are spelling variants of each other, one letter apart.

Two words one edit apart have nearly the same letters: as vectors of letter counts, their squared
distance is two at most. Words lie in cells by their length and by how many of their letters belong
to one half of the alphabet; an edit changes either number by one at most, so only neighbouring
cells can hold variants. Cells are cut into blocks of bounded size, and each pair of blocks is one
matrix product that gives all squared distances between their words. Only the few pairs within two
are compared letter by letter. The work is spread by pairs of blocks, however full a cell is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: About so many words make a block.
BLOCK = 2048
#: Letters are counted by the last five bits of their code points. Letters that share a count can
#: only make words seem nearer, so no variant is lost.
COUNTS = 32
#: Cells (longer by, more letters of the first half by) that can hold variants; the others follow by symmetry.
NEIGHBOURS = ((0, 0), (0, 1), (1, 0), (1, 1))


def count_words(docs: DataFrame, least_length: int, least_uses: int) -> DataFrame:
    """``word, n``: the words of every whole text, with only A to Z lower-cased, and their uses."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(LETTERS), 0)).alias("word"))
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_uses)


def word_blocks(words: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Words in blocks ``length, half, part, words``, and the number of ``parts`` of each cell."""
    first_half = F.char_length(F.regexp_replace("word", "[^a-mà-ì]", ""))
    placed = words.withColumns({"length": F.char_length("word"), "half": first_half})
    cells = placed.groupBy("length", "half").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    parted = placed.join(cells, ["length", "half"]).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    # Dealt by all three keys, so that a crowded cell doesn't stay in the task that joined it.
    blocks = parted.repartition("length", "half", "part").groupBy("length", "half", "part").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    return staged(blocks, "word-blocks"), cells


def block_pairs(blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """``one, other``: each two blocks that can hold variants, once, with their words."""
    steps = F.array(*(F.struct(F.lit(a).alias("longer"), F.lit(b).alias("more")) for a, b in NEIGHBOURS))
    parts = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    near = cells.select("length", "half", "parts", F.explode(steps).alias("to")).select(
        F.struct("length", "half").alias("a"), F.struct((F.col("length") + F.col("to.longer")).alias("length"), (F.col("half") + F.col("to.more")).alias("half")).alias("b"), "parts"
    )
    near = near.join(cells.select(F.struct("length", "half").alias("b"), F.col("parts").alias("others")), "b")
    pairs = near.withColumn("i", parts("parts")).withColumn("j", parts("others")).where((F.col("a") != F.col("b")) | (F.col("i") <= F.col("j")))
    held = lambda cell, part, name: blocks.select(F.struct("length", "half").alias(cell), F.col("part").alias(part), F.col("words").alias(name))
    joined = pairs.join(held("a", "i", "one"), ["a", "i"]).join(held("b", "j", "other"), ["b", "j"])
    # The products cost far more than the rows' size suggests: keep all partitions.
    spread = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return joined.select(((F.col("a") == F.col("b")) & (F.col("i") == F.col("j"))).alias("same"), "one", "other", F.hash("a", "b", "i", "j").alias("key")).repartition(spread, "key").drop("key")


def letter_counts(words: pa.Array) -> np.ndarray:
    """One row of letter counts per word."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) % COUNTS
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.bincount(np.repeat(np.arange(len(texts)), sizes) * COUNTS + letters, minlength=len(texts) * COUNTS)
    # Single precision is exact up to 2 ** 24, which squares of longer words could exceed.
    return counts.reshape(-1, COUNTS).astype(np.float32 if sizes.max(initial=0) < 2000 else np.float64)


def near_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words whose letter counts are at a squared distance of two at most."""
    for batch in batches:
        for row in range(batch.num_rows):
            same = batch.column("same")[row].as_py()
            one, other = (batch.column(side)[row].values for side in ("one", "other"))
            a, b = letter_counts(one.field("word")), letter_counts(other.field("word"))
            distances = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
            i, j = np.nonzero(distances <= 2)
            if same:
                i, j = i[i < j], j[i < j]
            sides = [one.field("word").take(pa.array(i)), one.field("n").take(pa.array(i)), other.field("word").take(pa.array(j)), other.field("n").take(pa.array(j))]
            yield pa.RecordBatch.from_arrays(sides, names=["a", "n_a", "b", "n_b"])


def follow(links: DataFrame) -> DataFrame:
    """``word, root``: where each chain of ``word, root`` links ends.

    Every round doubles the steps taken. Each link leads to a word several times as frequent, so
    chains are short.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def group_spellings(docs: DataFrame, least_length: int = 6, least_uses: int = 5, ratio: int = 5, block: int = BLOCK) -> DataFrame:
    """Frequent words of all texts with their variants: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters with ``least_length`` characters and ``least_uses`` uses ``n``
    at least. ``n_near`` counts the words one inserted, deleted or replaced letter away. The most
    frequent of them, the first in code-point order among equals, is the word's ``form`` if it is
    ``ratio`` times as frequent at least; ``form_n`` is its count. ``root`` is where forms of forms
    end, the word itself if it has none.

    Null and empty texts hold no words, repeated rows count again, and a table without words gives
    no rows. Only the column ``text`` is read.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    words = staged(count_words(docs, least_length, least_uses), "word-counts")
    close = block_pairs(*word_blocks(words, block)).mapInArrow(near_letters, "a string, n_a long, b string, n_b long")
    verified = close.where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = verified.select(F.inline(both)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.max("n").alias("n"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    near = staged(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "word-variants")
    roots = follow(near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
