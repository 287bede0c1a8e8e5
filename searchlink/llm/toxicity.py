"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Vectors are TF-IDF over the words that several examples share, but for very common ones. Markers, which are words and word
beginnings that labelled toxic texts hold far more often than clean ones, weigh several times as much.
A bounded number of labelled examples is indexed: an inverted index from term to examples, in blocks
that know their largest weights. A search takes blocks by falling upper bound of the cosine and stops
when no block can still enter the nearest ``k``, so the neighbours are exact. Their labels vote, the
nearer the heavier, against a prior at the base rate. What share of toxic votes means which
probability is learnt from the examples themselves: each is judged by the others, and a logistic
curve maps its votes to its label.

Terms and examples come from the bounded sample; document frequencies come from every document.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import column_types, staged, texts_beside

LETTERS = re.compile(r"[^\W\d_]{2,}")
HEAD = 4
BEGINNINGS = (4, 5, 6)


def terms_of(word: str) -> list[str]:
    """The word itself, marked by a closing blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


class Vocabulary:
    """Counts the known terms of a text: whole words, and the beginnings of words that are markers."""

    def __init__(self, words: Iterable[str], markers: Iterable[str] = ()):
        markers = set(markers)
        terms = sorted({w + " " for w in words} | markers)
        self.size = len(terms)
        self.markers = [i for i, t in enumerate(terms) if t in markers]
        self.words = {t[:-1]: i for i, t in enumerate(terms) if t.endswith(" ")}
        self.beginnings = {t: i for i, t in enumerate(terms) if not t.endswith(" ")}
        self.heads = {t[:HEAD] for t in self.beginnings}

    def count(self, text: str) -> dict[int, int]:
        found = Counter(LETTERS.findall(text.lower()))
        counts = Counter({self.words[w]: found[w] for w in found.keys() & self.words.keys()})
        for word in [w for w in found if w[:HEAD] in self.heads]:
            for t in terms_of(word)[1:]:
                if t in self.beginnings:
                    counts[self.beginnings[t]] += found[word]
        return counts


def log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def fit_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Intercept and slope of the logistic curve from ``x`` to labels, by Newton's method.

    Labels are drawn in by one pseudo-observation of each class, so a few examples never make certainty.
    """
    n1, n0 = (weight @ toxic), (weight @ (1 - toxic))
    aim = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    columns, curve, keep_small = np.column_stack((np.ones(len(x)), x)), np.zeros(2), 1e-3 * np.eye(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ curve, -30, 30)))
        bend = (columns * (weight * p * (1 - p))[:, None]).T @ columns + keep_small
        curve = curve - np.linalg.solve(bend, columns.T @ (weight * (p - aim)) + keep_small @ curve)
    return curve


class ExampleIndex:
    """Labelled vectors in a block-max inverted index, searched by exact cosine."""

    def __init__(self, examples: list[tuple[list[int], list[int], int, int, int]], idf: np.ndarray, block: int = 512, k: int = 12,
                 prior: float = 1.0):
        """``examples``: terms, counts, number of texts, number of toxic texts and one id."""
        total, toxic = sum(e[2] for e in examples), sum(e[3] for e in examples)
        self.base = (toxic + 0.5) / (total + 1)
        blank = [e for e in examples if not e[0]]
        n, t = sum(e[2] for e in blank), sum(e[3] for e in blank)
        self.blank = (t + prior * self.base) / (n + prior), [(e[4], 0.0) for e in blank[:k]]
        self.idf, self.block, self.k, self.prior = idf, block, k, prior
        rows = self.neighbours_together(sorted((e for e in examples if e[0]), key=lambda e: (e[0], e[1], e[4])))
        self.texts, self.toxic = (np.array([e[i] for e in rows], float) for i in (2, 3))
        self.ids = [e[4] for e in rows]
        self.n_blocks = -(-len(rows) // block)
        term = np.array([t for e in rows for t in e[0]], np.int64)
        example = np.repeat(np.arange(len(rows), dtype=np.int32), [len(e[0]) for e in rows])
        weight = np.concatenate([self.weights(e[0], e[1]) for e in rows]) if rows else np.empty(0)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cell = term[order] * self.n_blocks + self.example // block
        self.starts = np.searchsorted(cell, np.arange(len(idf) * self.n_blocks + 1)).astype(np.int32)
        self.most = np.zeros(len(idf) * self.n_blocks, np.float32)
        np.maximum.at(self.most, cell, self.weight.astype(np.float32))
        self.most = self.most.reshape(len(idf), self.n_blocks)
        self.curve = self.calibrate(rows) if rows else np.array([0.0, 1.0])

    def neighbours_together(self, rows: list[tuple]) -> list[tuple]:
        """``rows`` ordered by the most similar of a few of them, so that blocks hold similar texts and have low bounds."""
        pivots = rows[:: max(1, len(rows) // 64)]
        table = np.zeros((len(self.idf), len(pivots)), np.float32)
        for i, e in enumerate(pivots):
            table[e[0], i] = self.weights(e[0], e[1])
        nearest = [int(np.argmax(self.weights(e[0], e[1]) @ table[e[0]])) for e in rows]
        return [rows[i] for i in np.argsort(nearest, kind="stable").tolist()] if rows else rows

    def calibrate(self, rows: list[tuple[list[int], list[int], int, int, int]]) -> np.ndarray:
        """The curve from the votes of each example's neighbours to its own label."""
        judged = []
        for i, (terms, counts, texts, toxic, _) in enumerate(rows):
            near = self.nearest(terms, counts, self.k + 1)
            judged += [(log_odds(self.votes(near, i, label)), label, n) for label, n in ((1, toxic), (0, texts - toxic)) if n]
        return fit_curve(*np.array(judged, float).T)

    def weights(self, terms: list[int], counts: list[int]) -> np.ndarray:
        w = (1 + np.log(np.array(counts, float))) * self.idf[terms]
        return w / math.sqrt(float(w @ w))

    def nearest(self, terms: list[int], counts: list[int], k: int | None = None) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine, ties to the earlier example; equal vectors are one."""
        k = k or self.k
        query, terms = self.weights(terms, counts), np.array(terms, np.int64)
        bounds = query.astype(np.float32) @ self.most[terms]
        waiting = np.argsort(-bounds, kind="stable")
        waiting = waiting[bounds[waiting] > 0]
        found, scores, some = np.empty(0, np.int64), np.empty(0), 2
        while len(waiting):
            blocks, waiting = waiting[:some], waiting[some:]
            cells = (terms[:, None] * self.n_blocks + blocks).ravel()
            first, sizes = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            products = np.repeat(np.repeat(query, len(blocks)), sizes) * self.weight[at]
            sums = np.round(np.bincount(self.example[at], products, len(self.ids)), 9)
            more = np.flatnonzero(sums > (scores[-1] - 1e-9 if len(scores) == k else 0))
            found, scores = np.concatenate((found, more)), np.concatenate((scores, sums[more]))
            best = np.lexsort((found, -scores))[:k]
            found, scores, some = found[best], scores[best], 2 * some
            if len(scores) == k:
                # The margin covers the rounding of the bounds.
                waiting = waiting[bounds[waiting] >= scores[-1] - 1e-5]
        return list(zip(scores.tolist(), found.tolist(), strict=True))

    def votes(self, near: list[tuple[float, int]], own: int | None = None, label: int = 0) -> float:
        """Share of toxic votes among the ``k`` nearest texts, without one text of the example ``own``.

        Texts with equal vectors are equally near; if not all of them are among the ``k``, each has its part.
        """
        votes, toxic, room = self.prior, self.prior * self.base, float(self.k)
        for s, i in near:
            n, of_them = self.texts[i] - (i == own), self.toxic[i] - label * (i == own)
            if n > 0 and room > 0:
                w = s * s / (1.05 - min(s, 1.0)) * min(n, room)
                votes, toxic, room = votes + w, toxic + w * of_them / n, room - n
        return toxic / votes

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[tuple[int, float]]]:
        """Probability of being toxic, and the nearest examples with their cosine."""
        if not len(terms):
            return self.blank
        near = self.nearest(terms, counts)
        at = float(self.curve @ (1.0, log_odds(self.votes(near))))
        return 1 / (1 + math.exp(-max(min(at, 30.0), -30.0))), [(self.ids[i], s) for s, i in near]


def texts_holding(texts: DataFrame, terms: Callable[[str], Iterable[str]], wanted: set[str] | None = None) -> DataFrame:
    """``term`` and ``n``: in how many of ``texts(text)`` each of their ``terms`` occurs (only the ``wanted``, if given)."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                held = {t for w in set(LETTERS.findall((text or "").lower())) for t in terms(w)}
                found.update(held if wanted is None else held & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    return texts.mapInArrow(seen, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_vocabulary(examples: DataFrame, least_texts: int = 3, most_texts: float = 0.05, least_toxic: int = 4, least_evidence: float = 20.0) -> Vocabulary:
    """Words that ``least_texts`` examples share, without those in more than the part ``most_texts`` of them, and markers.

    A marker is far more frequent in toxic examples, by the likelihood ratio of its text counts.
    """
    texts = [examples.where(F.col("toxic") == x).select("text").distinct() for x in (0, 1)]
    n0, n1 = (t.count() for t in texts)
    shared = texts_holding(texts[0].union(texts[1]), lambda w: (w,)).where(F.col("n").between(least_texts, max(least_texts, most_texts * (n0 + n1))))
    toxic = dict(texts_holding(texts[1], terms_of).where(F.col("n") >= least_toxic).collect())
    clean = dict(texts_holding(texts[0], terms_of, set(toxic)).collect()) if toxic else {}
    markers = []
    for term, a in toxic.items():
        b = clean.get(term, 0)
        expect = (a + b) * n1 / (n1 + n0)
        evidence = 2 * (a * math.log(a / expect) + (b * math.log(b / (a + b - expect)) if b else 0))
        if (a > 3 * expect or b == 0) and evidence >= least_evidence:
            markers.append(term)
    return Vocabulary([r.term for r in shared.select("term").collect()], markers)


def term_vectors(examples: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id`` and ``toxic`` with the ``terms`` of each whole text and their ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(vocabulary.value.count(v.as_py() or "").items()) for v in batch.column(2)]
            terms, counts = (pa.array([[x[i] for x in f] for f in found], pa.list_(pa.int32())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], terms, counts], names=["doc_id", "toxic", "terms", "counts"])

    source = examples.select(F.col("doc_id").cast("long"), "toxic", "text")
    return source.mapInArrow(run, "doc_id long, toxic int, terms array<int>, counts array<int>")


def document_frequencies(docs: DataFrame, vocabulary: Broadcast) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary.value.size + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held[list(vocabulary.value.count(text.as_py() or ""))] += 1
            held[-1] += batch.num_rows
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(held[at], pa.int64())], names=["term", "n"])

    held = np.zeros(vocabulary.value.size + 1, np.int64)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return int(held[-1]), held[:-1]


def score_toxicity(docs: DataFrame, labels: DataFrame, *keep: str, usable: Column | None = None, most_examples: int = 10_000, k: int = 12,
                   marker_weight: float = 4.0) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1) and ``evidence`` for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic``; rows for which ``usable`` fails are never learnt from.
    At most ``most_examples`` labelled documents, chosen by a hash of their id, are the examples. Only
    the text decides a score. A text that shares no term with the examples (null and empty ones too)
    scores at the rate of toxic examples without terms; repeated rows score alike; an unlabelled corpus
    scores 0.5; an empty table stays empty.
    """
    labelled = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    labelled = labelled.where(usable) if usable is not None else labelled
    sample = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_examples)
    examples = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-examples")
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(learn_vocabulary(examples))
    rows = term_vectors(examples, vocabulary).groupBy("terms", "counts").agg(F.count(F.lit(1)), F.sum("toxic"), F.min("doc_id")).collect()
    n, held = document_frequencies(docs, vocabulary)
    idf = np.log((n + 1) / (held + 1)) + 1e-3
    idf[vocabulary.value.markers] *= marker_weight
    index = context.broadcast(ExampleIndex([tuple(r) for r in rows], idf, k=k))
    m = len(keep)
    source, text = texts_beside(docs, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple] = {}
        for batch in batches:
            out = []
            for value in batch.column(text):
                body = value.as_py() or ""
                key = hashlib.sha256(body.encode()).digest()
                if key not in known:
                    found = sorted(vocabulary.value.count(body).items())
                    known[key] = index.value.score([t for t, _ in found], [c for _, c in found])
                out.append(known[key])
            evidence = [[{"doc_id": d, "similarity": s} for d, s in e] for _, e in out]
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:m], pa.array([s for s, _ in out], pa.float64()), pa.array(evidence, kind)], names=[*keep, "score", "evidence"])
            if len(known) > 20_000:
                known.clear()

    out = column_types(docs, keep)
    return source.mapInArrow(run, ", ".join([*out, "score double", "evidence array<struct<doc_id: long, similarity: double>>"]))
