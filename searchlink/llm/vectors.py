"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards. Each shard is split at medians into a KD-tree whose nodes know the
tight bounding box of their vectors, which bounds the inner product of anything inside with a query.
A query visits nodes best bound first and stops when its kth score so far beats every bound left;
that kth score is carried from leaf to leaf and between the shards of a cell. Ties are never cut off.

Shards and blocks of queries are single rows of packed numbers. Every shard has to meet every block, so
both are dealt to the cells of a grid: a cell holds a bounded number of each, and only the best k of every
query leave it. The cells are shuffled like any groups; neither side is ever sent whole to the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

LEAF = 256
#: Shards and blocks that one cell of the grid holds at most: about 64 MB and 32 MB at 64 dimensions.
MOST_SHARDS, MOST_BLOCKS = 16, 64
#: Up to this many shards have a row of the grid to themselves.
FEW_CELLS = 64


def packed(vectors: DataFrame, rows: int, kind: str, prepare) -> DataFrame:
    """``vectors(id, vector)`` in groups of about ``rows`` vectors of equal length, one row each."""
    count = max(1, -(-vectors.count() // rows))
    group = F.pmod(F.xxhash64(F.lit(kind), "id", "vector"), F.lit(count)).cast("long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        length = table.column("length")[0].as_py()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids, matrix, more = prepare(table.column("id").to_numpy(), flat.reshape(-1, length))
        yield pa.RecordBatch.from_arrays(
            [table.column("group")[:1].combine_chunks(), pa.array([length], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, matrix, *more))],
            names=["group", "length", "ids", "matrix", "boxes", "cuts"],
        )

    grouped = vectors.select(group.alias("group"), F.size("vector").alias("length"), "id", "vector").groupBy("group", "length")
    return grouped.applyInArrow(lambda t: pa.Table.from_batches(pack(t.to_batches())), "group long, length int, ids binary, matrix binary, boxes binary, cuts binary")


def kd_tree(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Vectors in tree order, with each node's box and ``(start, end, left, right)``."""
    order, boxes, cuts = np.arange(len(ids)), [], []

    def split(a: int, b: int) -> int:
        part = matrix[order[a:b]]
        low, high = part.min(axis=0), part.max(axis=0)
        node = len(cuts)
        boxes.append(np.stack((low, high)))
        cuts.append([a, b, -1, -1])
        widest = int(np.argmax(high - low))
        if b - a > LEAF and high[widest] > low[widest]:
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part[:, widest], half)]
            cuts[node][2:] = split(a, a + half), split(a + half, b)
        return node

    split(0, len(ids))
    return ids[order], matrix[order], [np.stack(boxes), np.array(cuts, np.int64)]


def search(query: np.ndarray, own: int, bounds: np.ndarray, cuts: list, ids: np.ndarray, matrix: np.ndarray, best: list[tuple[float, int]], k: int) -> None:
    """Improve ``best``, a heap of ``(score, -id)``, with one shard."""
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if len(best) == k and -bound < best[0][0]:
            return
        a, b, left, right = cuts[node]
        if left >= 0:
            heapq.heappush(waiting, (-bounds[left], left))
            heapq.heappush(waiting, (-bounds[right], right))
            continue
        scores = matrix[a:b] @ query
        for i in np.flatnonzero(scores >= best[0][0] if len(best) == k else scores > -np.inf).tolist():
            item = (float(scores[i]), -int(ids[a + i]))
            if item[1] == -own:
                continue
            if len(best) < k:
                heapq.heappush(best, item)
            elif item > best[0]:
                heapq.heapreplace(best, item)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` largest inner products.

    Both tables hold ``id`` (long) and ``vector`` (array of whole-numbered doubles; sums are exact up to
    2^53). A query never meets its own id. Ties go to the smaller id; repeated rows are candidates one by
    one; vectors are compared with vectors of the same length only; rows with a null id take no part; a
    query without candidates, or an empty table, gives no rows.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0)
    shards = staged(packed(vectors.where(usable), shard_rows, "shard", kd_tree), "vector-shards")
    blocks = packed(queries.where(usable), block_rows, "block", lambda ids, m: (ids, m, [np.empty(0), np.empty(0)]))
    blocks = staged(blocks.select("group", "length", "ids", "matrix"), "query-blocks")
    n_shards, n_blocks = ((table.agg(F.max("group")).first()[0] or 0) + 1 for table in (shards, blocks))
    # Few shards are searched one by one, so that all cores have work; of many, several share a cell.
    per_cell = min(MOST_SHARDS, -(-n_shards // FEW_CELLS))
    rows, columns = -(-n_shards // per_cell), -(-n_blocks // MOST_BLOCKS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = shards.withColumn("row", F.floor(F.col("group") / per_cell).cast("int")).withColumn("column", every(columns))
    blocks = blocks.withColumn("column", F.floor(F.col("group") / MOST_BLOCKS).cast("int")).withColumn("row", every(rows))

    def run(some_shards: pa.Table, some_blocks: pa.Table) -> pa.Table:
        trees = []
        for row in (some_shards.slice(i, 1).to_pylist()[0] for i in range(some_shards.num_rows)):
            length = row["length"]
            boxes, cuts = np.frombuffer(row["boxes"], np.float64).reshape(-1, 2, length), np.frombuffer(row["cuts"], np.int64).reshape(-1, 4).tolist()
            trees.append((boxes, cuts, np.frombuffer(row["ids"], np.int64), np.frombuffer(row["matrix"], np.float64).reshape(-1, length)))
        found = []
        for row in (some_blocks.slice(i, 1).to_pylist()[0] for i in range(some_blocks.num_rows if trees else 0)):
            q_ids, q = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["matrix"], np.float64).reshape(-1, row["length"])
            best: list[list[tuple[float, int]]] = [[] for _ in q_ids]
            for boxes, cuts, ids, matrix in trees:
                bounds = np.maximum(q, 0) @ boxes[:, 1].T + np.minimum(q, 0) @ boxes[:, 0].T
                for j in range(len(q_ids)):
                    search(q[j], int(q_ids[j]), bounds[j], cuts, ids, matrix, best[j], k)
            hits = np.array([(-v, int(s)) for b in best for s, v in b], np.int64).reshape(-1, 2)
            found.append((np.repeat(q_ids, [len(b) for b in best]), hits[:, 0], hits[:, 1]))
        columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 3
        return pa.table([np.concatenate(c) for c in columns], names=["query_id", "vec_id", "score"])

    cell = ["row", "column", "length"]
    hits = shards.groupBy(*cell).cogroup(blocks.groupBy(*cell)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
