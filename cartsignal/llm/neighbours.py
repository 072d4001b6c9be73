"""Nearest neighbours by cosine, as a join of two blocked matrices.

Query and candidate vectors are gathered in blocks, and every pair of blocks is one tile. A
tile is first multiplied in 8-bit integers. The rounding error of both sides is known, so each
product comes with bounds; a pair whose upper bound is below a query's k-th best lower bound
can't be among its nearest. The pairs that survive are computed in double precision on the
original vectors and pushed on the query's heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.tiles import in_blocks, tiles
from cartsignal.session import stored

#: Vectors in a block, and surviving pairs computed at once.
BLOCK, PAIRS = 2048, 1 << 16


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and how far each is off."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def _bounds(q: tuple, c: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all cosines of a tile, from its integer product."""
    # Products of 8-bit integers stay exact in single precision up to 1,040 dimensions, else in double.
    kind = np.float32 if q[0].shape[1] <= 1040 else np.float64
    near = (q[0].astype(kind) @ c[0].astype(kind).T) * np.outer(q[1], c[1])
    # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, and |x'| <= 1 + |x - x'|; the rest is rounding of sums.
    error = q[2][:, None] + (1 + q[2][:, None]) * c[2] + 1e-6
    return near - error, near + error


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    scale_a, scale_b = np.abs(a).max(1, keepdims=True), np.abs(b).max(1, keepdims=True)
    a, b = a / scale_a, b / scale_b
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def search_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, heaps: dict) -> None:
    """Push a tile's nearest candidates on the heaps: of each query, the k best (cosine, -vec_id)."""
    own = query_ids[:, None] == ids
    low, high = _bounds(_quantised(queries), _quantised(vectors))
    low[own] = high[own] = -np.inf
    k_th = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    reached = np.array([h[0][0] if len(h := heaps.get(i, ())) == k else -np.inf for i in query_ids.tolist()])
    row, column = np.nonzero((high >= np.maximum(k_th, reached)[:, None]) & ~own)
    for at in range(0, len(row), PAIRS):
        r, c = row[at : at + PAIRS], column[at : at + PAIRS]
        scores = cosines(queries[r], vectors[c])
        order = np.lexsort((ids[c], -scores, r))
        r, c, scores = r[order], c[order], scores[order]
        place = np.arange(len(r)) - np.searchsorted(r, r)
        best = place < k
        for query, score, vec_id in zip(query_ids[r[best]].tolist(), scores[best].tolist(), ids[c[best]].tolist()):
            heap = heaps.setdefault(query, [])
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` (vec_id, embedding) nearest to each row for which ``is_query`` holds.

    Returns query_id, rank, vec_id and score (the cosine); ties go to the smaller vec_id. A query
    is never its own neighbour. Rows with a null vec_id take no part, nor do vectors that are
    null, empty, zero or hold a null, infinite or undefined component. Vectors of different
    lengths aren't compared, and a row repeated in full counts once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query")
    )
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite).distinct()
    usable = stored(usable.withColumn("dimension", F.size("vector")), "vectors")
    queries = in_blocks(usable.where("query"), BLOCK, "vec_id")
    pairs = tiles(queries, in_blocks(usable, BLOCK, "vec_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        columns = ("query_vec_id", "query_values", "vec_id", "values")
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, ids, values = (batch[c][row].values.to_numpy() for c in columns)
                search_tile(queries.reshape(len(query_ids), -1), query_ids, values.reshape(len(ids), -1), ids, k, heaps)
        rows = [(query, -i, score) for query, heap in heaps.items() for score, i in heap]
        found = list(zip(*rows)) or [(), (), ()]
        names, types = ("query_id", "vec_id", "score"), (pa.int64(), pa.int64(), pa.float64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(found, types)], names=names)

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
