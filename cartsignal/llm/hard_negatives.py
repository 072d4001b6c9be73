"""Hard negatives for contrastive training, found by cover trees over norm-augmented vectors.

A row's score is its inner product with an anchor. One more component gives all vectors the same
norm, so they lie on a sphere, where a larger inner product is a smaller angle. A cover tree
gathers them there: each node has a centre and a covering angle that holds all its rows, and
the angle halves from level to level. The angle between anchor and centre then bounds the
scores of a whole node. The descent takes the node of the highest bound first, leaves out nodes
that lie outside the wanted range of scores or below the rows found, and computes the others exactly.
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

#: Vectors in a tree, queries compared with it at once, and rows too few to be a node of their own.
TREE_ROWS, QUERY_ROWS, LEAF_ROWS = 2048, 512, 8
_LONG = (1 << 63) - 1
_TREE = "dimension int, block long, values array<long>, vec_id array<long>, label array<long>, nodes array<double>"


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows, and the nodes: centre, first row, rows of its own, first child, children, cosine of its angle.

    centre and first row are places in that order. The rows of a node's own are those in no child.
    """
    wide = vectors.astype(float)
    norms = np.einsum("ij,ij->i", wide, wide)
    norm = max(norms.max(), 1)
    lift = np.sqrt(norm - norms)  # the component that gives every row the same norm
    cosines = np.clip((wide @ wide.T + np.outer(lift, lift)) / norm, -1, 1)
    order: list[np.ndarray] = []
    nodes, waiting, placed = [[0, 0, 0, 0, 0, cosines[0].min()]], [(0, np.arange(len(wide)))], 0
    for at, rows in waiting:  # grows while it runs: all nodes of a level come before the next level
        angle = np.arccos(nodes[at][5])
        own, nodes[at][3] = [], len(nodes)
        near = np.cos(angle / 2)
        while len(rows) > LEAF_ROWS and angle > 1e-6:
            covered = cosines[rows[0], rows] >= near
            child, rows = rows[covered], rows[~covered]
            if len(child) > LEAF_ROWS:
                waiting.append((len(nodes), child))
                nodes.append([child[0], 0, 0, 0, 0, cosines[child[0], child].min()])
            else:
                own.append(child)
        own = np.concatenate([*own, rows])
        nodes[at][1:3], nodes[at][4] = [placed, len(own)], len(nodes) - nodes[at][3]
        placed += len(own)
        order.append(own)
    rows = np.concatenate(order)
    tree = np.array(nodes)
    place = np.empty(len(rows))
    place[rows] = np.arange(len(rows))
    tree[:, 0] = place[tree[:, 0].astype(int)]
    return rows, tree


class CoverTree:
    """Searches the rows of one tree for the highest scores within a range."""

    def __init__(self, values: np.ndarray, ids: np.ndarray, labels: np.ndarray, nodes: np.ndarray) -> None:
        self.vectors, self.ids, self.labels = values.reshape(len(ids), -1), ids, labels
        nodes = nodes.reshape(-1, 6)
        self.centres, self.first, self.own, self.child, self.children = nodes[:, :5].astype(int).T
        self.cos, self.sin = nodes[:, 5], np.sqrt(1 - nodes[:, 5] ** 2)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.wide = self.vectors.astype(float)
        self.norm = np.sqrt(max((self.wide**2).sum(1).max(), 1))

    def _exact(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and ``query`` in a type in which their products are exact."""
        exact = int(np.abs(query).max(initial=0)) * self.largest * len(query) < 1 << 53
        return (self.wide, query.astype(float)) if exact else (self.vectors, query)

    def _bounds(self, scores: np.ndarray, nodes: slice, length: float) -> tuple[np.ndarray, np.ndarray]:
        cos = np.clip(scores / length, -1, 1)
        sin, near, off = np.sqrt(1 - cos**2), self.cos[nodes], self.sin[nodes]
        high = np.where(cos < near, cos * near + sin * off, 1)
        low = np.where(cos > -near, cos * near - sin * off, -1)
        return (low - 1e-6) * length, (high + 1e-6) * length

    def search(self, query: np.ndarray, own_id: int, label: int, same: bool, low: int, high: int, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The k best (-score, vec_id) of ``best`` and of the rows with a score from ``low`` to ``high``.

        Only rows of the query's ``label`` count, or, unless ``same``, only those of other labels.
        """
        vectors, query = self._exact(query)
        length = max(float(np.sqrt((query.astype(float) ** 2).sum())), 1e-9) * self.norm
        reached = max(low, -best[-1][0]) if len(best) == k else low
        frontier = [(-np.inf, 0)]
        while frontier and -frontier[0][0] >= reached:
            node = heapq.heappop(frontier)[1]
            rows = slice(self.first[node], self.first[node] + self.own[node])
            scores = vectors[rows] @ query
            fits = (scores >= reached) & (scores <= high) & ((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)
            if fits.any():
                scores, ids = scores[fits], self.ids[rows][fits]
                if len(ids) > k:
                    top = scores >= np.partition(scores, -k)[-k]
                    scores, ids = scores[top], ids[top]
                order = np.lexsort((ids, -scores))[:k]
                best = sorted([*best, *((-int(s), i) for s, i in zip(scores[order].tolist(), ids[order].tolist()))])[:k]
                reached = max(low, -best[-1][0]) if len(best) == k else low
            if self.children[node]:
                nodes = slice(self.child[node], self.child[node] + self.children[node])
                lower, upper = self._bounds(vectors[self.centres[nodes]] @ query, nodes, length)
                for n in np.flatnonzero((upper >= reached) & (lower <= high)).tolist():
                    heapq.heappush(frontier, (-upper[n], nodes.start + n))
        return best


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension, block, values, ids, labels in zip(*(batch[c] for c in ("dimension", "block", "values", "vec_id", "label"))):
            vectors, ids, labels = values.values.to_numpy().reshape(len(ids), -1), ids.values.to_numpy(), labels.values.to_numpy()
            rows, nodes = cover_tree(vectors)
            arrays = [[x.ravel()] for x in (vectors[rows], ids[rows], labels[rows], nodes)]
            yield pa.record_batch([pa.array([dimension.as_py()], pa.int32()), pa.array([block.as_py()]), *map(pa.array, arrays)], names=["dimension", "block", "values", "vec_id", "label", "nodes"])


def _best(queries: DataFrame, trees: DataFrame, same: bool, k: int) -> DataFrame:
    """The k rows of the highest scores for each of ``queries`` (anchor_id, label, low, high, vector, dimension)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                values, anchors, labels, lows, highs = (batch[f"query_{c}"][row].values.to_numpy() for c in ("values", "anchor_id", "label", "low", "high"))
                tree = CoverTree(*(batch[c][row].values.to_numpy() for c in ("values", "vec_id", "label", "nodes")))
                for query, anchor, label, low, high in zip(values.reshape(len(anchors), -1), *(x.tolist() for x in (anchors, labels, lows, highs))):
                    key = (anchor, low, high)
                    found[key] = tree.search(query, anchor, label, same, low, high, k, found.get(key, []))
        rows = [(*key, i, -s) for key, best in found.items() for s, i in best]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "low", "high", "vec_id", "score"])

    blocks = stored(in_blocks(queries, QUERY_ROWS, "anchor_id", "label", "low", "high"), "queries")
    found = tiles(blocks, trees).mapInArrow(search, "anchor_id long, low long, high long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a range.

    ``vectors`` has vec_id, embedding and label. Components count as floor(scale * x), so scores are
    whole numbers, which must fit 64 bits. A negative's score lies from ``least_percent`` to
    ``most_percent`` of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; the highest scores come first, equal ones by vec_id.

    Rows with a null vec_id, label or vector, or with a null, infinite or undefined component, take no
    part; nor do empty vectors. Vectors of different lengths aren't compared, and a row repeated in full
    counts once. An empty table, or one without anchors, gives no row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    usable = stored(usable.distinct().withColumn("dimension", F.size("vector")), "vectors")
    trees = stored(in_blocks(usable, TREE_ROWS, "vec_id", "label").mapInArrow(_plant, _TREE), "cover-trees")

    anchors = usable.where("is_anchor").withColumnRenamed("vec_id", "anchor_id").drop("is_anchor")
    any_score = {"low": F.lit(-_LONG), "high": F.lit(_LONG)}
    near = _best(anchors.withColumns(any_score), trees, True, positives)
    percent = F.col("positive_score").cast("decimal(25,0)")
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.withColumn("low", F.ceil(percent * least_percent / 100).cast("long")).withColumn("high", F.floor(percent * most_percent / 100).cast("long"))
    near = stored(near.where("low <= high"), "positives")
    ranges = near.select("anchor_id", "low", "high").distinct()
    far = _best(anchors.join(ranges, "anchor_id"), trees, False, negatives)
    found = near.join(far, ["anchor_id", "low", "high"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
