"""Best-fit packing of documents into training sequences of a fixed length.

Documents and gaps are ordered by size. In one sweep, every document of a size looks up its
successor: the smallest gap that still holds it. Where more documents want the gaps of a size
than there are, rank decides; the rest go on to the next larger gaps, and open new sequences
when none is left. All gaps are then updated, and the sweep goes on with the next smaller
documents. Documents of one length are interchangeable, so a sweep needs only how many there
are of each length: at most one number for each length up to the sequence length, whatever the
size of the corpus. Ranking the documents and giving each its place is Spark's work.
"""

from __future__ import annotations

import bisect
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.encoding import text_encoder
from cartsignal.session import stored

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, vocabulary: Broadcast, sequence_tokens: int, end_id: int) -> DataFrame:
    """One row for each piece of a document: where it starts, its length and the checksum of its ids.

    Only documents longer than a sequence are cut; the first piece takes what doesn't fill one.
    ``task_rank`` counts a task's pieces of the same length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end, task = text_encoder(vocabulary.value), struct.pack("<I", end_id), TaskContext.get().partitionId()
        seen = [0] * (sequence_tokens + 1)
        names = [c.split()[0] for c in _PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                stop = (n - 1) % sequence_tokens + 1
                start = piece = 0
                while start < n:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + sequence_tokens, piece + 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def sweep(counts: dict[int, int], sequence_tokens: int) -> np.ndarray:
    """Places for so many pieces of each length, as rows (length, first rank, first sequence, offset).

    Pieces of a length, from the first rank up to that of the length's next row, go to
    consecutive sequences at that offset.
    """
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    sizes: list[int] = []  # free tokens that some gap has, ascending
    opened = 0

    def free(size: int, first: int, n: int) -> None:
        if size and n:
            if not gaps[size]:
                bisect.insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(sizes, length)
            if k < len(sizes):
                size = sizes[k]
                first, n = gaps[size].pop()
                taken = min(n, left)
                if taken < n:
                    gaps[size].append((first + taken, n - taken))
                elif not gaps[size]:
                    sizes.pop(k)
            else:
                size, first, taken = sequence_tokens, opened, -(-left // (sequence_tokens // length))
                opened += taken
            places.append((length, rank, first, sequence_tokens - size))
            free(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return np.array(places, np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: Broadcast, sequence_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every piece of every document (doc_id, text) in a sequence of at most ``sequence_tokens``.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null or empty
    text is the end id alone. Rows that share a doc_id, or are repeated, are documents of their
    own. An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, vocabulary, sequence_tokens, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most sequence_tokens rows
    places = sweep({r.length: r.n for r in counts}, sequence_tokens)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(by_task.select("length", "task", before.alias("rank_before")), ["length", "task"])
    ranked = ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank_before") + F.col("task_rank")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 62 - sequence_tokens.bit_length()  # a length and a rank in one sortable number
        keys = (places[:, 0] << shift) + places[:, 1]
        order = np.argsort(keys)
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = places[order[np.searchsorted(keys[order], (length << shift) + rank, "right") - 1]]
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.record_batch(columns, names=[c.split()[0] for c in _PLACED.split(", ")])

    return ranked.mapInArrow(place, _PLACED)
