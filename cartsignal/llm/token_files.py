"""Token ids in seekable Zstandard files.

A file holds the documents of one doc_id range, in ascending order. Its parts:

1. a skippable frame, the directory: big-endian 64-bit file order and number of ids, then
   for each data frame the smallest and largest doc_id (little-endian, 64 bits each);
2. data frames, each compressed on its own: the number of documents (32 bits), their
   doc_ids (64 bits), a byte that is 0 where the doc_id is null, their numbers of ids
   (32 bits), then all ids (32 bits), little-endian throughout;
3. a seek table as the Zstandard seekable format lays it out: for each frame its compressed
   and decompressed size and the low 32 bits of the XXH64 of its content.

``zstd -d`` reads such a file whole. A reader that wants some documents finds their frames
in the directory and decompresses only these.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsignal.llm.encoding import text_encoder

#: Bytes of ids after which a frame, and of compressed frames after which a file, is closed.
FRAME_BYTES, FILE_BYTES = 1 << 18, 32 << 20

_DIRECTORY, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def _file_body(order: int, frames: list[tuple[bytes, int, int, int, int]], n_ids: int) -> bytes:
    """Everything of a file but its last four bytes, the seekable format's magic number."""
    spans = b"".join(struct.pack("<qq", low, high) for _, _, _, low, high in frames)
    directory = struct.pack(">qq", order, n_ids) + spans
    head = struct.pack("<II", _DIRECTORY, len(directory)) + directory
    entries = struct.pack("<III", len(head), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)
    entries += b"".join(struct.pack("<III", len(data), size, check) for data, size, check, _, _ in frames)
    table = struct.pack("<II", _SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IB", len(frames) + 1, 0x80)
    return b"".join([head, *(frame[0] for frame in frames), table])


def _frame(documents: list[tuple[int | None, bytes]]) -> tuple[bytes, int, int, int, int]:
    doc_ids = np.array([_NO_ID if d is None else d for d, _ in documents], "<i8")
    content = b"".join([
        struct.pack("<I", len(documents)),
        doc_ids.tobytes(),
        bytes(d is not None for d, _ in documents),
        np.array([len(ids) // 4 for _, ids in documents], "<u4").tobytes(),
        *(ids for _, ids in documents),
    ])
    check = xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
    return zstandard.compress(content, 1), len(content), check, int(doc_ids.min()), int(doc_ids.max())


def write_token_files(docs: DataFrame, path: str, vocabulary: Broadcast, end_id: int) -> None:
    """Write the token ids of every document of ``docs`` (doc_id, text) under ``path``.

    ``end_id`` follows each document; a null or empty text is that id alone. Null doc_ids come
    first, equal doc_ids in the order of their texts. An empty table gives no token file.

    Spark's own writer puts the bytes in place, on any file system, and commits each file
    once, so a lost or repeated task leaves nothing behind. It ends every record with the
    line separator: with one record to a file, that is the magic number of the format.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = text_encoder(vocabulary.value), struct.pack("<I", end_id)
        order = TaskContext.get().partitionId() << 32
        frames, documents, held, written, n_ids = [], [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                documents.append((doc_id.as_py(), ids))
                held += len(ids)
                n_ids += len(ids) // 4
                if held >= FRAME_BYTES:
                    frames.append(_frame(documents))
                    written += len(frames[-1][0])
                    documents, held = [], 0
                if written >= FILE_BYTES:
                    yield pa.record_batch({"file": pa.array([_file_body(order, frames, n_ids)], pa.binary())})
                    order, frames, written, n_ids = order + 1, [], 0, 0
        if documents:
            frames.append(_frame(documents))
        if frames:
            yield pa.record_batch({"file": pa.array([_file_body(order, frames, n_ids)], pa.binary())})

    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ranged.mapInArrow(encode, "file binary").select(F.col("file").cast("string"))
    magic = struct.pack("<I", _SEEKABLE).decode("latin-1")
    files.write.options(lineSep=magic, encoding="ISO-8859-1", maxRecordsPerFile=1).text(path)


def _documents(content: bytes, wanted: np.ndarray | None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, ids); only frames that may hold a wanted doc_id are decompressed."""
    n_frames, _, magic = struct.unpack("<IBI", content[-9:])
    size = struct.unpack_from("<I", content, 4)[0]
    if magic != _SEEKABLE:
        raise ValueError("not a seekable token file")
    table = np.frombuffer(content, "<u4", 3 * n_frames, len(content) - 9 - 12 * n_frames).reshape(-1, 3)
    spans = np.frombuffer(content, "<i8", 2 * (n_frames - 1), 24).reshape(-1, 2)
    assert 8 + size == table[0, 0]
    at, before = int(table[0, 0]), 0
    for (packed, _, check), (low, high) in zip(table[1:].tolist(), spans.tolist()):
        if wanted is None or np.searchsorted(wanted, low) < np.searchsorted(wanted, high, "right"):
            frame = zstandard.decompress(content[at : at + packed])
            if xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF != check:
                raise ValueError(f"a frame at byte {at} doesn't match its checksum")
            n = struct.unpack_from("<I", frame)[0]
            doc_ids = np.frombuffer(frame, "<i8", n, 4).tolist()
            known = frame[4 + 8 * n : 4 + 9 * n]
            place = 4 + 13 * n
            for doc_id, has_id, length in zip(doc_ids, known, np.frombuffer(frame, "<u4", n, 4 + 9 * n).tolist()):
                if wanted is None or has_id and wanted[min(np.searchsorted(wanted, doc_id), len(wanted) - 1)] == doc_id:
                    yield doc_id if has_id else None, before, frame[place : place + 4 * length]
                place, before = place + 4 * length, before + length
        at += packed


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it in all files), n_tokens and ids (little-endian 32-bit).

    With ``doc_ids`` only these documents are decompressed, and ``start`` is null for them.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("long")
    files = files.select("content", number(9).alias("file_order"))
    if doc_ids is None:
        # One row for each file of about FILE_BYTES: tens of MB for 100 TB of tokens.
        totals = files.select("file_order", number(17).alias("n_ids"))
        before = F.sum("n_ids").over(Window.orderBy("file_order")) - F.col("n_ids")
        files = files.join(F.broadcast(totals.select("file_order", before.alias("start"))), "file_order")
    else:
        files = files.withColumn("start", F.lit(None).cast("long"))
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, "<i8"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                rows, held = [], 0
                for doc_id, before, ids in _documents(content.as_py(), wanted):
                    rows.append((doc_id, None if start is None else start + before, len(ids) // 4, ids))
                    held += len(ids)
                    if held >= FILE_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return files.select("content", "start").mapInArrow(decode, _DOCUMENT)
