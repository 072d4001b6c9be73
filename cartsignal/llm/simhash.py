"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits agree on most of their blocks of bits. Fingerprints
are therefore grouped by every choice of blocks that must agree, and compared within these
groups only. The comparison is bit-sliced: a group's fingerprints are stored as vertical bit
planes, 64 of them to a machine word, so that one logical operation updates 64 distances, held
in carry-save bitwise counters. As soon as all distances of a block exceed the radius, the
block is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.components import components
from cartsignal.session import stored

SEED = 42
#: Words of a text that are hashed at once.
SEGMENT_WORDS = 1 << 17
#: Fingerprints of one group that a task compares; larger groups are dealt out in pairs of slices.
SLICE = 2048
#: 64-fingerprint words in a block, and fingerprints compared with a block at once.
BLOCK_WORDS, BLOCK_QUERIES = 16, 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    rest, words, ones, n = (text or "").encode().lower(), [], np.zeros(64, np.int64), 0
    while rest or words:
        words += rest.split(None, SEGMENT_WORDS)
        rest = words.pop() if len(words) > SEGMENT_WORDS else b""
        if not n and not rest and len(words) < shingle:
            shingles = [b" ".join(words)] if words else []
        else:
            shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)]))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += len(hashes)
        words = words[len(words) - shingle + 1 :] if rest else []
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, ..., words): bit b of 64 values in each word of plane b; the last axis is sliced."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), np.uint64)
    padded[..., : values.shape[-1]] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(*padded.shape, 8), axis=-1, bitorder="little")
    packed = np.packbits(np.moveaxis(bits, -1, 0), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """(queries, words): a bit for each fingerprint in ``planes`` that differs in at most ``radius`` bits."""
    counters: list[np.ndarray] = []
    shape = np.broadcast_shapes((len(queries), 1), planes.shape[1:])
    near = np.full(shape, ~np.uint64(0))
    counters = [np.zeros(shape, np.uint64) for _ in range((radius + 1).bit_length())]
    for b in range(64):
        query_bits = np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1))
        carry = planes[b] ^ query_bits[:, None]
        for k, held in enumerate(counters):
            counters[k], carry = held ^ carry, held & carry
        over = np.ones(shape, np.uint64) * ~np.uint64(0)  # counters equal radius + 1: the first value beyond it
        for k, held in enumerate(counters):
            over &= held if radius + 1 >> k & 1 else ~held
        near &= ~over
        if b % 8 == 7 and not near.any():
            break
    return near


def _reach(near: np.ndarray, size: int) -> np.ndarray:
    """For each of a group's members the first one it is linked with, through others too."""
    first, unseen = np.arange(size), np.ones(size, bool)
    for k in range(size):
        if unseen[k]:
            frontier = np.array([k])
            unseen[k] = False
            while len(frontier):
                bits = np.bitwise_or.reduce(near[frontier], axis=0)
                linked = np.unpackbits(bits.view(np.uint8), bitorder="little")[:size].astype(bool)
                frontier = np.flatnonzero(linked & unseen)
                unseen[frontier] = False
                first[frontier] = k
    return first


def link_small(groups: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """First linked member of each member, for many groups of up to 64 at once (rows of a matrix)."""
    planes, most = bit_planes(groups), int(sizes.max())
    present = ~np.uint64(0) >> (64 - sizes).astype(np.uint64)
    near = np.stack([within_radius(groups[:, s], planes, radius)[:, 0] & present for s in range(most)], axis=1)
    while True:
        reached = near.copy()
        for s in range(most):
            has = np.uint64(0) - (near >> np.uint64(s) & np.uint64(1))
            reached |= has & near[:, s : s + 1]
        if (reached == near).all():
            break
        near = reached
    lowest = near & (~near + np.uint64(1))
    return np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64)


def link_large(members: np.ndarray, radius: int) -> np.ndarray:
    """First linked member of each member of one group, block by block."""
    planes = bit_planes(members)
    near = np.zeros((len(members), planes.shape[-1]), np.uint64)
    for q in range(0, len(members), BLOCK_QUERIES):
        for w in range(0, planes.shape[-1], BLOCK_WORDS):
            block = within_radius(members[q : q + BLOCK_QUERIES], planes[:, None, w : w + BLOCK_WORDS], radius)
            near[q : q + BLOCK_QUERIES, w : w + BLOCK_WORDS] = block
    if len(members) % 64:
        near[:, -1] &= ~np.uint64(0) >> np.uint64(64 - len(members) % 64)
    return _reach(near, len(members))


def _links(radius: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            groups = [np.array(m, np.int64) for m in batch["members"].to_pylist()]
            small = sorted((g for g in groups if len(g) <= 64), key=len)
            for k in range(0, len(small), 1024):
                part = small[k : k + 1024]
                sizes = np.array([len(g) for g in part])
                matrix = np.zeros((len(part), 64), np.int64)
                for row, g in zip(matrix, part):
                    row[: len(g)] = g
                first = link_small(matrix.view(np.uint64), sizes, radius)
                row, column = np.nonzero((first != np.arange(first.shape[1])) & (np.arange(first.shape[1]) < sizes[:, None]))
                found.append((matrix[row, column], matrix[row, first[row, column]]))
            for g in groups:
                if len(g) > 64:
                    first = link_large(g.view(np.uint64), radius)
                    linked = first != np.arange(len(g))
                    found.append((g[linked], g[first[linked]]))
            a, b = map(np.concatenate, zip(*found))
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return find


def close_fingerprints(fingerprints: DataFrame, radius: int = 2, blocks: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within the radius.

    Within a group each fingerprint is linked with the first it is connected to, never with
    all. A group of more than SLICE members is cut into slices by hash, and every pair of
    slices is compared by a task of its own.
    """
    width = 64 // blocks
    block_masks = [((1 << (64 if k == blocks - 1 else width * (k + 1))) - 1) ^ ((1 << width * k) - 1) for k in range(blocks)]
    masks = [sum(kept) for kept in combinations(block_masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    same = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    keyed = fingerprints.select("fingerprint", F.inline(same))
    shared = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    grouped = keyed.join(shared, ["choice", "bits"]).withColumn("slices", slices).withColumn("own", own)
    grouped = grouped.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    members = grouped.groupBy("choice", "bits", *pair).agg(F.collect_list("fingerprint").alias("members"))
    return members.where(F.size("members") > 1).select("members").mapInArrow(_links(radius), "a long, b long")


def with_components(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``prints`` (doc_id, fingerprint, others) with each row's component_id: the smallest doc_id it reaches.

    A component whose doc_ids are all null has a null id.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = components(close_fingerprints(distinct, radius))
    linked = distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left")
    linked = linked.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(least, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id of every document (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius`` bits; component_id
    is the smallest doc_id that a document reaches through links, itself included. Null, empty
    and blank texts have fingerprint 0. Repeated rows stay; an empty table gives no rows.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint"))
    return with_components(stored(prints, "fingerprints"), radius).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, that of the smallest doc_id; same columns."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.monotonically_increasing_id().alias("number"),
        fingerprint_column(F.col("text"), shingle).alias("fingerprint"),
    )
    rows = stored(rows, "fingerprinted-documents")  # fixes the row numbers
    found = with_components(rows.select("row.doc_id", "number", "fingerprint"), radius)
    first = F.min_by("number", F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    return rows.join(found.groupBy("component").agg(first.alias("number")), "number", "left_semi").select("row.*")
