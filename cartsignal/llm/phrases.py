"""Phrases whose words stand together more often than chance explains, by Toivonen's method.

A phrase can only be frequent if both phrases that lack its first or last word are. A sample of
the documents proposes frequent phrases. One pass over all documents then counts these and
their negative border: the phrases not proposed whose parts were. If one of the border
is frequent, longer phrases that hold it are possible after all, and a further pass counts
those; this goes on until no pass finds more. All counts are those of the whole table,
whatever the sample holds. Most phrases of the border are rare, so each pass first counts hashes:
a phrase whose hash is rare is rare itself, and only the others are counted by their words.

The proposed phrases are shared with the workers as bit tables, whose size has a limit. Two phrases
that fall on one bit only cause more phrases to be counted, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.session import stored

#: Bits for each phrase in a table, in all of a table at most, and in one of the rows that it is gathered from.
PHRASE_BITS, MOST_BITS, ROW_BITS = 32, 1 << 27, 1 << 15
#: One document in so many is in the sample, where a phrase needs so many occurrences to be proposed.
SAMPLE_ONE_IN, SAMPLE_LEAST = 8, 2
#: Bytes of text that a worker splits into words at once, unless a single text is longer.
SLICE_BYTES = 1 << 22
#: Bytes of text for which there is one more range of hashes, whose counts a task adds up at once.
GROUP_BYTES = 1 << 23
#: Phrases of one language that are ranked together at first.
RANK_ROWS = 200_000

# Bytes as the words need them: small letters, spaces for tabs, and line breaks for all marks that end a piece.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_COUNTS = "lang string, size int, phrase string, n long"
_HASHED = np.dtype([("hash", np.uint64), ("n", np.uint32)])


_RANDOM = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _split(text: bytes) -> pa.Array:
    """What stands between the spaces of ``text``."""
    letters = np.frombuffer(b" " + text + b" ", np.uint8)
    space = letters == 32
    letters = letters[1:][~(space[1:] & space[:-1])]  # one space after each word, none before the first
    ends = np.flatnonzero(letters == 32)
    starts = np.concatenate([[0], ends + 1])
    spaced = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(starts), pa.py_buffer(letters)])
    coded = spaced.dictionary_encode()
    return pa.DictionaryArray.from_arrays(coded.indices, pc.binary_slice(coded.dictionary, 0, -1))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as places in a vocabulary, -1 wherever a piece ends; the vocabulary."""
    lines = b"\n".join(texts.cast(pa.binary()).fill_null(b"").to_pylist()) + b"\n"
    coded = _split(lines.translate(_READ).replace(b"\n", b" \n "))
    codes, vocabulary = coded.indices.to_numpy(), coded.dictionary
    return np.where(codes == vocabulary.index(b"\n").as_py(), -1, codes), vocabulary


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """64-bit hashes of words: the sum of their bytes' random numbers, each times a power by its place."""
    words = pa.concat_arrays([words])  # so that its bytes begin with the first word
    starts = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: starts[-1]]
    sizes = np.diff(starts)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], sizes)
    powers = np.cumprod(np.full(sizes.max(initial=0) + 1, _ODD))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_RANDOM[letters] * powers[place])])
    return _longer_hashes(sums[starts[1:]] - sums[starts[:-1]], np.uint64(xxhash.xxh64_intdigest(lang)))


def _longer_hashes(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer than those in ``start``."""
    mixed = (start ^ (start >> np.uint64(29))) * _ODD + word
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrase_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the phrases of 1 to ``longest`` words that begin at each place, from those of the words there."""
    phrases = [words]
    for size in range(2, longest + 1):
        phrases.append(_longer_hashes(phrases[-1][:-1], words[size - 1 :]))
    return phrases


def _allowed(tables: list[np.ndarray], words: np.ndarray, phrases: list[np.ndarray]) -> list[np.ndarray]:
    """For sizes from 2 on: where phrases begin whose parts are both in ``tables``."""
    inside, found = words >= 0, []
    for table, shorter in zip(tables, phrases):
        inside = inside & _holds(table, shorter)
        found.append(inside[:-1] & inside[1:])
        inside = found[-1]
    return found


def _tally(words: np.ndarray, places: np.ndarray, size: int, vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different phrases of ``size`` words that begin at ``places``, and how often each does."""
    key, shorter = words[places].astype(np.int64), []
    for k in range(1, size):
        if k > 1:  # numbers the phrases so far, which keeps the key within 64 bits
            coded = pa.array(key).dictionary_encode()
            key = coded.indices.to_numpy().astype(np.int64)
            shorter.append(coded.dictionary.to_numpy())
        key = key * len(vocabulary) + words[places + k]
    key, n = (x.to_numpy() for x in pa.array(key).value_counts().flatten())
    parts = []
    for k in range(size - 1, 0, -1):
        parts.insert(0, key % len(vocabulary))
        key = key // len(vocabulary)
        key = shorter.pop()[key] if k > 1 else key
    parts = [vocabulary.take(pa.array(p)) for p in [key, *parts]]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", vocabulary.type)), n


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language at a time, of about SLICE_BYTES unless a single one is longer."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch["text"].filter(pc.equal(langs.indices, code))
            bytes_so_far = pc.cumulative_sum(pc.binary_length(rows).cast(pa.int64()).fill_null(0)).to_numpy()
            for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(bytes_so_far // SLICE_BYTES)) + 1):
                yield lang, rows.slice(part[0], len(part))


@dataclass(frozen=True)
class _Pass:
    """What one pass counts: phrases that ``proposed`` allows and no table in ``counted`` did."""

    longest: int
    proposed: Broadcast
    counted: list[Broadcast]

    def places(self, lang: str, words: np.ndarray, vocabulary: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size from 2 on: where the phrases to count begin, and their hashes."""
        phrases = _phrase_hashes(_word_hashes(lang, vocabulary)[words], self.longest)
        wanted = _allowed(self.proposed.value, words, phrases)
        for earlier in self.counted:
            wanted = [now & ~before for now, before in zip(wanted, _allowed(earlier.value, words, phrases))]
        for size, found in enumerate(wanted, 2):
            places = np.flatnonzero(found)
            yield size, places, phrases[size - 1][places]


def _often_hashed(texts: DataFrame, least: int, what: _Pass, groups: int) -> list[np.ndarray]:
    """Bit tables, for sizes from 2 on, of the phrases whose hash occurs at least ``least`` times.

    Phrases with the same hash count together, so none that occurs so often is missing. Most phrases
    of the border are rare; their hashes take far less room than their words. ``groups`` is a power
    of two: the number of ranges of hashes that are added up apart.
    """
    shift = np.uint64(65 - groups.bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _slices(batches):
            for size, _, hashes in what.places(lang, *_words(rows)):
                hashes, n = np.unique(hashes, return_counts=True)
                packed = np.empty(len(hashes), _HASHED)
                packed["hash"], packed["n"] = hashes, n
                group = (hashes >> np.uint64(1) >> (shift - np.uint64(1))).astype(np.int64)
                starts = np.flatnonzero(np.diff(group, prepend=-1))
                ends = np.append(starts, len(hashes)) * _HASHED.itemsize
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
                sizes = pa.array(np.full(len(starts), size, np.int32))
                yield pa.record_batch([sizes, pa.array(group[starts]), binary.cast(pa.binary())], names=["size", "group", "packed"])

    def add_up(rows: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(rows["packed"].to_pylist()), _HASHED)
        order = np.argsort(packed["hash"])
        hashes = packed["hash"][order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        often = hashes[first][np.add.reduceat(packed["n"][order], first) >= least]
        return pa.table({"size": np.full(len(often), rows["size"][0].as_py(), np.int32), "hash": often.view(np.int64)})

    counted = texts.mapInArrow(count, "size int, group long, packed binary")
    often = stored(counted.groupBy("size", "group").applyInArrow(add_up, "size int, hash long"), "phrase-hashes")
    return _bit_tables(often, often.count(), range(2, what.longest + 1))


def _count(texts: DataFrame, what: _Pass, often: Broadcast) -> DataFrame:
    """How often each phrase of a pass occurs, of those in the tables ``often``.

    The first pass also counts all single words and, as phrase of size 0, their number.
    """

    def of_language(lang: str, rows: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        words, vocabulary = _words(rows)
        if not what.counted:
            places = np.flatnonzero(words >= 0)
            yield 0, pa.array([""]), np.array([len(places)])
            yield 1, *_tally(words, places, 1, vocabulary)
        for size, places, hashes in what.places(lang, words, vocabulary):
            yield size, *_tally(words, places[_holds(often.value[size - 2], hashes)], size, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _slices(batches):
            for size, phrases, n in of_language(lang, rows):
                same = [pa.repeat(pa.scalar(x, t), len(n)) for x, t in ((lang, pa.string()), (size, pa.int32()))]
                yield pa.record_batch([*same, phrases.cast(pa.string()), pa.array(n, pa.int64())], names=["lang", "size", "phrase", "n"])

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _bit_tables(hashes: DataFrame, number: int, sizes: range) -> list[np.ndarray]:
    """A bit table for each of ``sizes``, with the bits of ``hashes`` (size, hash; ``number`` rows) set."""
    size_bits = min(MOST_BITS, max(ROW_BITS, 1 << (PHRASE_BITS * number).bit_length()))
    bits = hashes.select("size", F.shiftrightunsigned("hash", 65 - size_bits.bit_length()).alias("bit"))
    rows = bits.groupBy("size", F.expr(f"bit div {ROW_BITS}").alias("row"))
    tables = [np.zeros(size_bits // 8, np.uint8) for _ in sizes]
    # At most one row for every ROW_BITS bits of a table, whatever the data.
    for r in rows.agg(F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits")).collect():
        start = r["row"] * ROW_BITS // 8
        tables[r["size"] - sizes.start][start : start + ROW_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return tables


def _tables(counts: DataFrame, longest: int) -> list[np.ndarray]:
    """Bit tables of the phrases in ``counts``, for each size below ``longest``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["lang", "size"]).aggregate([("phrase", "list")])
            for lang, size, phrases in zip(groups["lang"].to_pylist(), groups["size"].to_pylist(), groups["phrase_list"]):
                words = _split(b" ".join(phrases.values.cast(pa.binary()).to_pylist()))
                hashes = _word_hashes(lang, words.dictionary)[words.indices.to_numpy()].reshape(-1, size).T
                found = reduce(_longer_hashes, hashes[1:], hashes[0]).view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(found), size, np.int32)), pa.array(found)], names=["size", "hash"])

    shorter = counts.where(F.col("size").between(1, longest - 1)).select("lang", "size", "phrase")
    return _bit_tables(shorter.mapInArrow(hashed, "size int, hash long"), shorter.count(), range(1, longest))


def _adds(new: np.ndarray, old: np.ndarray) -> bool:
    """Whether ``new`` holds a hash that ``old`` doesn't; a bit of a smaller table stands for several of a larger one."""

    def part_adds(new: np.ndarray, old: np.ndarray) -> bool:
        new, old = (np.unpackbits(t, bitorder="little") for t in (new, old))
        new = new.reshape(len(old), -1).any(1) if len(new) > len(old) else np.repeat(new, len(old) // len(new))
        return bool((new & ~old.astype(bool)).any())

    parts = min(len(new), len(old)) * 8 // ROW_BITS  # so that only a part at a time takes a byte for each bit
    return any(map(part_adds, np.split(new, parts), np.split(old, parts)))


def _frequent(texts: DataFrame, least: int, longest: int, proposed: list[np.ndarray], groups: int) -> DataFrame:
    """Exact counts of all phrases with at least ``least`` occurrences in ``texts``."""
    share, counted, found = texts.sparkSession.sparkContext.broadcast, [], None
    while True:
        what = _Pass(longest, share(proposed), counted)
        often = _often_hashed(texts, least, what, groups) if any(t.any() for t in proposed) else proposed
        counts = _count(texts, what, share(often))
        counts = stored(counts.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
        counted, found = [*counted, what.proposed], counts if found is None else found.unionByName(counts)
        now = _tables(found, longest)
        if not any(map(_adds, now, proposed)):
            return found
        proposed = now


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """lang, size, phrase and n of all phrases of up to ``longest`` words with ``least`` occurrences.

    ``docs`` has doc_id, text and lang. A null text counts as empty, a null lang as ``und``.
    Words are what spaces and tabs part; no phrase goes over a mark ``.,;:!?`` or a line break. The
    letters A to Z are read as small ones. Rows repeated in full count every time. For each
    language, a row of size 0 with an empty phrase holds the number of its words, even if that is 0.
    """
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    nothing = [np.zeros(ROW_BITS // 8, np.uint8) for _ in range(1, longest)]
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 << (text_bytes // GROUP_BYTES).bit_length()
    proposed = _tables(_frequent(sample, SAMPLE_LEAST, longest - 1, nothing[1:], groups), longest) if longest > 2 else nothing
    return _frequent(texts, least, longest, proposed, groups)


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(16,0)")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words most belong together.

    A phrase with a occurrences is cut in two, whose parts have l and r. Its score is a² / (l r) in
    millionths, rounded down, for the cut that makes it lowest (the first of equal ones). A
    phrase that stands inside a longer one in ``inside_percent`` of its occurrences is left out.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; equal scores go by
    the larger a, then by phrase. A table without such phrases gives no row. See
    :func:`frequent_phrases` for odd rows.
    """
    found = frequent_phrases(docs, least, longest)
    counts = found.where("size > 0").select("lang", "phrase", "n")
    phrases = found.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    size = F.size("words")
    inner = phrases.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("inside"))
    alone = F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("a"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(alone)

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, size).alias("rest"))
    for words, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(words), F.col("n").alias(n)), ["lang", words])
    # Decimals of 38 digits hold these products exactly.
    cuts = cuts.withColumn("a2", _whole("a") * _whole("a") * F.lit(1_000_000).cast("decimal(7,0)"))
    cuts = cuts.withColumn("lr", _whole("l") * _whole("r")).withColumn("score", F.expr("a2 div lr"))
    lowest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")

    # A language may hold most phrases, so parts of it are ranked before the whole.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = max(1, found.count() // RANK_ROWS)
    by_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(by_part)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = first.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
