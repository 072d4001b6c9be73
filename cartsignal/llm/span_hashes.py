"""Document fingerprints from prefix polynomial hashes.

One pass over a text stores the polynomial hash of every prefix, modulo two primes. From these
arrays any span's hash takes two look-ups, so spans of any length and place are compared in
constant time, and a binary search finds how far two texts agree from given places. A text's
fingerprint is the hash of the whole, then the smallest hashes of all its spans of WINDOW
characters: texts that share passages, wherever they stand, share these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PRIMES, BASES = (2**31 - 1, 2**31 - 19), (1_103_515_245, 1_220_703_125)
#: Characters of a span, spans that a fingerprint keeps, and characters hashed at once.
WINDOW, KEPT, SEGMENT = 12, 64, 1 << 20


@lru_cache(maxsize=12)
def _powers(which: int, inverse: bool, length: int) -> np.ndarray:
    """Powers of a base, or of its inverse, modulo its prime; by doubling."""
    prime = PRIMES[which]
    base = pow(BASES[which], -1 if inverse else 1, prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < length:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(base, len(powers), prime)), prime)])
    return powers


def _mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - values // np.uint64(prime) * np.uint64(prime)


class PrefixHashes:
    """Hashes of all prefixes of a text: sums of characters times powers of a base."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length, self._room = len(codes), 1 << max(16, len(codes).bit_length())
        self._sums = []
        for which in range(len(PRIMES)):
            terms = _mod(codes * _powers(which, False, self._room)[: len(codes)], PRIMES[which])
            self._sums.append(_mod(np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)]), PRIMES[which]))

    def spans(self, starts: slice | int, length: int, which: int = 0) -> np.ndarray:
        """Hashes of the spans of this length, whatever their place."""
        starts = slice(starts, starts + 1) if isinstance(starts, int) else starts
        first = self._sums[which][: self.length - length + 1][starts]
        last = self._sums[which][length:][starts]
        difference = _mod(last + np.uint64(PRIMES[which]) - first, PRIMES[which])
        return _mod(difference * _powers(which, True, self._room)[: self.length + 1][starts][: len(first)], PRIMES[which])

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of this length are equal, but for a chance of about 2**-62."""
        return all(self.spans(start, length, w)[0] == other.spans(other_start, length, w)[0] for w in range(len(PRIMES)))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters the texts have in common from these places on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, other_start, middle) else (low, middle - 1)
        return low


@lru_cache(maxsize=8)
def _hashed(text: str) -> PrefixHashes:
    return PrefixHashes(text)


def _smallest(values: np.ndarray) -> np.ndarray:
    """The KEPT smallest distinct values; most texts need only part of them sorted."""
    part = np.unique(np.partition(values, 2 * KEPT)[: 2 * KEPT] if len(values) > 2 * KEPT else values)
    return part[:KEPT] if len(part) >= KEPT or len(values) <= 2 * KEPT else np.unique(values)[:KEPT]


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """16 hexadecimal digits for the whole text, then 8 for each span kept, ascending.

    A text shorter than a span is one span. The empty text has no spans.
    """
    whole, kept = [0, 0], np.empty(0, np.uint64)
    for start in range(0, len(text), SEGMENT):
        part = text[start : start + SEGMENT + WINDOW - 1]
        hashes = _hashed(part)
        spans = hashes.spans(slice(None), min(WINDOW, hashes.length))
        if start == 0 or hashes.length >= WINDOW:  # a shorter rest was part of the segment before
            # An odd factor spreads the hashes, so that the smallest are spans like any other.
            mixed = spans * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            kept = _smallest(np.concatenate([kept, mixed]))
        size = min(SEGMENT, len(text) - start)
        for which, prime in enumerate(PRIMES):
            whole[which] = (whole[which] * pow(BASES[which], size, prime) + int(hashes.spans(0, size, which)[0]) + size) % prime
    return "".join(f"{h:08x}" for h in whole + kept.tolist())


def likeness(a: str, b: str) -> float:
    """Estimated share of the spans of either text that both have, from their fingerprints."""
    if a == b:
        return 1.0
    spans = [{f[k : k + 8] for k in range(16, len(f), 8)} for f in (a, b)]
    union = sorted(spans[0] | spans[1])[:KEPT]
    return sum(s in spans[0] and s in spans[1] for s in union) / max(1, len(union))


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprints of the column ``text`` and of the columns ``others``, and how alike they are.

    Adds, to the other columns of ``rows``: fingerprint and, for each other column c,
    c_fingerprint, c_likeness (0 to 1) and c_common_start, the characters that both texts begin
    with. The texts themselves go. A null text counts as empty; two empty texts are alike.
    """
    keys = [c for c in rows.columns if c not in (text, *others)]
    added = ["fingerprint string"] + [f"`{c}_{n}` {t}" for c in others for n, t in (("fingerprint", "string"), ("likeness", "double"), ("common_start", "long"))]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keys] + added)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in added]
            for k in range(batch.num_rows):
                own = batch[text][k].as_py() or ""
                values: list = [fingerprint(own)]
                for c in others:
                    other = batch[c][k].as_py() or ""
                    print_ = fingerprint(other)
                    values += [print_, likeness(values[0], print_), common_start(own, other)]
                for column, value in zip(columns, values):
                    column.append(value)
            types = [pa.string()] + [pa.string(), pa.float64(), pa.int64()] * len(others)
            names = keys + [a.split()[0].strip("`") for a in added]
            yield pa.record_batch([batch[c] for c in keys] + [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.mapInArrow(compare, schema)


def common_start(a: str, b: str) -> int:
    """Characters that both texts begin with, found segment by segment."""
    for start in range(0, min(len(a), len(b)), SEGMENT):
        parts = [_hashed(t[start : start + SEGMENT]) for t in (a, b)]
        if (common := parts[0].common_extension(0, parts[1], 0)) < SEGMENT:
            return start + common
    return min(len(a), len(b))
