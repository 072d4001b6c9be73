"""Grades texts by ordinal regression on rated examples.

A text's features are its words and a few traits of its form, hashed to 64 bits. One weight for
each feature gives a score; ordered thresholds on that score part the grades (a cumulative-link
model with the logistic link). All grades share the weights, so rare grades learn from common
ones. The model gives each text an expected grade and the probability of a grade or better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that a fit reads at most, and rated texts that must share a feature for it to get a weight.
MAX_RATED, MIN_TEXTS = 10_000, 4
#: Words of a long text that are looked at together.
SEGMENT_WORDS = 1 << 17
SYMBOLS = b"!#$%&*|=+<>{}[]\\^~_@"


def _level(share: float) -> int:
    """0 for none, then one level for each doubling up to all."""
    return 0 if share <= 0 else max(1, 8 + int(np.floor(np.log2(share))))


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashes of the text's lower-case words, and of levels that say how it is written."""
    rest, seen = (text or "").encode(), set()
    n = capitals = symbols = digits = letters = 0
    while rest:
        words = rest.split(None, SEGMENT_WORDS)
        rest = words.pop() if len(words) > SEGMENT_WORDS else b""
        joined = b" ".join(words)
        n, letters = n + len(words), letters + len(joined) - len(words) + 1
        capitals += sum(map(bytes.isupper, words))
        symbols += len(joined) - len(joined.translate(None, SYMBOLS))
        digits += len(joined) - len(joined.translate(None, b"0123456789"))
        seen.update(w.strip(b".,;:!?\"'()") for w in joined.lower().split(b" "))
    lines = (text or "").split("\n")
    levels = {
        "capitals": _level(capitals / max(n, 1)),
        "symbols": _level(symbols / max(letters, 1)),
        "digits": _level(digits / max(letters, 1)),
        "variety": _level(len(seen) / max(n, 1)),
        "repeated lines": _level(1 - len(set(lines)) / len(lines)),
        "word length": min(15, letters // max(n, 1)),
        "length": n.bit_length(),
    }
    forms = [f"\n{name} {level}".encode() for name, level in levels.items()]
    return np.array([xxhash.xxh64_intdigest(f) for f in (*seen, *forms)], np.uint64).view(np.int64)


@dataclass(frozen=True)
class Grader:
    """weights by feature, and the thresholds between grades 0, 1, 2 and so on, ascending."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2 and so on."""
        score = sum(map(self.weights.get, self.weights.keys() & set(features.tolist())))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit(features: np.ndarray, sizes: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 150, decay: float = 1e-4) -> Grader:
    """Maximum likelihood with a small L2 penalty, by gradient steps of adaptive size.

    ``features`` holds those of all texts, one text after the other; ``sizes`` says how many each has.

    Grades without examples keep thresholds at the shares of a uniform prior.
    """
    known, column = np.unique(features, return_inverse=True)
    common = np.bincount(column, minlength=len(known)) >= MIN_TEXTS
    used = common[column]
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[used]
    column = (np.cumsum(common, dtype=np.int32) - 1)[column[used]]
    counts = np.bincount(grades, minlength=n_grades) + 1.0
    below = np.cumsum(counts)[:-1] / counts.sum()
    # Thresholds are the first one and the logarithms of the gaps to the next, so they stay in order.
    start = np.log(below / (1 - below))
    values = np.concatenate([np.zeros(int(common.sum())), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    n_weights, n_texts = int(common.sum()), max(len(sizes), 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    unpack = lambda v: np.cumsum(np.concatenate([v[n_weights : n_weights + 1], np.exp(v[n_weights + 1 :])]))
    for step in range(1, steps + 1 if len(sizes) else 1):
        thresholds = unpack(values)
        score = np.bincount(row, values[column], minlength=len(sizes))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grades + k], -500, 500))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.bincount(grades, -slope_up, n_grades)[:-1] + np.bincount(grades, slope_low, n_grades)[1:]
        from_here = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves all thresholds after it
        gaps = np.concatenate([from_here[:1], from_here[1:] * np.exp(values[n_weights + 1 :])])
        gradient = np.concatenate([np.bincount(column, (slope_up - slope_low)[row], n_weights), gaps]) / n_texts
        gradient[:n_weights] += decay * values[:n_weights]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Grader(dict(zip(known[common].tolist(), values[:n_weights].tolist())), unpack(values))


def fit_grader(rated: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> Grader:
    """Fit on rows (doc_id, text, grade) of ``rated``, grades from 0; on about ``max_rated`` of them, if there are more.

    They are drawn by doc_id, so null texts and copies have the share in the sample that they have in ``rated``.
    """

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features, na_action=None)

    drawn = rated.where(F.col("grade").between(0, n_grades - 1))
    share = max_rated / max(1, drawn.count())
    drawn = drawn.where(F.shiftrightunsigned(F.xxhash64(F.lit("rated"), "doc_id"), 11) * F.lit(2.0**-53) < share)
    rows = drawn.select(of("text").alias("features"), F.col("grade").cast("int")).limit(int(1.1 * max_rated)).toArrow()
    features = rows["features"].combine_chunks()
    return fit(features.flatten().to_numpy(), features.value_lengths().to_numpy(), rows["grade"].to_numpy(), n_grades)


def grade_column(text: Column, grader: Grader) -> Column:
    """A struct of expected_grade and tail_probability: that of the highest grade."""

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            tails = np.array([grader.tails(text_features(t)) for t in texts]).reshape(len(texts), len(grader.thresholds))
            yield pd.DataFrame({"expected_grade": tails.sum(1), "tail_probability": tails[:, -1]})

    return grade(text)


def rate_labels(labels: DataFrame) -> DataFrame:
    """doc_id and grade from labels: 0 toxic, 1 of low quality, 2 neither; the worst, if there are several."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1), 2)
    return labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")


def select_by_grade(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text has the highest grade with probability ``least`` or more.

    Keeps all columns and adds ``grading``, a struct of expected_grade and tail_probability, which
    goes by ``_grading`` if ``docs`` has a column of that name. Null and empty texts are graded by their form
    alone. Without labels, what the thresholds of a uniform prior say holds for every text. Repeated
    rows stay repeated, and an empty table stays empty.
    """
    name = "grading"
    while name in docs.columns:
        name = f"_{name}"
    rated = docs.select("doc_id", "text").join(rate_labels(labels), "doc_id")
    grader = fit_grader(rated, 3)
    graded = docs.withColumn(name, grade_column(F.col("text"), grader))
    return graded.where(F.col(f"{name}.tail_probability") >= least)
