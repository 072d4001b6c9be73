"""Mixing sources to target weights by Pareto order sampling.

Each source has a target of words. A document's expected number of copies follows from that
target and from its preference, a small whole number: long texts are preferred unless the caller
says otherwise, since they hold more context. The whole part of that number is certain. For the rest, documents are ranked by random odds divided by
the odds of their inclusion, and the lowest ranks are taken until the source meets its target.
The ranks of a source are never sorted as a whole: the cut is found in a histogram of them,
then in one cell of it, then among the few documents left, so no task holds a large source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.session import stored

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
#: Bits of a rank, and those that each of the two histograms resolves.
RANK_BITS, CELL_BITS = 48, 12
MOST_PREFERRED = 64


def _source_key(source: Column) -> Column:
    """Never null; sorts like the source by code point, with null last."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit("t"))


def _word_count(text: Column) -> Column:
    """Words of the text; with one space before, between and after them, there is one space more."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN_WORDS, " ")
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def _random(doc_id: Column, text: Column) -> Column:
    """A number in (0, 1) that depends on the document alone, so that reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id, text), 11) + 0.5) * F.lit(2.0**-53)


def _preference(given: Column | None, size: Column) -> Column:
    """A whole number from 1 to ``MOST_PREFERRED``; by default, the binary digits of the text's words."""
    given = F.length(F.bin(size)) if given is None else given
    return F.greatest(F.lit(1), F.least(F.lit(MOST_PREFERRED), F.coalesce(given.cast("int"), F.lit(1))))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """source_size and target for each ``key`` of ``sizes`` (key, size): one row for a source.

    Sources in ascending order take the weights in turn; their targets add up to ``share`` of
    all sizes. No target passes ``most_copies`` times its source's size; the excess is shared
    anew by weight. Sources reach their caps in the order of cap per weight, so running sums in
    that order give the level (words per weight) at which everything is shared out.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_key = Window.orderBy("key")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    turn = F.pmod(F.row_number().over(by_key) - 1, F.lit(len(weights))) + 1
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - capped) / open_weight
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return sources.select("key", "source_size", target.alias("target"))


def _with_rank(sized: DataFrame) -> DataFrame:
    """Certain copies, and the rank that decides on one more: random odds over inclusion odds.

    The ratio r of the odds is kept as r / (1 + r), which has the same order and is at most 1.
    """
    expected = F.least(F.col("scale") * F.col("preference"), F.col("most_copies"))
    chance, u = F.col("expected") - F.floor("expected"), F.col("random")
    odds = u * (1 - chance) / (u * (1 - chance) + chance * (1 - u))
    return sized.withColumn("expected", expected).withColumns({
        "certain": F.floor("expected"),
        "rank": F.when(F.col("expected") < F.col("most_copies"), F.floor(odds * F.lit(2.0**RANK_BITS - 1))),
    })


def _with_scale(targets: DataFrame, documents: DataFrame) -> DataFrame:
    """``targets`` with scale: min(scale * preference, most_copies) copies of each document meet the target.

    The most preferred documents reach ``most_copies`` first. The scale is that of the first
    preference, in descending order, which doesn't pass it when all before it are held there.
    """
    levels = documents.where("size > 0").groupBy("key", "preference").agg(F.sum("size").alias("size")).join(targets, "key")
    falling = Window.partitionBy("key").orderBy(F.desc("preference"))
    full = F.coalesce(F.sum("size").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * F.col("most_copies")
    open_ = F.sum(F.col("size") * F.col("preference")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    levels = levels.withColumn("scale", (F.col("target") - full) / open_)
    fits = F.when(F.col("scale") * F.col("preference") <= F.col("most_copies"), F.col("preference"))
    scales = levels.groupBy("key").agg(F.coalesce(F.max_by("scale", fits), F.max("most_copies")).alias("scale"))
    return targets.join(scales, "key", "left").fillna(0.0, "scale")


def _cut_cell(ranked: DataFrame, shift: int) -> DataFrame:
    """For each key, the cell of ranks in which what the source still needs is reached."""
    cells = ranked.groupBy("key", "needed", F.shiftright("rank", shift).alias("cell")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("cell"))
    cells = cells.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("size"))
    inside = (F.col("before") < F.col("needed")) & (F.col("upto") >= F.col("needed"))
    return cells.where(inside).select("key", "cell", (F.col("needed") - F.col("before")).alias("needed"))


def _cuts(ranked: DataFrame) -> DataFrame:
    """key and cut: taking one more copy of every rank up to the cut comes nearest to the target."""
    ranked = ranked.where("rank IS NOT NULL AND size > 0").select("key", "needed", "rank", "size")
    for level in (1, 2):
        shift = RANK_BITS - level * CELL_BITS
        cells = stored(_cut_cell(ranked, shift), "rank-cells")
        inside = ranked.drop("needed").withColumn("cell", F.shiftright("rank", shift))
        ranked = inside.join(cells, ["key", "cell"]).drop("cell")
    by_rank = ranked.groupBy("key", "needed", "rank").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    by_rank = by_rank.withColumn("upto", upto).withColumn("off", F.abs(F.col("upto") - F.col("needed")))
    first_rank = F.min("rank").alias("first")
    nearest = by_rank.groupBy("key").agg(F.min_by(F.struct("rank", "upto", "off"), F.struct("off", "rank")).alias("n"), F.min_by("needed", "rank").alias("needed"), first_rank)
    # Stopping before the first of these documents may be nearer still.
    return nearest.select("key", F.when(F.col("n.off") <= F.col("needed"), F.col("n.rank")).otherwise(F.col("first") - 1).alias("cut"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    preference: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide on the copies of every document (doc_id, text, source).

    Returns the documents' doc_id, key, size, random and preference, and one row for each source:
    key, source_size, target, most_copies, scale and cut. Copies of a document are as likely as
    its ``preference`` is large, a whole number from 1 to ``MOST_PREFERRED``.
    """
    documents = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _source_key(F.col("source")).alias("key"),
        _word_count(F.col("text")).alias("size"),
        _random(F.col("doc_id"), F.col("text")).alias("random"),
        _preference(preference, _word_count(F.col("text"))).alias("preference"),
    )
    documents = stored(documents, "sized-documents")
    targets = source_targets(documents, weights, share, most_copies)
    targets = stored(targets.withColumn("most_copies", F.lit(float(most_copies))), "source-targets")
    targets = stored(_with_scale(targets, documents), "source-scales")
    ranked = _with_rank(documents.join(targets, "key"))
    open_size = F.sum(F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0))
    certain = ranked.groupBy("key").agg(F.sum(F.col("certain") * F.col("size")).alias("certain_size"), open_size.alias("open_size"))
    needed = F.least(F.col("target") - F.col("certain_size"), F.col("open_size"))
    needed = targets.join(certain, "key").select("key", needed.alias("needed"))
    cuts = _cuts(ranked.join(stored(needed, "source-needs"), "key"))
    sources = targets.join(cuts, "key", "left").withColumn("cut", F.coalesce("cut", F.lit(-1).cast("long")))
    return documents, stored(sources, "source-cuts")


def _copies() -> Column:
    return (F.col("certain") + F.when(F.col("rank") <= F.col("cut"), 1).otherwise(0)).cast("int")


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, repeats counted) of every document.

    A null text has size 0, null sources are a source of their own, an empty table gives no
    rows. Rows that are repeated in full share their random number, so are taken alike.
    """
    documents, sources = plan_mix(docs, **options)
    mixed = _with_rank(documents.join(sources, "key"))
    return mixed.select("doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated, or left out, as its source's target asks; same columns."""
    _, sources = plan_mix(docs, **options)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        _source_key(F.col("source")).alias("key"),
        _random(F.col("doc_id"), F.col("text")).alias("random"),
        _preference(options.get("preference"), _word_count(F.col("text"))).alias("preference"),
    )
    copies = _with_rank(rows.join(sources, "key")).select("row", F.explode(F.array_repeat(F.lit(0), _copies())))
    return copies.select("row.*")
