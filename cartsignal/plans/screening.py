"""Which features tell buyers apart, and which have shifted between training and scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartsignal.session import stored

#: Different values of a feature that one task puts in order.
RANGE_VALUES = 500_000


def _counted_values(batches: Iterator[pa.RecordBatch], names: list[str], marks: list[str]) -> Iterator[pa.RecordBatch]:
    """Per batch: each feature's different values, rounded to 6 decimals, with the number of rows under each mark.

    A value too large for its millionths to be told, or half way between two of them, is passed on as it is, not ``rounded``.
    """
    np.seterr(invalid="ignore", over="ignore")
    for batch in batches:
        held = {m: batch.column(m).to_numpy(zero_copy_only=False) for m in marks}
        found = []
        for k, name in enumerate(names):
            column = batch.column(name)
            filled = column.is_valid().to_numpy(zero_copy_only=False)
            x = column.to_numpy(zero_copy_only=False)
            millionths = x * 1e6
            whole = np.rint(millionths)
            clear = (np.abs(millionths) < 2.0**40) & (np.abs(millionths - whole) < 0.499)
            for m in marks:
                for rounded, values in ((True, whole / 1e6 + 0.0), (False, x)):
                    different, n = np.unique(values[filled & held[m] & (clear == rounded)], return_counts=True)
                    if len(n):
                        found.append((np.full(len(n), k), different, np.full(len(n), rounded), *[n if m == other else np.zeros_like(n) for other in marks]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["place", "value", "rounded", *marks])


def _value_counts(rows: DataFrame, names: list[str], marks: dict) -> DataFrame:
    """place (the feature's, in ``names``), value and the numbers of rows with that value under each of ``marks``; NULL is no value.

    Values are counted in each batch of rows first, as most features have few different ones.
    """
    as_double = rows.select(*[F.col(n).cast("double").alias(n) for n in names], *[F.coalesce(m, F.lit(False)).alias(k) for k, m in marks.items()])
    kinds = list(marks)
    schema = ", ".join(["place long", "value double", "rounded boolean", *[f"{m} long" for m in kinds]])
    counted = as_double.mapInArrow(lambda batches: _counted_values(batches, names, kinds), schema)
    value = F.when(F.col("rounded"), F.col("value")).otherwise(F.round("value", 6))
    return counted.select("place", value.alias("value"), *kinds)


def feature_screening(training: DataFrame, scored: DataFrame, keys: tuple[str, ...] = ("user_id", "sku_id"), label: str = "label") -> DataFrame:
    """Per feature of ``training``: filled, scored_filled, auc and shift.

    auc is the share of all combinations of a buyer's and another row in which the buyer's value is the larger one,
    equal values counting half. shift is the largest difference between the shares of training and of scored
    rows that have a value up to x, over all x. Both are NULL if there is nothing to compare.

    All features share one table of value counts. It is put in order by ranges of feature and value,
    and each range continues from the totals of those before it, so no task sorts a whole feature.
    """
    names = [f.name for f in training.schema.fields if isinstance(f.dataType, NumericType) and f.name not in (*keys, label)]
    kinds = ["buyers", "others", "scored"]
    is_buyer = F.col(label) == 1
    train = _value_counts(training, names, {"buyers": is_buyer, "others": ~is_buyer})
    counts = train.withColumn("scored", F.lit(0).cast("long")).unionByName(
        _value_counts(scored, names, {"scored": F.lit(True)}).withColumns({k: F.lit(0).cast("long") for k in kinds[:2]})
    )
    counts = stored(counts.groupBy("place", "value").agg(*[F.sum(k).alias(k) for k in kinds]), "value-counts")
    ranges = counts.count() // RANGE_VALUES + 1
    ranged = counts.repartitionByRange(ranges, "place", "value").withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "value-ranges")

    # At most one row for each range and feature.
    totals = ranged.groupBy("place", "range").agg(*[F.sum(k).alias(f"{k}_in") for k in kinds])
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("place")
    totals = totals.select(
        "place", "range",
        *[F.coalesce(F.sum(f"{k}_in").over(earlier), F.lit(0)).alias(f"{k}_before") for k in kinds],
        *[F.sum(f"{k}_in").over(whole).alias(f"{k}_all") for k in kinds],
    )
    within = Window.partitionBy("range", "place").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = ranged.join(totals, ["place", "range"]).withColumns(
        {f"{k}_upto": F.col(f"{k}_before") + F.sum(k).over(within) for k in kinds}
    )
    trained, trained_all = F.col("buyers_upto") + F.col("others_upto"), F.col("buyers_all") + F.col("others_all")
    below = F.col("others_upto") - F.col("others") / 2
    gap = F.when((trained_all > 0) & (F.col("scored_all") > 0), F.abs(F.try_divide(trained, trained_all) - F.try_divide("scored_upto", "scored_all")))
    found = ordered.groupBy("place").agg(
        F.max(trained_all).alias("filled"), F.max("scored_all").alias("scored_filled"),
        F.sum(F.col("buyers") * below).alias("won"), F.max("buyers_all").alias("b"), F.max("others_all").alias("o"), F.max(gap).alias("shift"),
    )
    every = training.sparkSession.createDataFrame(list(enumerate(names)), "place long, feature string")
    return every.join(found, "place", "left").select(
        "feature",
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
        F.coalesce("scored_filled", F.lit(0)).cast("long").alias("scored_filled"),
        F.when((F.col("b") > 0) & (F.col("o") > 0), F.col("won") / F.col("b") / F.col("o")).alias("auc"),
        "shift",
    )
