"""Per-SKU features: brand sales, audience spread, busiest day and review snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, DEFAULT, ORDER, FeatureConfig
from cartsignal.functions import date_lit, days_before, ts_lit


def sku_brand_sales(actions: DataFrame, products: DataFrame, cfg: FeatureConfig = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """For every catalogue SKU: target-category orders of its brand (before ``as_of``,
    or in the whole log), 0 if none."""
    orders = actions.where((F.col("type") == ORDER) & (F.col("cate") == cfg.target_cate))
    if as_of is not None:
        orders = orders.where(F.col("time") < ts_lit(as_of))
    per_brand = orders.groupBy("brand").agg(F.count(F.lit(1)).alias("brand_sales"))
    return products.select("sku_id", "brand").join(per_brand, "brand", "left").select(
        "sku_id", F.coalesce("brand_sales", F.lit(0)).cast("bigint").alias("brand_sales")
    )


def audience_aggregates() -> list[Column]:
    """Per SKU, over pair counts: their mean, minimum, maximum and sample deviation by type, and the number of users."""
    stats = []
    for i in ACTION_TYPES:
        c = f"action_{i}"
        stats += [
            F.avg(c).alias(f"product_action_{i}_avg"),
            F.min(c).alias(f"product_action_{i}_min"),
            F.max(c).alias(f"product_action_{i}_max"),
            F.stddev_samp(c).alias(f"product_action_{i}_std"),
        ]
    return [*stats, F.count(F.lit(1)).alias("user_count")]


def sku_audience_stats(pair_counts: DataFrame) -> DataFrame:
    """Across the users who touched a SKU: mean, min, max and sample deviation of
    their pair counts, and the number of users. All statistics combine map-side."""
    return pair_counts.groupBy("sku_id").agg(*audience_aggregates())


def sku_peak_day(days: DataFrame, end: dt.date) -> DataFrame:
    """Per SKU: its busiest calendar day (earliest on ties) as days before ``end``,
    and that day's event count. ``days`` is :func:`pair_days`."""
    daily = days.groupBy("sku_id", "day").agg(F.sum("n").alias("n"))
    best = daily.groupBy("sku_id").agg(F.max(F.struct("n", days_before("day", end).alias("back"))).alias("best"))
    return best.select(
        "sku_id", F.col("best.back").cast("bigint").alias("sku_peak_time"), F.col("best.n").alias("sku_peak_action")
    )


def sku_review_snapshot(comments: DataFrame, end: dt.date, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Review rows of the latest snapshot date strictly before ``end``.

    With a publication calendar the date is a literal and the filter is pruned at
    the scan; without one it is the latest ``dt`` before ``end`` in the data, a
    scalar subquery.
    """
    cols = ["sku_id", "has_bad_comment", "bad_comment_rate", "comment_num"]
    if cfg.review_calendar is not None:
        earlier = [d for d in cfg.review_calendar if d < end]
        if not earlier:
            return comments.where(F.lit(False)).select(*cols)
        since = date_lit(max(earlier))
    else:
        since = comments.where(F.col("dt") < date_lit(end)).select(F.max("dt")).scalar()
    return comments.where((F.col("dt") >= since) & (F.col("dt") < date_lit(end))).select(*cols)
