"""Audience sizes and heavy items, cheap enough for the heaviest keys.

Sizes are counted over distinct pairs of key and value. Repeated pairs go before the
shuffle, and the rest are dealt by pair, so neither the heaviest SKU nor the heaviest
user fills a task. That costs less than a sketch for each key and task, and is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sku_audience_size_approx(events: DataFrame) -> DataFrame:
    """Per SKU: number of distinct users."""
    return events.groupBy("sku_id").agg(F.count_distinct("user_id").alias("user_count_approx"))


def brand_audience_size_approx(events: DataFrame) -> DataFrame:
    """Per brand: distinct users and distinct SKUs."""
    return (
        events.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count_distinct("user_id").alias("users_approx"), F.count_distinct("sku_id").alias("skus_approx"))
    )


def user_breadth_approx(events: DataFrame) -> DataFrame:
    """Per user: distinct (brand, SKU) combinations and distinct brands, over events with
    a brand; a user without any has zeros."""
    seen = events.select("user_id", "brand", "sku_id").distinct()
    return seen.groupBy("user_id").agg(
        F.count_if(F.col("brand").isNotNull()).alias("product_count_approx"), F.count_distinct("brand").alias("brand_count_approx")
    )


def heavy_items_approx(events: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs carrying more than ``share`` of the window's events, with their counts.

    Per-SKU counting combines map-side into one row per SKU and task, so it is as
    cheap as a sketch and exact; the total is a scalar subquery.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.groupBy("sku_id").agg(F.count(F.lit(1)).alias("events_approx"))
    return counts.where(F.col("events_approx") > F.lit(share) * total)
