"""Per-user features: profile, busiest days, order timing and breadth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, DEFAULT, ORDER, FeatureConfig
from cartsignal.functions import date_lit, days_before, safe_ratio

# Age band labels of the user table and their ordinal codes; anything else is -1.
AGE_CODES = (
    ("-1", 0),
    ("15岁以下", 1),
    ("16-25岁", 2),
    ("26-35岁", 3),
    ("36-45岁", 4),
    ("46-55岁", 5),
    ("56岁以上", 6),
)
SEX_VALUES = (0, 1, 2)


def age_code(age: Column) -> Column:
    """Exact, character-for-character label lookup; NULL and unknown labels give -1."""
    expr = None
    for label, code in AGE_CODES:
        expr = F.when(age == label, F.lit(code)) if expr is None else expr.when(age == label, F.lit(code))
    return expr.otherwise(F.lit(-1)).cast("int")


def age_bucket(users: DataFrame) -> DataFrame:
    return users.select("user_id", age_code(F.col("age")).alias("age"))


def user_profile(users: DataFrame, end: dt.date) -> DataFrame:
    """Static features: age code, account age in 30-day months at ``end``, level,
    one-hot sex and months of account age per level."""
    account_age = (F.datediff(date_lit(end), F.col("user_reg_tm")) / F.lit(30.0)).alias("account_age")
    return users.select(
        "user_id",
        age_code(F.col("age")).alias("age"),
        account_age,
        "user_lv_cd",
        *[F.when(F.col("sex") == s, 1).otherwise(0).cast("int").alias(f"sex_{s}") for s in SEX_VALUES],
    ).withColumn("user_activity", safe_ratio("account_age", "user_lv_cd"))


def user_peak_days(days: DataFrame, end: dt.date, sentinel: int = 9999) -> DataFrame:
    """The two busiest calendar days per user (count desc, earliest first), as days
    before ``end`` and event counts; the second is ``sentinel`` for one-day users.
    ``days`` is :func:`pair_days`."""
    daily = days.groupBy("user_id", "day").agg(F.sum("n").alias("n"))
    ranked = daily.withColumn(
        "rk", F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("day").asc()))
    ).where(F.col("rk") <= 2)
    back = days_before("day", end).cast("bigint")

    def pick(rank: int, col: Column) -> Column:
        return F.max(F.when(F.col("rk") == rank, col))

    return ranked.groupBy("user_id").agg(
        pick(1, back).alias("user_first_peak_time"),
        pick(1, F.col("n")).alias("user_first_peak_action"),
        F.coalesce(pick(2, back), F.lit(sentinel).cast("bigint")).alias("user_second_peak_time"),
        F.coalesce(pick(2, F.col("n")), F.lit(sentinel).cast("bigint")).alias("user_second_peak_action"),
    )


def user_order_timing(profile: DataFrame) -> DataFrame:
    """Per buyer: mean, sample deviation, minimum and maximum of order day offsets
    (calendar date minus the window end, so always negative). ``profile`` is
    :func:`user_time_profile` with the window end."""
    return profile.where(F.col("min_time").isNotNull()).select("user_id", "aver_time", "var_time", "min_time", "max_time")


def breadth_aggregates() -> list[Column]:
    """Per user, over pair counts: their mean, minimum, maximum and sample deviation by type."""
    stats = []
    for i in ACTION_TYPES:
        c = f"action_{i}"
        stats += [
            F.avg(c).alias(f"user_action_{i}_avg"),
            F.min(c).alias(f"user_action_{i}_min"),
            F.max(c).alias(f"user_action_{i}_max"),
            F.stddev_samp(c).alias(f"user_action_{i}_std"),
        ]
    return stats


def user_brand_stats(events: DataFrame) -> DataFrame:
    """Per user with a branded event: SKUs and brands touched, and statistics of the distinct SKUs per brand."""
    per_brand = (
        events.where(F.col("brand").isNotNull())
        .select("user_id", "brand", "sku_id")
        .distinct()
        .groupBy("user_id", "brand")
        .agg(F.count(F.lit(1)).alias("skus"))
    )
    return per_brand.groupBy("user_id").agg(
        F.sum("skus").alias("product_count"),
        F.count(F.lit(1)).alias("brand_count"),
        F.avg("skus").alias("sku_brand_mean"),
        F.max("skus").alias("sku_brand_max"),
        F.min("skus").alias("sku_brand_min"),
        F.stddev_samp("skus").alias("sku_brand_std"),
    )


def user_breadth_stats(pair_counts: DataFrame, events: DataFrame) -> DataFrame:
    """How a user's activity spreads over pairs (statistics of pair counts, zeros
    included) and over brands (distinct SKUs per brand)."""
    return pair_counts.groupBy("user_id").agg(*breadth_aggregates()).join(user_brand_stats(events), "user_id")
