"""Time-decayed activity and recency.

An event ``d`` days before the window end weighs ``decay_base ** d``; recent
activity therefore dominates the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, DEFAULT, FeatureConfig
from cartsignal.functions import fractional_days, in_window, ts_lit
from cartsignal.session import stored

PAIR = ["user_id", "sku_id"]
WEIGHTS = [f"action_{i}" for i in ACTION_TYPES]


def decayed_events(events: DataFrame, end: dt.date, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Per event: ``days_togo`` (fractional days to ``end``) and ``action_i`` =
    ``decay_base ** days_togo`` for the event's type, else 0. A projection only."""
    days = fractional_days(F.col("time"), ts_lit(end))
    with_days = events.select(*PAIR, "time", "type", days.alias("days_togo"))
    weight = F.pow(F.lit(cfg.decay_base), F.col("days_togo"))
    return with_days.select(
        *PAIR,
        "time",
        "days_togo",
        *[F.when(F.col("type") == i, weight).otherwise(F.lit(0.0)).alias(f"action_{i}") for i in ACTION_TYPES],
    )


def _decayed_sums(decayed: DataFrame, keys: list[str], sub_start: dt.date, sub_end: dt.date) -> DataFrame:
    recent = decayed.where(in_window("time", sub_start, sub_end))
    return recent.groupBy(*keys).agg(*[F.sum(w).alias(w) for w in WEIGHTS])


def pair_decayed_counts(decayed: DataFrame, sub_start: dt.date, sub_end: dt.date) -> DataFrame:
    """Per pair with events in ``[sub_start, sub_end)``: sums of the decayed weights,
    which stay anchored to the feature window's end."""
    return _decayed_sums(decayed, PAIR, sub_start, sub_end)


def user_decayed_counts(decayed: DataFrame, sub_start: dt.date, sub_end: dt.date) -> DataFrame:
    """As :func:`pair_decayed_counts`, per user."""
    return _decayed_sums(decayed, ["user_id"], sub_start, sub_end)


def sku_decayed_counts(decayed: DataFrame, sub_start: dt.date, sub_end: dt.date) -> DataFrame:
    """As :func:`pair_decayed_counts`, per SKU."""
    return _decayed_sums(decayed, ["sku_id"], sub_start, sub_end)


def recency_aggregates() -> list[Column]:
    return [F.max("last_time").alias("_u_last_time")]


def recency_columns(end: dt.date) -> list[Column]:
    """Over :func:`pair_summary` rows: days from the pair's and the user's last event
    to ``end``. Needs :func:`recency_aggregates` attached."""
    return [
        fractional_days(F.col("last_time"), ts_lit(end)).alias("days_togo"),
        fractional_days(F.col("_u_last_time"), ts_lit(end)).alias("days_togo_user"),
    ]


def last_seen_aggregate(end: dt.date) -> Column:
    return F.min(fractional_days(F.col("last_time"), ts_lit(end))).alias("days_togo_product")


def sku_last_seen(summary: DataFrame, end: dt.date) -> DataFrame:
    """Per SKU: days from its last event (any user) to ``end``."""
    return summary.groupBy("sku_id").agg(last_seen_aggregate(end))


def recency(summary: DataFrame, end: dt.date) -> DataFrame:
    """Per pair: days since its last event, its user's last event and its SKU's last
    event, before ``end`` (from the latest times of :func:`pair_summary`).

    User and SKU minima are aggregated per user and per SKU, stored and joined back, so the
    join can split a user or SKU with a huge number of pairs.
    """
    from cartsignal.operators.pairs import with_user_aggregates

    pairs = with_user_aggregates(summary.select(*PAIR, "last_time"), recency_aggregates())
    return pairs.select(*PAIR, *recency_columns(end)).join(stored(sku_last_seen(summary, end), "skus-seen"), "sku_id").select(
        *PAIR, "days_togo", "days_togo_user", "days_togo_product"
    )
