"""Log cleaning and window cutting.

Crawler-like accounts (many events, never an order, present before the new-user
date) and heavy SKUs that never sell distort every per-user and per-item
statistic, so all of their events are removed before features are built.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.config import DEFAULT, ORDER, FeatureConfig
from cartsignal.functions import in_window, ts_lit
from cartsignal.session import stored


@dataclass
class Exclusions:
    """Removed users and SKUs with the counts that condemned them."""

    users: DataFrame  # user_id, events, orders, first_time
    skus: DataFrame  # sku_id, events, orders, first_time
    both: DataFrame  # both lists in one table, told apart by ``by_sku``


def _counted_rows(actions: DataFrame, as_of: dt.date | None) -> DataFrame:
    return actions if as_of is None else actions.where(F.col("time") < ts_lit(as_of))


def exclusions(actions: DataFrame, cfg: FeatureConfig = DEFAULT, as_of: dt.date | None = None) -> Exclusions:
    """Both exclusion lists, computed independently from the same rows (those before
    ``as_of``, or the whole log), in one scan: a grouping-sets aggregate by user and
    by SKU, combined map-side before its single shuffle."""
    rows = _counted_rows(actions, as_of)
    stats = rows.groupingSets([["user_id"], ["sku_id"]], "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("type") == ORDER).alias("orders"),
        F.min("time").alias("first_time"),
        F.grouping("user_id").alias("by_sku"),
    )
    removed = stats.where(
        (F.col("orders") == 0)
        & F.when(
            F.col("by_sku") == 0,
            (F.col("events") >= cfg.user_threshold) & (F.col("first_time") < ts_lit(cfg.new_user_date)),
        ).otherwise(F.col("events") >= cfg.sku_threshold)
    )
    cols = ["events", "orders", "first_time"]
    return Exclusions(
        removed.where(F.col("by_sku") == 0).select("user_id", *cols),
        removed.where(F.col("by_sku") == 1).select("sku_id", *cols),
        removed,
    )


def clean_actions(
    actions: DataFrame,
    cfg: FeatureConfig = DEFAULT,
    as_of: dt.date | None = None,
    lists: Exclusions | None = None,
) -> DataFrame:
    """Every row (any time) whose user and SKU are not excluded; repeats are kept.

    The two lists are written to the shared folder, from the log as it is now, and
    counted together; each is broadcast when it
    fits ``cfg.broadcast_max_rows`` (so the log itself is never shuffled for
    cleaning) and joined by a shuffle otherwise.
    """
    lists = lists or exclusions(actions, cfg, as_of)
    both = stored(lists.both, "exclusions")
    sizes = both.agg(F.count_if(F.col("by_sku") == 0).alias("u"), F.count_if(F.col("by_sku") == 1).alias("s")).first()
    users = both.where(F.col("by_sku") == 0).select("user_id")
    skus = both.where(F.col("by_sku") == 1).select("sku_id")
    users = F.broadcast(users) if sizes["u"] <= cfg.broadcast_max_rows else users
    skus = F.broadcast(skus) if sizes["s"] <= cfg.broadcast_max_rows else skus
    kept = actions.join(users, "user_id", "left_anti").join(skus, "sku_id", "left_anti")
    return kept.select(*actions.columns)


def cleaning_exclusions(actions: DataFrame, cfg: FeatureConfig = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """One row per removed user (kind 'user') and SKU (kind 'sku') with its counts."""
    lists = exclusions(actions, cfg, as_of)
    cols = ["events", "orders", "first_time"]
    return lists.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), *cols).unionByName(
        lists.skus.select(F.lit("sku").alias("kind"), F.col("sku_id").alias("id"), *cols)
    )


def action_window(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events with ``start 00:00 <= time < end 00:00``; the filter reaches the Parquet scan."""
    return events.where(in_window("time", start, end))
