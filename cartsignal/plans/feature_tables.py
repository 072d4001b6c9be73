"""All features of one window, one table per grain (user, SKU, pair).

A window is prepared once: the cleaning lists are built from rows before the
window end (so nothing from the future leaks in), the window's cleaned events are
read from the log once and stored with the pair base counts, and every feature of the
three grains is built from them. Tables of one grain are joined on their key, which each aggregate
already hash-partitions, so those joins add no shuffle of their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal import operators as ops
from cartsignal.config import ACTION_TYPES, ADD_CART, DEFAULT, ORDER, DateWindow, FeatureConfig
from cartsignal.functions import date_lit, fractional_days, in_window, ts_lit
from cartsignal.operators.joins import sized_side
from cartsignal.session import stored
from cartsignal.sources import Tables, valid_actions

PAIR = ["user_id", "sku_id"]
COUNTS = [f"action_{i}" for i in ACTION_TYPES]
#: Days that one number can mark.
MARKED_DAYS = 63


@dataclass
class PreparedWindow:
    window: DateWindow
    sub_window: DateWindow
    clean: DataFrame  # the cleaned log, all times
    events: DataFrame  # cleaned events of the window, stored
    base: DataFrame  # pair summary of the window, with active days, decayed sums and repeat orders, stored
    cfg: FeatureConfig = DEFAULT

    @property
    def pair_counts(self) -> DataFrame:
        return self.base.select(*PAIR, *COUNTS)

    @property
    def days(self) -> DataFrame:
        """(pair, day) counts of the window."""
        return ops.pair_days(self.events, self.cfg)

    @cached_property
    def by_user(self) -> DataFrame:
        """All that features need to know of each user, stored."""
        return stored(_user_aggregates(self), "user-aggregates")

    @cached_property
    def by_sku(self) -> DataFrame:
        """All that features need to know of each SKU's pairs, stored."""
        return stored(_sku_aggregates(self), "sku-aggregates")


def default_sub_window(window: DateWindow, days: int = 7) -> DateWindow:
    return DateWindow(max(window.start, window.end - dt.timedelta(days=days)), window.end)


def _pair_base(events: DataFrame, window: DateWindow, sub: DateWindow, cfg: FeatureConfig) -> DataFrame:
    """The pair summary with ``ui_active_days``, ``ui_decayed_action_i`` over ``sub`` and ``repeat_buynum``, in one aggregate.

    Active days are marked as bits of a number, so that no table of pairs and days is needed. Distinct
    orders, of which ``repeat_buynum`` is made, come in as further rows that hold nothing else.
    """
    back = F.datediff(date_lit(window.end), F.to_date("time")) - 1
    weight = F.pow(F.lit(cfg.decay_base), fractional_days(F.col("time"), ts_lit(window.end)))
    rows = events.select(
        *PAIR, "time", "model_id", "type", "cate",
        back.alias("back"), F.when(in_window("time", sub.start, sub.end), weight).alias("weight"), F.lit(False).alias("is_order"),
    )
    orders = events.where((F.col("type") == ORDER) & (F.col("cate") == cfg.target_cate)).distinct()
    rows = rows.unionByName(orders.select(*PAIR, F.lit(True).alias("is_order")), allowMissingColumns=True)

    def days_marked(word: int) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("back") % MARKED_DAYS)
        marks = F.bit_or(F.when(F.floor(F.col("back") / MARKED_DAYS) == word, bit))
        return F.coalesce(F.bit_count(marks), F.lit(0)).cast("long")

    words = [days_marked(k) for k in range((window.days - 1) // MARKED_DAYS + 1)]
    n_orders = F.count_if("is_order")
    return rows.groupBy(*PAIR).agg(
        *ops.pair_summary_aggregates(cfg),
        sum(words[1:], words[0]).alias("ui_active_days"),
        *[F.sum(F.when(F.col("type") == i, F.col("weight"))).alias(f"ui_decayed_action_{i}") for i in ACTION_TYPES],
        F.when(n_orders >= 2, n_orders - 1).alias("repeat_buynum"),
    )


def prepare_window(
    tables: Tables,
    window: DateWindow,
    cfg: FeatureConfig = DEFAULT,
    sub_window: DateWindow | None = None,
    lists: ops.Exclusions | None = None,
) -> PreparedWindow:
    actions = valid_actions(tables.actions)
    clean = ops.clean_actions(actions, cfg, as_of=window.end, lists=lists)
    events = stored(ops.action_window(clean, window.start, window.end), "window-events")
    sub = sub_window or default_sub_window(window)
    return PreparedWindow(window, sub, clean, events, stored(_pair_base(events, window, sub, cfg), "pair-summary"), cfg)


def candidates(w: PreparedWindow) -> DataFrame:
    """Pairs with a target-category event, from the stored pair summary instead of the log."""
    return w.base.where(F.col("target_events") > 0).select(*PAIR, F.col("target_events").alias("n_events"))


def _fill(df: DataFrame, cols: list[str], value) -> DataFrame:
    return df.fillna(value, subset=cols) if cols else df


ORDER_GAPS = (("buy", ORDER), ops.ORDER_GAP_TYPES, ("mean",))
CART_GAPS = (("addcart", ADD_CART), ops.CART_GAP_TYPES, ("mean", "std", "min", "max"))
TIMING = ["aver_time", "var_time", "min_time", "max_time"]


def _sums(columns: str, names: str) -> list[Column]:
    return [F.sum(columns.format(i)).alias(names.format(i)) for i in ACTION_TYPES]


def _user_aggregates(w: PreparedWindow) -> DataFrame:
    """Per user: one aggregate over the user's pairs, and what only the events tell."""
    pairs = w.base.groupBy("user_id").agg(
        *_sums("action_{}", "user_action_{}"), *_sums("target_action_{}", "user_action_{}_cate"),
        *_sums("ui_decayed_action_{}", "user_decayed_action_{}"), *ops.breadth_aggregates(),
        *ops.recency_aggregates(), *ops.gap_aggregates(*ORDER_GAPS), *ops.gap_aggregates(*CART_GAPS), *ops.newcomer_aggregates(),
    )
    days = w.events.groupBy("user_id", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("cate") == w.cfg.target_cate).cast("int")).alias("is_target")
    )
    profile = ops.user_time_profile(w.events, w.window.end)
    return (
        pairs.join(profile.select("user_id", *ops.hour_share_columns(), *ops.weekday_share_columns(), *TIMING), "user_id")
        .join(ops.user_peak_days(days, w.window.end, int(w.cfg.sentinel)), "user_id")
        .join(ops.ranks_of_totals(w.base, ops.pair_total()), "user_id")
        .join(ops.user_active_days(days), "user_id", "left")
        .join(ops.user_brand_stats(w.events), "user_id", "left")
    )


def _sku_aggregates(w: PreparedWindow) -> DataFrame:
    return w.base.groupBy("sku_id").agg(
        *_sums("action_{}", "product_action_{}"), *_sums("target_action_{}", "_target_{}"),
        *_sums("ui_decayed_action_{}", "product_decayed_action_{}"), *ops.audience_aggregates(), ops.last_seen_aggregate(w.window.end),
    )


def user_feature_table(w: PreparedWindow, users: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """One row per user with events in the window: action mix, target-category mix,
    hour and weekday shares, peak days, order timing, breadth, recent decayed
    activity and the static profile."""
    known = w.by_user.columns
    shares = [c for c in known if c.startswith(("hour_", "week"))]
    peaks = [c for c in known if "_peak_" in c]
    spread = [f"user_action_{i}_{s}" for i in ACTION_TYPES for s in ("avg", "min", "max", "std")]
    brands = ["product_count", "brand_count", "sku_brand_mean", "sku_brand_max", "sku_brand_min", "sku_brand_std"]
    decayed = [f"user_decayed_{c}" for c in COUNTS]
    table = w.by_user.select(
        "user_id", *ops.mix_columns("user"), *ops.mix_columns("user", "_cate"), *shares, *TIMING, *peaks,
        # Breadth is only told of users with a branded event.
        *[F.when(F.col("product_count").isNotNull(), F.col(c)).alias(c) for c in spread], *brands, *decayed,
    )
    return _fill(table, decayed, 0).join(ops.user_profile(users, w.window.end), "user_id", "left")


def sku_feature_table(w: PreparedWindow, products: DataFrame, comments: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """One row per SKU with events in the window: action mix, conversions, audience
    spread, peak day, review snapshot, brand sales and recent decayed activity."""
    end = w.window.end
    days = w.events.groupBy("sku_id", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    decayed = [f"product_decayed_{c}" for c in COUNTS]
    spread = [f"product_action_{i}_{s}" for i in ACTION_TYPES for s in ("avg", "min", "max", "std")]
    table = (
        w.by_sku.select("sku_id", *ops.mix_columns("product", conversions=False), *ops.sku_conversion_columns("_target_"), *spread, "user_count", *decayed)
        .join(ops.sku_peak_day(days, end), "sku_id", "left")
        .join(ops.sku_review_snapshot(comments, end, cfg), "sku_id", "left")
        .join(ops.sku_brand_sales(w.clean, products, cfg, as_of=end), "sku_id", "left")
    )
    table = table.select(*[c for c in table.columns if c not in decayed], *decayed)
    return _fill(table, ["brand_sales", *decayed], 0)


def pair_user_aggregates(w: PreparedWindow) -> DataFrame:
    """Per user, what pair features need from all pairs of the user: sums, means, active days, and the rank of every total."""
    gaps = [c for c in w.by_user.columns if c.startswith("_u_")]
    return w.by_user.select(
        "user_id", *gaps, "user_active_days", "user_cate_active_days",
        *[F.col(f"user_action_{i}").alias(f"_u_sum_{i}") for i in ACTION_TYPES],
        *[F.col(f"user_action_{i}_avg").alias(f"_u_avg_{i}") for i in ACTION_TYPES],
    )


def pair_sku_aggregates(w: PreparedWindow) -> DataFrame:
    """Per SKU, what pair features need from all pairs of the SKU."""
    return w.by_sku.select("sku_id", *[F.col(f"product_action_{i}_avg").alias(f"_s_avg_{i}") for i in ACTION_TYPES], "days_togo_product")


def pair_columns(joined: DataFrame, end: dt.date, cfg: FeatureConfig, *more: str) -> DataFrame:
    """The pair features, and the columns ``more``, of pair summaries joined with both aggregates."""
    target, seen = F.col("target_events") > 0, F.col("user_active_days").isNotNull()
    decayed = [f"ui_decayed_{c}" for c in COUNTS]
    flags = ops.newcomer_columns(end, cfg)
    table = joined.withColumn("ui_rank", F.element_at("_u_ranks", ops.pair_total())).select(
        *PAIR,
        *ops.share_rank_columns(),
        *ops.recency_columns(end),
        *ops.vs_user_mean_columns(),
        *ops.gap_columns(*ORDER_GAPS, cfg.sentinel),
        *ops.gap_columns(*CART_GAPS, cfg.sentinel),
        *ops.click_share_columns(cfg),
        *flags,
        "days_togo_product",
        *decayed,
        F.when(seen, F.col("ui_active_days")).alias("ui_active_days"), "user_active_days", "user_cate_active_days",
        "repeat_buynum",
        *[F.when(target, F.col(f"target_action_{i}") - F.col(f"_s_avg_{i}")).alias(f"ui_action_{i}_normal_product") for i in ACTION_TYPES],
        *more,
    )
    new = [c for c in table.columns if c.startswith("new_ui") or c.startswith("new_user")]
    return _fill(table, [*decayed, "repeat_buynum", *new], 0)


def pair_feature_table(w: PreparedWindow, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """One row per pair with events in the window: counts, shares and rank, recency,
    recent decayed activity, active days, comparisons with the SKU's and the user's
    means, repeat orders, funnel gaps, click-module shares and newcomer flags.

    Every feature is one projection over the stored pair summary, joined with one stored aggregate
    per user and one per SKU (never a window over a user's pairs, which a user with a huge
    number of SKUs would crowd into one task).
    """
    joined = w.base.join(sized_side(pair_sku_aggregates(w), cfg.broadcast_max_rows), "sku_id").join(pair_user_aggregates(w), "user_id")
    return pair_columns(joined, w.window.end, cfg)
