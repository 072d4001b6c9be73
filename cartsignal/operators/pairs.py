"""Per-pair (user, SKU) features.

Windows are always partitioned by ``user_id`` over pair rows, whose number per
user is bounded by the catalogue; per-SKU quantities are aggregated per SKU and
joined back, because one SKU can be touched by a large share of all users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, ADD_CART, BROWSE, CLICK, DEFAULT, FAVOURITE, ORDER, FeatureConfig
from cartsignal.functions import date_lit, fractional_days
from cartsignal.session import stored

PAIR = ["user_id", "sku_id"]


def _by_user() -> Window:
    return Window.partitionBy("user_id")


def with_user_aggregates(pairs: DataFrame, aggs: list[Column]) -> DataFrame:
    """Pair rows with per-user aggregates over the user's pairs attached.

    The aggregate combines map-side and is stored before it is joined back on ``user_id``:
    both sides of the join then have a shuffle of their own, without which adaptive
    execution can't split a user with an enormous number of pairs.
    """
    return pairs.join(stored(pairs.groupBy("user_id").agg(*aggs), "user-aggregates"), "user_id")


def with_rank_in_user(pairs: DataFrame, total: Column, name: str = "ui_rank") -> DataFrame:
    """Adds the number of the user's pairs whose ``total`` is at most the pair's own.

    Pairs are first counted per (user, total); the running count runs over those
    rows, whose number per user is bounded by the number of distinct totals. It is stored
    before it is joined back on (user, total), so that a user whose pairs mostly share one
    total can be split.
    """
    keyed = pairs.withColumn("_total", total)
    per_total = keyed.groupBy("user_id", "_total").agg(F.count(F.lit(1)).alias("_n"))
    running = per_total.select(
        "user_id", "_total",
        F.sum("_n").over(_by_user().orderBy("_total").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name),
    )
    return keyed.join(stored(running, "user-ranks"), ["user_id", "_total"]).drop("_total")


def ranks_of_totals(pairs: DataFrame, total: Column) -> DataFrame:
    """Per user a map ``_u_ranks`` from each ``total`` of the user's pairs to the number of pairs with at most that total.

    With it, the rank joins pairs together with other aggregates of their user. A map is as long as the user has distinct totals.
    """
    per_total = pairs.groupBy("user_id", total.alias("_total")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(_by_user().orderBy("_total").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = per_total.select("user_id", F.struct("_total", upto.alias("_rank")).alias("_r"))
    return ranks.groupBy("user_id").agg(F.map_from_entries(F.collect_list("_r")).alias("_u_ranks"))


def pair_days(events: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Per (pair, calendar day): events and whether any is in the target category.
    The base of active days and peak days."""
    return events.groupBy(*PAIR, F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("cate") == cfg.target_cate).cast("int")).alias("is_target")
    )


def user_active_days(days: DataFrame) -> DataFrame:
    """Distinct active dates of each user with a target-category event, in all and in that category (from :func:`pair_days`)."""
    user_days = days.groupBy("user_id", "day").agg(F.max("is_target").alias("is_target"))
    return user_days.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_active_days"), F.sum("is_target").cast("bigint").alias("user_cate_active_days")
    ).where(F.col("user_cate_active_days") > 0)


def active_days(days: DataFrame) -> DataFrame:
    """Distinct active dates of the pair, of its user, and of its user in the target
    category; only users with a target-category event are kept (from :func:`pair_days`).
    The users' days are stored first, so that a user with very many pairs can be split."""
    per_pair = days.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("ui_active_days"))
    return per_pair.join(stored(user_active_days(days), "user-days"), "user_id").select(*PAIR, "ui_active_days", "user_active_days", "user_cate_active_days")


def pair_vs_sku_mean(base: DataFrame, audience: DataFrame) -> DataFrame:
    """Per target-category pair: its target-category counts minus the SKU's mean per
    user. ``base`` is :func:`pair_summary`, ``audience`` is :func:`sku_audience_stats`. The means are
    stored first, so that the pairs of a popular SKU can be split."""
    means = stored(audience.select("sku_id", *[f"product_action_{i}_avg" for i in ACTION_TYPES]), "sku-means")
    return base.where(F.col("target_events") > 0).join(means, "sku_id").select(
        *PAIR,
        *[
            (F.col(f"target_action_{i}") - F.col(f"product_action_{i}_avg")).alias(f"ui_action_{i}_normal_product")
            for i in ACTION_TYPES
        ],
    )


def vs_user_mean_aggregates() -> list[Column]:
    return [F.avg(f"action_{i}").alias(f"_u_avg_{i}") for i in ACTION_TYPES]


def vs_user_mean_columns() -> list[Column]:
    """Counts minus, and divided by, the user's mean over all the user's pairs (all
    categories); NULL for pairs without a target-category event. Needs
    :func:`vs_user_mean_aggregates` attached."""
    target = F.col("target_events") > 0
    cols = []
    for i in ACTION_TYPES:
        cols.append(F.when(target, F.col(f"action_{i}") - F.col(f"_u_avg_{i}")).alias(f"ui_action_{i}_normal_user"))
    for i in ACTION_TYPES:
        m = F.col(f"_u_avg_{i}")
        cols.append(F.when(target & (m != 0), F.col(f"action_{i}") / m).alias(f"ui_action_{i}_normal_ratio_user"))
    return cols


def pair_vs_user_mean(base: DataFrame) -> DataFrame:
    """Per target-category pair: its counts minus, and divided by, the user's mean
    over all of the user's pairs (all categories). ``base`` is :func:`pair_summary`."""
    pairs = with_user_aggregates(base.select(*PAIR, "target_events", *[f"action_{i}" for i in ACTION_TYPES]), vs_user_mean_aggregates())
    return pairs.where(F.col("target_events") > 0).select(*PAIR, *vs_user_mean_columns())


def pair_total() -> Column:
    return sum((F.col(f"action_{i}") for i in ACTION_TYPES[1:]), F.col("action_1"))


def share_rank_aggregates() -> list[Column]:
    return [F.sum(f"action_{i}").alias(f"_u_sum_{i}") for i in ACTION_TYPES]


def share_rank_columns() -> list[Column]:
    """Pair shares of the user's events per type, counts, total and rank of the total
    within the user. Needs :func:`share_rank_aggregates` and :func:`with_rank_in_user`."""
    ratios = [
        F.when(F.col(f"_u_sum_{i}") != 0, F.col(f"action_{i}") / F.col(f"_u_sum_{i}")).alias(f"ui_action_{i}_ratio")
        for i in ACTION_TYPES
    ]
    return [
        *ratios,
        *[F.col(f"action_{i}").alias(f"ui_action_{i}") for i in ACTION_TYPES],
        pair_total().alias("ui_action_all"),
        F.col("ui_rank"),
    ]


def pair_share_rank(pair_counts: DataFrame) -> DataFrame:
    """Per pair: counts, share of the user's events of each type, and the rank of its
    total within the user."""
    pairs = with_rank_in_user(with_user_aggregates(pair_counts, share_rank_aggregates()), pair_total())
    return pairs.select(*PAIR, *share_rank_columns())


def repeat_orders(events: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Pairs with at least two distinct target-category order rows; ``repeat_buynum``
    is their number minus one. Only here are identical rows collapsed."""
    orders = events.where((F.col("type") == ORDER) & (F.col("cate") == cfg.target_cate)).distinct()
    return (
        orders.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(*PAIR, (F.col("n") - 1).alias("repeat_buynum"))
    )


def _gap(a: str, b: str) -> Column:
    """``b - a`` in fractional days, missing when negative or either end is absent."""
    d = fractional_days(F.col(a), F.col(b))
    return F.when(d >= 0, d)


ORDER_GAP_TYPES = {"browsing": BROWSE, "addcart": ADD_CART, "favor": FAVOURITE, "click": CLICK}
CART_GAP_TYPES = {"browsing": BROWSE, "favor": FAVOURITE, "click": CLICK}


def _raw_gaps(anchor: tuple[str, int], others: dict[str, int]) -> dict[str, Column]:
    anchor_name, anchor_type = anchor
    raw = {}
    for name, t in others.items():
        raw[f"{name}_to_{anchor_name}"] = _gap(f"first_t{t}", f"first_t{anchor_type}")
        raw[f"{anchor_name}_to_{name}"] = _gap(f"last_t{anchor_type}", f"last_t{t}")
    return raw


GAP_STATS = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}


def gap_aggregates(anchor: tuple[str, int], others: dict[str, int], stats: tuple[str, ...]) -> list[Column]:
    """Per-user statistics of each gap over the user's pairs where it exists."""
    raw = _raw_gaps(anchor, others)
    return [GAP_STATS[s](expr).alias(f"_u_{n}_{s}") for s in stats for n, expr in raw.items()]


def gap_columns(anchor: tuple[str, int], others: dict[str, int], stats: tuple[str, ...], sentinel: float) -> list[Column]:
    """Gaps between the anchor type's first (last) time and each other type's first
    (last) time, in days, over :func:`pair_summary` rows, then the user statistics
    from :func:`gap_aggregates`. Missing values are ``sentinel``."""
    raw = _raw_gaps(anchor, others)
    fill = F.lit(sentinel)
    cols = [F.coalesce(expr, fill).alias(n) for n, expr in raw.items()]
    cols += [F.coalesce(F.col(f"_u_{n}_{s}"), fill).alias(f"{n}_{s}") for s in stats for n in raw]
    return cols


def order_gaps(summary: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Per pair: days from the first browse, cart, favourite and click to the first
    order, and from the last order to the last such event; with per-user means.
    Missing gaps are the sentinel, which never enters a mean. Uses the earliest
    and latest times of :func:`pair_summary`, so no event is compared twice."""
    spec = (("buy", ORDER), ORDER_GAP_TYPES, ("mean",))
    return with_user_aggregates(summary, gap_aggregates(*spec)).select(*PAIR, *gap_columns(*spec, cfg.sentinel))


def cart_gaps(summary: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """As :func:`order_gaps` anchored on add-to-cart, with per-user mean, sample
    deviation, minimum and maximum of each gap."""
    spec = (("addcart", ADD_CART), CART_GAP_TYPES, ("mean", "std", "min", "max"))
    return with_user_aggregates(summary, gap_aggregates(*spec)).select(*PAIR, *gap_columns(*spec, cfg.sentinel))


def newcomer_aggregates() -> list[Column]:
    return [F.min(F.to_date("first_time")).alias("_u_first_day")]


def newcomer_columns(end: dt.date, cfg: FeatureConfig = DEFAULT) -> list[Column]:
    """Flags (1 or NULL) over :func:`pair_summary` rows for pairs and users first
    seen on or after ``end - k`` days, k = 1 … ``newcomer_days - 1``. "Seen after
    the cut and never before" is exactly ``first day >= cut``. Needs
    :func:`newcomer_aggregates` attached."""
    pair_first = F.to_date("first_time")
    user_first = F.col("_u_first_day")
    ks = range(1, cfg.newcomer_days)

    def flag(first: Column, k: int) -> Column:
        return F.when(first >= F.date_sub(date_lit(end), k), F.lit(1)).cast("int")

    def name(prefix: str, k: int) -> str:
        return prefix if k == 1 else f"{prefix}_{k}_days_before"

    return [flag(pair_first, k).alias(name("new_ui", k)) for k in ks] + [flag(user_first, k).alias(name("new_user", k)) for k in ks]


def newcomer_flags(summary: DataFrame, end: dt.date, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Newcomer flags of the pairs new at the largest k, k = ``newcomer_days - 1``."""
    last = cfg.newcomer_days - 1
    widest = "new_ui" if last == 1 else f"new_ui_{last}_days_before"
    pairs = with_user_aggregates(summary.select(*PAIR, "first_time"), newcomer_aggregates())
    return pairs.select(*PAIR, *newcomer_columns(end, cfg)).where(F.col(widest).isNotNull())
