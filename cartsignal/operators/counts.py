"""Categorical counts and shares: one conditional aggregate per grain.

Every count is a ``count_if`` inside a single ``groupBy().agg``, so each grain
costs one partially aggregated shuffle, never a pivot or one job per value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, ADD_CART, BROWSE, CLICK, DEFAULT, FAVOURITE, ORDER, FeatureConfig
from cartsignal.functions import conversion_ratio, date_lit, days_before, safe_ratio

PAIR = ["user_id", "sku_id"]
CONVERSIONS = (("browsing", BROWSE), ("addcart", ADD_CART), ("favor", FAVOURITE), ("click", CLICK))
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


FUNNEL_TYPES = (BROWSE, ADD_CART, ORDER, FAVOURITE, CLICK)


def pair_summary_aggregates(cfg: FeatureConfig = DEFAULT) -> list[Column]:
    """What :func:`pair_summary` holds of each pair's events. Rows without a type, category and time add nothing."""
    target = F.col("cate") == cfg.target_cate
    aggs = [F.count_if(F.col("type") == i).alias(f"action_{i}") for i in ACTION_TYPES]
    aggs += [F.count_if((F.col("type") == i) & target).alias(f"target_action_{i}") for i in ACTION_TYPES]
    aggs.append(F.count_if(target).alias("target_events"))
    aggs += [F.count_if((F.col("type") == CLICK) & (F.col("model_id") == m)).alias(f"click_m{k}") for k, m in enumerate(cfg.click_modules)]
    for t in FUNNEL_TYPES:
        at = F.when(F.col("type") == t, F.col("time"))
        aggs += [F.min(at).alias(f"first_t{t}"), F.max(at).alias(f"last_t{t}")]
    return aggs + [F.min("time").alias("first_time"), F.max("time").alias("last_time")]


def pair_summary(events: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """One aggregate per pair that most pair, user and SKU features derive from:
    ``action_i`` (all events), ``target_action_i`` and ``target_events`` (target
    category), ``click_m{k}`` (clicks on the k-th listed module), ``first_t{t}`` /
    ``last_t{t}`` (earliest and latest time of each funnel type) and
    ``first_time`` / ``last_time``.

    Callers that need a few columns get a narrow aggregate through column pruning;
    the feature tables persist it whole and derive everything from one pass.
    """
    return events.groupBy(*PAIR).agg(*pair_summary_aggregates(cfg))


def pair_action_counts(events: DataFrame) -> DataFrame:
    """Per pair with events: ``action_1`` … ``action_6`` counts, repeats included."""
    return events.groupBy(*PAIR).agg(*[F.count_if(F.col("type") == i).alias(f"action_{i}") for i in ACTION_TYPES])


def mix_columns(prefix: str, suffix: str = "", conversions: bool = True) -> list[Column]:
    """Over counts by type named ``{prefix}_action_{i}{suffix}``: the counts, their total, type shares and order conversions."""
    names = [f"{prefix}_action_{i}{suffix}" for i in ACTION_TYPES]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    ratios = [safe_ratio(n, total).alias(f"{n}_ratio") for n in names]
    extra = []
    if conversions:
        extra = [
            conversion_ratio(f"{prefix}_action_{ORDER}{suffix}", f"{prefix}_action_{t}{suffix}").alias(f"{prefix}_o2{name}{suffix}")
            for name, t in CONVERSIONS
        ]
    return [*[F.col(n) for n in names], total.alias(f"{prefix}_action_all{suffix}"), *ratios, *extra]


def _mix(counts: DataFrame, key: str, prefix: str, suffix: str = "", conversions: bool = True) -> DataFrame:
    return counts.select(key, *mix_columns(prefix, suffix, conversions))


def _rollup(pair_counts: DataFrame, key: str, prefix: str) -> DataFrame:
    return pair_counts.groupBy(key).agg(*[F.sum(f"action_{i}").alias(f"{prefix}_action_{i}") for i in ACTION_TYPES])


def user_action_mix(pair_counts: DataFrame) -> DataFrame:
    """Per user: counts by type, their total, type shares and order conversions.
    Rolled up from pair counts, which are far fewer rows than events."""
    return _mix(_rollup(pair_counts, "user_id", "user"), "user_id", "user")


def user_category_mix(summary: DataFrame) -> DataFrame:
    """As :func:`user_action_mix` over target-category events only (suffix ``_cate``);
    users without such events are absent. Rolled up from :func:`pair_summary`."""
    counts = (
        summary.where(F.col("target_events") > 0)
        .groupBy("user_id")
        .agg(*[F.sum(f"target_action_{i}").alias(f"user_action_{i}_cate") for i in ACTION_TYPES])
    )
    return _mix(counts, "user_id", "user", "_cate")


def sku_action_mix(pair_counts: DataFrame) -> DataFrame:
    """Per SKU, all categories: counts by type, total and shares. The roll-up from pairs
    aggregates map-side first, so the best-selling SKU costs one row per task."""
    return _mix(_rollup(pair_counts, "sku_id", "product"), "sku_id", "product", conversions=False)


def sku_conversion(summary: DataFrame) -> DataFrame:
    """Per target-category SKU: orders over browses, carts, favourites and clicks,
    rolled up from :func:`pair_summary`."""
    counts = (
        summary.where(F.col("target_events") > 0)
        .groupBy("sku_id")
        .agg(*[F.sum(f"target_action_{i}").alias(f"n{i}") for i in ACTION_TYPES])
    )
    return counts.select("sku_id", *sku_conversion_columns("n"))


def sku_conversion_columns(counts: str) -> list[Column]:
    """Conversions over target-category counts by type, which are named ``{counts}{i}``."""
    return [conversion_ratio(f"{counts}{ORDER}", f"{counts}{t}").alias(f"product_o2{name}") for name, t in CONVERSIONS]


def user_time_profile(events: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Per user, in one aggregate: event count, events per hour of day (``h0`` …
    ``h23``) and per weekday (``d0`` = Monday … ``d6``); with ``end``, also the mean,
    sample deviation, minimum and maximum of order day offsets (calendar date minus
    ``end``), NULL for users without orders."""
    hour, wd = F.hour("time"), F.weekday("time")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(hour == h).alias(f"h{h}") for h in range(24)],
        *[F.count_if(wd == d).alias(f"d{d}") for d in range(7)],
    ]
    if end is not None:
        offset = F.when(F.col("type") == ORDER, F.datediff(F.to_date("time"), date_lit(end)))
        aggs += [
            F.avg(offset).alias("aver_time"),
            F.stddev_samp(offset).alias("var_time"),
            F.min(offset).cast("bigint").alias("min_time"),
            F.max(offset).cast("bigint").alias("max_time"),
        ]
    return events.groupBy("user_id").agg(*aggs)


def hour_share_columns() -> list[Column]:
    """Over :func:`user_time_profile` rows: share of events in each hour of the day."""
    return [(F.col(f"h{h}") / F.col("n")).alias(f"hour_{h:02d}_ratio") for h in range(24)]


def weekday_share_columns() -> list[Column]:
    """Over :func:`user_time_profile` rows: share of events on each weekday (Monday
    first), on workdays and at weekends."""
    shares = [(F.col(f"d{d}") / F.col("n")).alias(f"weekday_{name}_ratio") for d, name in enumerate(WEEKDAYS)]
    workdays = sum((F.col(f"d{d}") for d in range(1, 5)), F.col("d0"))
    return [
        *shares,
        (workdays / F.col("n")).alias("weekday_ratio"),
        ((F.col("d5") + F.col("d6")) / F.col("n")).alias("weekend_ratio"),
    ]


def user_hour_shares(profile: DataFrame) -> DataFrame:
    """Per user: share of events in each hour of the day (from :func:`user_time_profile`)."""
    return profile.select("user_id", *hour_share_columns())


def user_weekday_shares(profile: DataFrame) -> DataFrame:
    """Per user: share of events on each weekday, on workdays and at weekends (from
    :func:`user_time_profile`)."""
    return profile.select("user_id", *weekday_share_columns())


def click_share_columns(cfg: FeatureConfig = DEFAULT) -> list[Column]:
    """Over :func:`pair_summary` rows: share of clicks on each listed module, on other
    or missing modules (NULL without clicks), and the click count."""
    mods = cfg.click_modules
    clicks = F.col(f"action_{CLICK}")
    listed = sum((F.col(f"click_m{k}") for k in range(1, len(mods))), F.col("click_m0"))
    return [
        *[F.when(clicks > 0, F.col(f"click_m{k}") / clicks).alias(f"modelid_{m}") for k, m in enumerate(mods)],
        F.when(clicks > 0, (clicks - listed) / clicks).alias("modelid_other"),
        clicks.alias("modelid_all"),
    ]


def click_module_shares(summary: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Per pair with clicks: share of clicks on each listed module, on other or missing
    modules, and the click count (from :func:`pair_summary`)."""
    return summary.where(F.col(f"action_{CLICK}") > 0).select(*PAIR, *click_share_columns(cfg))


def pair_counts_trailing_windows(events: DataFrame, end: dt.date, lengths: tuple[int, ...] = (1, 3, 7, 30)) -> DataFrame:
    """Pair counts by type over several trailing windows ``[end - L days, end)`` in one job.

    Events are first reduced to (pair, days before end) counts; each such row then
    feeds every window that contains its day, and a second aggregate sums them.
    ``events`` must not hold rows at or after ``end``.
    """
    longest = max(lengths)
    back = days_before(F.to_date("time"), end)
    daily = (
        events.where(back <= longest)
        .groupBy(*PAIR, back.alias("back"))
        .agg(*[F.count_if(F.col("type") == i).alias(f"action_{i}") for i in ACTION_TYPES])
    )
    spread = daily.select(
        F.explode(F.filter(F.array(*[F.lit(L) for L in sorted(lengths)]), lambda L: F.col("back") <= L)).alias("days"),
        *PAIR,
        *[f"action_{i}" for i in ACTION_TYPES],
    )
    return spread.groupBy(F.col("days").cast("int").alias("days"), *PAIR).agg(
        *[F.sum(f"action_{i}").alias(f"action_{i}") for i in ACTION_TYPES]
    )


def frequent_click_modules(events: DataFrame, min_clicks: int = 5000) -> DataFrame:
    """Page modules with at least ``min_clicks`` clicks, busiest first: the rule that
    chooses which modules get their own click-share column. Missing ids are not a
    module."""
    clicks = events.where((F.col("type") == CLICK) & F.col("model_id").isNotNull())
    return (
        clicks.groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("user_id", 0.01).alias("users_approx"))
        .where(F.col("clicks") >= min_clicks)
    )
