"""Candidates beyond the pairs already seen, and how many purchases the seen pairs can reach."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import DEFAULT, ORDER, FeatureConfig
from cartsignal.functions import days_before, in_window
from cartsignal.operators.joins import keep_keys, sized_side
from cartsignal.session import stored

PAIR = ["user_id", "sku_id"]
#: Items of a user, or followers of an item, that one join key holds before it is split.
SPLIT = 200
#: A user with more items than this is busy. The busiest few are left out of the pairing of items.
BUSY, BUSIEST = 900, 4
#: Followers of each item that are looked at first, and for users whose best items these don't settle.
DEPTHS = (50, 1000)
#: More than rounding to 6 digits can change.
MARGIN = 2e-6


def follow_counts(touched: DataFrame, listed: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """For items a and listed items b that share users: users, the number of those who touched both.

    A user with many items is dealt to several join keys: each key holds some of the items as a
    and all as b, so no task has to pair all items of a heavy user.
    """
    sizes = touched.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / SPLIT).alias("parts"))
    sized = stored(touched.join(sizes, "user_id"), "touched-items")
    left = sized.select("user_id", F.pmod(F.xxhash64("sku_id"), F.col("parts")).alias("part"), F.col("sku_id").alias("a"))
    right = keep_keys(sized, listed, "sku_id", cfg.broadcast_max_rows)
    right = right.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("sku_id").alias("b"))
    return left.join(right, ["user_id", "part"]).where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))


def _followed(items: DataFrame, lists: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """``items`` (user_id, a) beside the followers of a; the users of a popular item spread over many tasks."""
    if lists.count() * len(lists.columns) <= cfg.broadcast_max_rows:
        return items.join(F.broadcast(lists), "a")
    parts = stored(items.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / (SPLIT * SPLIT)).alias("parts")), "item-parts")
    parts = sized_side(parts, cfg.broadcast_max_rows)
    spread = items.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("user_id"), F.col("parts")))
    dealt = lists.join(parts, "a").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return spread.drop("parts").join(dealt.drop("parts"), ["a", "part"])


def unseen_item_candidates(touched: DataFrame, products: DataFrame, top: int = 10, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """Per user the ``top`` listed items that the user hasn't touched, by what users of the same items touched.

    ``touched`` holds distinct (user_id, sku_id). An item's score is the sum of its follow shares over
    all items that the user touched, rounded to 6 digits; equal scores go by sku_id.

    The result is exact, but few followers of an item are looked at (Fagin's threshold algorithm): its followers are in
    order of their share, so the last one looked at bounds all later ones. Users whose best items
    could still lie beyond that bound are looked at again, deeper, and at last completely.

    A user who touched most of the catalogue would make nearly all items follow each other. What the ``BUSIEST``
    such users add to a score is the same for all items that they touched, so it is added per user.
    """
    touched = stored(touched.select(*PAIR), "touched")
    sizes = stored(touched.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "item-numbers")
    busiest = [r.user_id for r in sizes.where(F.col("n") > BUSY).orderBy(F.desc("n"), "user_id").limit(BUSIEST).collect()]
    by_busiest = sum((F.when(F.col("user_id") == u, 1 << k).otherwise(0) for k, u in enumerate(busiest)), F.lit(0))
    listed = products.select("sku_id").distinct()

    # crowd: which of the busiest users touched the item, one bit for each.
    items = touched.groupBy("sku_id").agg(F.count(F.lit(1)).alias("a_users"), F.bit_or(by_busiest).alias("crowd"))
    items = stored(items.join(listed.withColumn("listed", F.lit(True)), "sku_id", "left"), "items")
    item = sized_side(items, cfg.broadcast_max_rows)
    pairs = follow_counts(touched.where(~F.col("user_id").isin(busiest)) if busiest else touched, listed, cfg)
    shares = pairs.join(item.select(F.col("sku_id").alias("a"), "a_users"), "a").join(item.select(F.col("sku_id").alias("b"), "crowd"), "b")
    shares = shares.select("a", "b", "crowd", (F.col("users") / F.col("a_users")).alias("share"))
    lists = stored(shares.withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("share"), "b"))), "followers")

    def of_crowd(k: int):
        return F.col("crowd").bitwiseAND(1 << k) != 0

    added = [F.sum(F.when(of_crowd(k), 1 / F.col("a_users")).otherwise(0.0)).alias(f"added_{k}") for k in range(len(busiest))]
    users = touched.join(item, "sku_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *added)
    users = stored(users, "users-added")
    extra = sum((F.when(of_crowd(k), F.col(f"added_{k}")).otherwise(0.0) for k in range(len(busiest))), F.lit(0.0))
    most = sum((F.col(f"added_{k}") for k in range(len(busiest))), F.lit(0.0))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")

    # Items that only the busiest users touched score alike if the same of them did: the first by sku_id are enough.
    crowded = items.where("listed AND crowd <> 0").select("sku_id", "crowd")
    first = crowded.withColumn("at", F.row_number().over(Window.partitionBy("crowd").orderBy("sku_id"))).where(F.col("at") <= top + BUSY)
    first = stored(first, "crowded-items")

    def ranked(scores: DataFrame) -> DataFrame:
        rows = scores.withColumn("score", F.round("score", 6)).where("score > 0")
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(*PAIR, "score", "rank")

    def looked_at(asked: DataFrame, depth: int | None) -> DataFrame:
        """The unseen items found for ``asked`` users: score so far, and edge, how much the lists cut off may still add."""
        own = touched.join(asked.select("user_id"), "user_id", "left_semi").withColumnRenamed("sku_id", "a")
        own = stored(own, "asked-items")
        near = lists.drop("place").withColumn("edge", F.lit(0.0))
        edges = lists.where(F.col("place") == (depth or 0)).select("a", F.col("share").alias("edge"))
        if depth:
            edges = stored(edges, "edges")
            near = lists.where(F.col("place") <= depth).drop("place").join(sized_side(edges, cfg.broadcast_max_rows), "a", "left").fillna(0.0, ["edge"])
            near = stored(near, "near-followers")
            own_edges = own.join(sized_side(edges, cfg.broadcast_max_rows), "a", "left")
        else:
            own_edges = own.withColumn("edge", F.lit(0.0))
        columns = ["user_id", "sku_id", "crowd", "share", "edge", "own_edge", "seen"]
        zero, no = F.lit(0.0), F.lit(0)
        found = _followed(own, near, cfg).select("user_id", F.col("b").alias("sku_id"), "crowd", "share", "edge", zero.alias("own_edge"), no.alias("seen"))
        seen = own_edges.select("user_id", F.col("a").alias("sku_id"), no, zero, zero, F.coalesce("edge", zero), F.lit(1)).toDF(*columns)
        rows = found.unionByName(seen)
        if busiest:
            few = asked.where(F.col("n") <= BUSY).join(F.broadcast(first), (F.col("at") <= top + F.col("n")) & (extra > 0))
            rows = rows.unionByName(few.select("user_id", "sku_id", "crowd", zero, zero, zero, no).toDF(*columns))
            if not depth:
                many = asked.where(F.col("n") > BUSY).join(crowded, extra > 0)
                rows = rows.unionByName(many.select("user_id", "sku_id", "crowd", zero, zero, zero, no).toDF(*columns))
        each = rows.groupBy(*PAIR).agg(
            F.max("crowd").alias("crowd"), F.sum("share").alias("share"), F.sum("edge").alias("edge"),
            F.max("own_edge").alias("own_edge"), F.max("seen").alias("seen"),
        )
        return each.join(asked, "user_id").withColumn("score", F.col("share") + extra)

    results, asked = [], users.where(F.col("n") <= BUSY)
    for depth in DEPTHS:
        rows = looked_at(asked, depth).withColumn("cut_off", F.sum("own_edge").over(Window.partitionBy("user_id"))).where("seen = 0")
        rows = rows.withColumn("at", F.row_number().over(best))
        # The score so far of the user's last item in the list, 0 if there are fewer.
        rows = rows.withColumn("bar", F.max(F.when(F.col("at") == top, F.col("score")).otherwise(0.0)).over(Window.partitionBy("user_id")))
        rows = rows.withColumn("settled", (F.col("cut_off") == 0) | (F.col("bar") > F.col("cut_off") + most + MARGIN))
        reach = F.col("score") + F.col("cut_off") - F.col("edge") + MARGIN >= F.col("bar")
        rows = stored(rows.where(F.col("settled") & reach).select(*PAIR, "crowd", "score", "cut_off", extra.alias("extra")), "best-so-far")
        results.append(ranked(rows.where("cut_off = 0")))
        open_rows = rows.where("cut_off > 0").join(touched.select("user_id", F.col("sku_id").alias("a")), "user_id")
        known = open_rows.join(lists.select("a", F.col("b").alias("sku_id"), "share"), ["a", "sku_id"], "left")
        results.append(ranked(known.groupBy(*PAIR).agg((F.coalesce(F.sum("share"), F.lit(0.0)) + F.max("extra")).alias("score"))))
        asked = stored(asked.join(rows.select("user_id").distinct(), "user_id", "left_anti"), "users-left")
    left = asked.unionByName(users.where(F.col("n") > BUSY))
    results.append(ranked(looked_at(stored(left, "users-left"), None).where("seen = 0")))
    return reduce(DataFrame.unionByName, results)


def candidate_recall(
    events: DataFrame, products: DataFrame, end: dt.date, lookbacks: tuple[int, ...] = (1, 3, 7, 14, 32), horizon: int = 5, cfg: FeatureConfig = DEFAULT
) -> DataFrame:
    """Per lookback: how many purchases of the ``horizon`` days from ``end`` on are among the pairs
    active in the target category in the days before.

    ``events`` is the cleaned log. One scan serves all lookbacks: a pair is a candidate of each lookback
    that reaches its last target-category day.
    """
    longest = max(lookbacks)
    before = in_window("time", end - dt.timedelta(days=longest), end) & (F.col("cate") == cfg.target_cate)
    bought = in_window("time", end, end + dt.timedelta(days=horizon)) & (F.col("type") == ORDER)
    pairs = events.where(before | bought).groupBy(*PAIR).agg(
        F.min(F.when(before, days_before(F.to_date("time"), end))).alias("days_ago"), F.max(bought).alias("bought")
    )
    # An order of an unlisted item is no purchase, but its pair may still be a candidate.
    listed = products.select("sku_id", F.lit(True).alias("listed")).distinct()
    pairs = stored(pairs, "last-days").join(sized_side(listed, cfg.broadcast_max_rows), "sku_id", "left")
    pairs = pairs.withColumn("bought", F.col("bought") & F.coalesce("listed", F.lit(False)))
    users = pairs.groupBy("user_id").agg(
        F.min("days_ago").alias("user_days_ago"), F.max("bought").alias("buyer"), F.count_if("bought").alias("purchases"),
        *[F.count_if(F.col("days_ago") <= d).alias(f"candidates_{d}") for d in lookbacks],
        *[F.count_if(F.col("bought") & (F.col("days_ago") <= d)).alias(f"found_{d}") for d in lookbacks],
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    one = users.agg(
        total("purchases").alias("purchases"), F.count_if("buyer").alias("buyers"),
        *[total(f"{c}_{d}").alias(f"{c}_{d}") for c in ("candidates", "found") for d in lookbacks],
        *[F.count_if(F.col("buyer") & (F.col("user_days_ago") <= d)).alias(f"found_buyers_{d}") for d in lookbacks],
    )
    rows = [
        F.struct(F.lit(d).alias("days"), *[F.col(f"{c}_{d}").alias(c) for c in ("candidates", "found", "found_buyers")]) for d in sorted(lookbacks)
    ]
    return one.select("purchases", "buyers", F.explode(F.array(*rows)).alias("r")).select(
        "r.days", "r.candidates", "purchases", "r.found",
        F.when(F.col("purchases") > 0, F.col("r.found") / F.col("purchases")).alias("recall"), "buyers", "r.found_buyers",
    )
