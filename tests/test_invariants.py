"""Laws the outputs obey on the regular tables."""

import pytest
from pyspark.sql import functions as F

from cartsignal import jobs


KEYS = {
    "pair_action_counts": ["user_id", "sku_id"],
    "user_action_mix": ["user_id"],
    "user_hour_shares": ["user_id"],
    "sku_action_mix": ["sku_id"],
    "recency": ["user_id", "sku_id"],
    "order_gaps": ["user_id", "sku_id"],
    "cart_gaps": ["user_id", "sku_id"],
    "newcomer_flags": ["user_id", "sku_id"],
    "pair_feature_table": ["user_id", "sku_id"],
    "user_feature_table": ["user_id"],
    "sku_feature_table": ["sku_id"],
    "pair_counts_trailing_windows": ["days", "user_id", "sku_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert df.count() == df.select(*KEYS[name]).distinct().count()


def test_totals_agree(spark, sf_dir):
    n = jobs.action_window(spark, sf_dir).count()
    pairs = jobs.pair_action_counts(spark, sf_dir).select(sum(F.col(f"action_{i}") for i in range(1, 7)).alias("n"))
    users = jobs.user_action_mix(spark, sf_dir).agg(F.sum("user_action_all")).first()[0]
    skus = jobs.sku_action_mix(spark, sf_dir).agg(F.sum("product_action_all")).first()[0]
    assert pairs.agg(F.sum("n")).first()[0] == users == skus == n


def test_shares_sum_to_one(spark, sf_dir):
    hours = jobs.user_hour_shares(spark, sf_dir)
    total = sum(F.col(f"hour_{h:02d}_ratio") for h in range(24))
    assert hours.where(F.abs(total - 1) > 1e-5).count() == 0
    week = jobs.user_weekday_shares(spark, sf_dir)
    assert week.where(F.abs(F.col("weekday_ratio") + F.col("weekend_ratio") - 1) > 1e-5).count() == 0
    clicks = jobs.click_module_shares(spark, sf_dir)
    cols = [c for c in clicks.columns if c.startswith("modelid_") and c != "modelid_all"]
    assert clicks.where(F.abs(sum(F.col(c) for c in cols) - 1) > 1e-5).count() == 0


def test_newcomer_flags_are_monotone(spark, sf_dir):
    flags = jobs.newcomer_flags(spark, sf_dir)
    names = ["new_ui"] + [f"new_ui_{k}_days_before" for k in range(2, 10)]
    broken = None
    for a, b in zip(names, names[1:]):
        cond = F.col(a).isNotNull() & F.col(b).isNull()
        broken = cond if broken is None else broken | cond
    assert flags.where(broken).count() == 0


def test_recency_laws(spark, sf_dir):
    rec = jobs.recency(spark, sf_dir)
    assert rec.where((F.col("days_togo") < F.col("days_togo_user")) | (F.col("days_togo") < F.col("days_togo_product"))).count() == 0
    assert rec.where(F.col("days_togo") <= 0).count() == 0


def test_trailing_windows_grow(spark, sf_dir):
    tw = jobs.pair_counts_trailing_windows(spark, sf_dir)
    n = {r.days: r.n for r in tw.groupBy("days").agg(F.sum(sum(F.col(f"action_{i}") for i in range(1, 7))).alias("n")).collect()}
    assert n[1] <= n[3] <= n[7] <= n[30]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    before = sorted(jobs.pair_share_rank(spark, sf_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.pair_share_rank(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
