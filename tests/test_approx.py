"""Audience sizes equal the exact counts; heavy items are found with their counts."""

from pyspark.sql import functions as F

from cartsignal import jobs
from cartsignal.operators.approx import user_breadth_approx


def _check(approx, exact, key, a, e):
    joined = approx.join(exact, key, "full").select(key, F.col(a).alias("a"), F.col(e).alias("e"))
    rows = joined.collect()
    assert all(r.a is not None and r.e is not None for r in rows)
    assert rows and all(r.a == r.e for r in rows)


def test_sku_audience(spark, sf_dir):
    _check(jobs.sku_audience_size_approx(spark, sf_dir), jobs.sku_audience_stats(spark, sf_dir), "sku_id", "user_count_approx", "user_count")


def test_user_breadth(spark, sf_dir):
    approx = jobs.user_breadth_approx(spark, sf_dir)
    exact = jobs.user_breadth_stats(spark, sf_dir)
    _check(approx, exact, "user_id", "product_count_approx", "product_count")
    _check(approx, exact, "user_id", "brand_count_approx", "brand_count")


def test_brand_audience(spark, sf_dir):
    events = jobs.window_events(spark, sf_dir)
    exact = events.groupBy("brand").agg(F.count_distinct("user_id").alias("u"), F.count_distinct("sku_id").alias("s"))
    approx = jobs.brand_audience_size_approx(spark, sf_dir)
    _check(approx, exact, "brand", "users_approx", "u")
    _check(approx, exact, "brand", "skus_approx", "s")


def test_user_without_a_brand_has_zeros(spark):
    events = spark.createDataFrame([(1, 10, 5), (1, 10, 5), (1, 11, 5), (1, 12, None), (2, 10, None)], "user_id long, sku_id long, brand int")
    assert sorted(map(tuple, user_breadth_approx(events).collect())) == [(1, 2, 1), (2, 0, 0)]


def test_heavy_items(spark, sf_dir):
    events = jobs.window_events(spark, sf_dir)
    n = events.count()
    exact = {r.sku_id: r["count"] for r in events.groupBy("sku_id").count().collect()}
    got = {r.sku_id: r.events_approx for r in jobs.heavy_items_approx(spark, sf_dir).collect()}
    assert {s for s, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)
