"""Plan shape: no Python evaluation, no cartesian products, filters at the scan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartsignal import jobs
from cartsignal import operators as ops
from cartsignal.session import stored

JOBS = [
    "pair_action_counts", "user_action_mix", "user_category_mix", "user_hour_shares", "user_weekday_shares",
    "user_peak_days", "user_order_timing", "user_breadth_stats", "sku_action_mix", "sku_conversion",
    "sku_audience_stats", "sku_peak_day", "active_days", "pair_vs_sku_mean", "pair_vs_user_mean",
    "pair_share_rank", "repeat_orders", "order_gaps", "cart_gaps", "click_module_shares", "newcomer_flags",
    "recency", "purchase_labels", "candidate_pairs", "sku_audience_size_approx", "pair_feature_table",
    "user_feature_table", "sku_feature_table", "pair_training_set",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in text, node


def test_window_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(jobs.pair_action_counts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(sku_id), IsNotNull(time), GreaterThanOrEqual(time,2016-03-10T00:00" in text


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(jobs.user_hour_shares(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint,sku_id:bigint,time:timestamp_ntz>" in text


SPLIT_ALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
}


@pytest.mark.parametrize("hot", ["user_id", "sku_id"])
def test_joins_split_a_key_with_most_pairs(spark, hot):
    """Made-up pairs: nine in ten belong to one user or one SKU."""
    other = "sku_id" if hot == "user_id" else "user_id"
    key = F.when(F.col("id") % 10 > 0, F.lit(1)).otherwise(F.col("id")).cast("long")
    events = spark.range(40_000).select(
        key.alias(hot), F.col("id").alias(other), F.lit("2016-04-01 10:00:00").cast("timestamp_ntz").alias("time"),
        F.lit(216).alias("model_id"), (F.col("id") % 6 + 1).cast("int").alias("type"), F.lit(8).alias("cate"), F.lit(1).alias("brand"),
    )
    before = {k: spark.conf.get(k, None) for k in SPLIT_ALL}
    for k, v in SPLIT_ALL.items():
        spark.conf.set(k, v)
    try:
        base = stored(ops.pair_summary(events), "pairs")
        of_user = {"active_days": ops.active_days(stored(ops.pair_days(events), "days")), "rank": ops.pair_share_rank(base)}
        of_sku = {"vs_mean": ops.pair_vs_sku_mean(base, ops.sku_audience_stats(base)), "recency": ops.recency(base, dt.date(2016, 4, 11))}
        for name, found in (of_user if hot == "user_id" else of_sku).items():
            assert len(found.collect()) == 40_000
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString(), name
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
