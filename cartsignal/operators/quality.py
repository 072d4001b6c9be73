"""Checks on the raw log, run before features are built."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.config import CLICK, DEFAULT, FeatureConfig
from cartsignal.functions import ts_lit
from cartsignal.operators.joins import drop_keys

ACTION_COLUMNS = ["user_id", "sku_id", "time", "model_id", "type", "cate", "brand"]


def action_log_quality(actions: DataFrame, users: DataFrame, cfg: FeatureConfig = DEFAULT) -> DataFrame:
    """One row per check with the number of rows it flags and the total row count.

    Row-local checks share one scan; repeats, unlisted users and multi-category
    SKUs each need one aggregate or join.
    """
    local = actions.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("sku_id").isNull()).alias("null_sku"),
        F.count_if(F.col("time").isNull()).alias("null_time"),
        F.count_if(~F.col("type").between(1, 6) | F.col("type").isNull()).alias("type_out_of_range"),
        F.count_if(F.col("time") < ts_lit(dt.date(2016, 1, 1))).alias("time_before_2016"),
        F.count_if((F.col("type") == CLICK) & F.col("model_id").isNull()).alias("click_without_module"),
    )
    local_rows = local.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).alias("flagged"))
                    for c in ["null_user", "null_sku", "null_time", "type_out_of_range", "time_before_2016", "click_without_module"]
                ]
            )
        ).alias("c")
    ).select("c.*")
    repeated = (
        actions.groupBy(*ACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("flagged"))
        .select(F.lit("repeated_row").alias("check"), "flagged")
    )
    per_user = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    unlisted = (
        drop_keys(per_user, users.select("user_id"), "user_id", cfg.broadcast_max_rows)
        .agg(F.sum("n").alias("flagged"))
        .select(F.lit("user_not_listed").alias("check"), "flagged")
    )
    multi = (
        actions.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cate").alias("n_cate"))
        .agg(F.sum(F.when(F.col("n_cate") > 1, F.col("n")).otherwise(0)).alias("flagged"))
        .select(F.lit("sku_multi_category").alias("check"), "flagged")
    )
    total = actions.select(F.count(F.lit(1))).scalar()
    checks = local_rows.unionByName(repeated).unionByName(unlisted).unionByName(multi)
    return checks.select("check", F.coalesce(F.col("flagged"), F.lit(0)).cast("bigint").alias("flagged"), total.alias("rows"))


def sku_category_conflicts(actions: DataFrame) -> DataFrame:
    """SKUs logged under two or more categories or brands."""
    return (
        actions.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.count_distinct("cate").alias("n_cate"), F.count_distinct("brand").alias("n_brand"))
        .where((F.col("n_cate") >= 2) | (F.col("n_brand") >= 2))
    )
