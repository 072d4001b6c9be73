"""Typed access to the four input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACTIONS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("sku_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("model_id", IntegerType()),
        StructField("type", IntegerType()),
        StructField("cate", IntegerType()),
        StructField("brand", IntegerType()),
    ]
)
USERS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", StringType()),
        StructField("sex", IntegerType()),
        StructField("user_lv_cd", IntegerType()),
        StructField("user_reg_tm", DateType()),
    ]
)
PRODUCTS_SCHEMA = StructType(
    [
        StructField("sku_id", LongType()),
        StructField("a1", IntegerType()),
        StructField("a2", IntegerType()),
        StructField("a3", IntegerType()),
        StructField("cate", IntegerType()),
        StructField("brand", IntegerType()),
    ]
)
COMMENTS_SCHEMA = StructType(
    [
        StructField("dt", DateType()),
        StructField("sku_id", LongType()),
        StructField("comment_num", IntegerType()),
        StructField("has_bad_comment", IntegerType()),
        StructField("bad_comment_rate", DoubleType()),
    ]
)
SCHEMAS = {
    "actions": ACTIONS_SCHEMA,
    "users": USERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "comments": COMMENTS_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns become NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(os.path.join(folder, f"{name}.parquet")), SCHEMAS[name])


@dataclass
class Tables:
    actions: DataFrame
    users: DataFrame
    products: DataFrame
    comments: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazy, typed readers over one folder; nothing is scanned until an action."""
    return Tables(*(read_table(spark, folder, n) for n in ("actions", "users", "products", "comments")))


def valid_actions(actions: DataFrame) -> DataFrame:
    """Events usable as features: user, SKU and time all present."""
    return actions.where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("time").isNotNull())
