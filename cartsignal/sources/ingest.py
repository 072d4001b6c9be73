"""Loading the raw files: headed CSV behaviour logs and dimension tables.

Files are read as text and bound to the typed schema by header name, never by
position, because the column order of the source files is not fixed. Each
monthly log is read on its own (Spark takes a multi-file CSV read's header from
one file) and the months are stacked by name, repeats kept. Ids written as
decimals such as ``216.0`` are accepted. Text keeps empty strings and
surrounding spaces exactly as written, and a quoted empty field stays an empty
string while an unquoted one is NULL.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from cartsignal.config import DateWindow
from cartsignal.functions import date_lit
from cartsignal.session import apply_job_conf
from cartsignal.sources.tables import ACTIONS_SCHEMA, COMMENTS_SCHEMA, PRODUCTS_SCHEMA, USERS_SCHEMA
from cartsignal.operators.users import AGE_CODES

# A null marker no source file contains, so that only unquoted empty fields read as NULL.
NULL_MARKER = "\u0001"


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One headed CSV file or folder, every column as text."""
    apply_job_conf(spark)
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _whole_number(text: Column, to: DataType) -> Column:
    """Plain numbers, and those written like ``216.0``, are read directly; only others go through a decimal, which takes far longer."""
    plain = F.when(text.endswith(".0"), F.substring(text, F.lit(1), F.length(text) - 2)).otherwise(text)
    return F.when(text.isNotNull(), F.coalesce(plain.try_cast(to), text.try_cast("decimal(38,6)").try_cast(to)))


def _typed(col: Column, to: DataType) -> Column:
    if isinstance(to, (LongType, IntegerType)):
        return _whole_number(F.trim(col), to)
    if isinstance(to, TimestampNTZType):
        return F.trim(col).try_cast("timestamp_ntz")
    if isinstance(to, DateType):
        return F.trim(col).try_cast("date")
    if isinstance(to, StringType):
        return col
    return F.trim(col).try_cast(to)


def bind_by_name(text: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` taken from the header names (case-insensitive) and cast."""
    by_lower = {c.strip().lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        cols.append((_typed(F.col(f"`{src}`"), f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    return text.select(*cols)


def read_action_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The monthly logs stacked into one typed event table, repeats kept."""
    parts = [bind_by_name(read_csv_text(spark, p), ACTIONS_SCHEMA) for p in paths]
    return reduce(DataFrame.unionByName, parts)


def read_users(spark: SparkSession, path: str, encoding: str = "GB18030") -> DataFrame:
    """The user table, decoded from its legacy Chinese encoding."""
    return bind_by_name(read_csv_text(spark, path, encoding), USERS_SCHEMA)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_name(read_csv_text(spark, path), PRODUCTS_SCHEMA)


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_name(read_csv_text(spark, path), COMMENTS_SCHEMA)


@dataclass
class Ingested:
    table: DataFrame  # the written table, read back
    side: DataFrame  # quarantine rows or a data report


LOADS = "source string, load string, number long"


def _current_loads(spark: SparkSession, table_path: str) -> tuple[dict[str, str], int]:
    """The load that holds each source file's rows now (one small entry a file), and the last load's number."""
    try:
        rows = spark.read.schema(LOADS).parquet(os.path.join(table_path, "_loads")).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    ordered = sorted(rows, key=lambda r: r["number"])
    return {r["source"]: r["load"] for r in ordered}, ordered[-1]["number"] if ordered else 0


def read_ingested(spark: SparkSession, table_path: str, window: DateWindow | None = None) -> DataFrame:
    """The events of every source file's latest load; with ``window``, only the folders of its dates are read."""
    loads, _ = _current_loads(spark, table_path)
    schema = StructType([*ACTIONS_SCHEMA.fields, StructField("dt", DateType()), StructField("load", StringType())])
    rows = spark.read.schema(schema).parquet(table_path).where(F.col("load").isin([*loads.values()])).drop("load")
    if window:
        rows = rows.where((F.col("dt") >= date_lit(window.start)) & (F.col("dt") < date_lit(window.end)))
    return rows


def ingest_action_logs(spark: SparkSession, paths: list[str], table_path: str, quarantine_path: str) -> Ingested:
    """Loads the logs into a table partitioned by ``dt``; rows without a readable user, SKU or
    time go to a quarantine table with a reason.

    A file is known by its path. Each load writes new folders, and a list beside the table names
    the load that counts for every file. Loading a file again thus replaces all of its rows, also on
    dates and in the quarantine where it has none any more, and no rows of other files. A load that stops early
    changes nothing. Folders of replaced loads stay until the table's owner removes them.
    """
    known, number = _current_loads(spark, table_path)
    loads = {p.rstrip("/"): uuid.uuid4().hex for p in paths}
    logs = reduce(
        DataFrame.unionByName,
        [
            bind_by_name(read_csv_text(spark, p), ACTIONS_SCHEMA).withColumns({"source": F.lit(p), "load": F.lit(load)})
            for p, load in loads.items()
        ],
    )
    keyed = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("time").isNotNull()
    good = logs.where(keyed).withColumn("dt", F.to_date("time"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("sku_id").isNull(), F.lit("null_sku"))
        .otherwise(F.lit("null_time"))
    )
    bad = logs.where(~keyed).withColumn("reason", reason)
    good.write.mode("append").partitionBy("dt", "load").parquet(table_path)
    bad.write.mode("append").partitionBy("load").parquet(quarantine_path)
    entries = spark.createDataFrame([(p, load, number + 1) for p, load in loads.items()], LOADS)
    entries.coalesce(1).write.mode("append").parquet(os.path.join(table_path, "_loads"))

    current = F.col("load").isin([*(known | loads).values()])
    # Declared schemas: a clean log writes no quarantine file that could tell its columns.
    return Ingested(read_ingested(spark, table_path), spark.read.schema(bad.schema).parquet(quarantine_path).where(current).drop("load"))


def ingest_users(spark: SparkSession, path: str, table_path: str, encoding: str = "GB18030") -> Ingested:
    """Loads the user file into a typed table; the side output counts rows whose age
    is not one of the valid labels as written."""
    users = read_users(spark, path, encoding)
    users.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    labels = [label for label, _ in AGE_CODES]
    report = table.agg(
        F.count_if(F.col("age").isNull() | ~F.col("age").isin(labels)).alias("invalid_age_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    return Ingested(table, report)


def ingest_products(spark: SparkSession, path: str, table_path: str) -> Ingested:
    products = read_products(spark, path)
    products.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    return Ingested(table.select("sku_id", "brand"), table.agg(F.count(F.lit(1)).alias("rows")))


def ingest_comments(spark: SparkSession, path: str, table_path: str) -> Ingested:
    comments = read_comments(spark, path)
    comments.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    return Ingested(table, table.agg(F.count(F.lit(1)).alias("rows")))
