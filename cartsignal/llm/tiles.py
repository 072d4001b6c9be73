"""Comparing a set of query vectors with all vectors, block by block, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of candidates that a task meets with one block of queries.
GROUP_BLOCKS = 8


def in_blocks(vectors: DataFrame, size: int, *columns: str) -> DataFrame:
    """Rows (dimension, block, values, columns...) that gather about ``size`` rows of ``vectors`` each.

    values holds the vectors of a block one after the other, every other column an array.
    """
    counted = vectors.groupBy("dimension").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    block = F.pmod(F.monotonically_increasing_id(), F.col("blocks"))
    placed = vectors.join(counted, "dimension").withColumn("block", block)
    rows = placed.groupBy("dimension", "block").agg(F.collect_list(F.struct("vector", *columns)).alias("rows"))
    return rows.select("dimension", "block", F.flatten("rows.vector").alias("values"), *[F.col(f"rows.{c}").alias(c) for c in columns])


def tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of ``queries`` beside every block of ``candidates`` of the same dimension, once.

    Query columns are prefixed ``query_``. Blocks of candidates form groups, and a pair of query
    block and group is one key of the join, so neither side ever meets the other in a single task.
    """
    of_queries = queries.groupBy("dimension").agg((F.max("block") + 1).alias("query_blocks"))
    of_candidates = candidates.groupBy("dimension").agg(F.ceil((F.max("block") + 1) / GROUP_BLOCKS).alias("groups"))
    sides = of_queries.join(of_candidates, "dimension")
    zero, one = F.lit(0).cast("long"), F.lit(1)
    left = queries.select("dimension", *[F.col(c).alias(f"query_{c}") for c in queries.columns if c != "dimension"]).join(sides, "dimension")
    left = left.withColumn("group", F.explode(F.sequence(zero, F.col("groups") - one))).drop("groups", "query_blocks")
    right = candidates.join(sides, "dimension").withColumn("group", F.pmod("block", "groups"))
    right = right.withColumn("query_block", F.explode(F.sequence(zero, F.col("query_blocks") - one))).drop("groups", "query_blocks", "block")
    return left.join(right, ["dimension", "query_block", "group"]).drop("dimension", "query_block", "group")
