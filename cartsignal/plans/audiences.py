"""How many users an item reached in any range of days, from stored daily summaries.

Each item and day has one theta sketch of its users. Sketches of several days merge into one in which a user
counts once, so any window is answered without the log. A sketch is exact up to 2 ** LOG_ENTRIES
users and takes at most 8 bytes for each of them; beyond that, its standard error is 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.config import DateWindow
from cartsignal.functions import date_lit

LOG_ENTRIES = 12


def store_daily_audiences(events: DataFrame, path: str) -> None:
    """Writes one summary per item and calendar day to a new folder, partitioned by day."""
    daily = events.groupBy("sku_id", F.to_date("time").alias("dt")).agg(F.theta_sketch_agg("user_id", LOG_ENTRIES).alias("users"))
    daily.repartition("dt").write.partitionBy("dt").parquet(path)


def audiences(spark: SparkSession, path: str, windows: list[DateWindow]) -> DataFrame:
    """window_start, window_end, sku_id and users_approx for every item with an event in a window."""
    daily = spark.read.schema("sku_id long, users binary, dt date").parquet(path)
    daily = daily.where((F.col("dt") >= date_lit(min(w.start for w in windows))) & (F.col("dt") < date_lit(max(w.end for w in windows))))
    asked = F.array(*[F.struct(date_lit(w.start).alias("window_start"), date_lit(w.end).alias("window_end")) for w in windows])
    inside = F.filter(asked, lambda w: (w["window_start"] <= F.col("dt")) & (F.col("dt") < w["window_end"]))
    rows = daily.select("sku_id", "users", F.explode(inside).alias("w")).groupBy("w.window_start", "w.window_end", "sku_id")
    merged = rows.agg(F.theta_sketch_estimate(F.theta_union_agg("users", LOG_ENTRIES)).alias("users_approx"))
    return merged.select("window_start", "window_end", "sku_id", F.col("users_approx").cast("long").alias("users_approx"))
