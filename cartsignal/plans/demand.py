"""Forecast of how often each catalogue item will be ordered in the next days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ORDER
from cartsignal.functions import date_lit, days_before, ts_lit

#: Days of orders that a forecast looks at, and after how many days an order counts half.
LOOKBACK, HALF_LIFE = 35, 14


def item_demand_forecast(actions: DataFrame, products: DataFrame, cuts: list[dt.date], horizon: int = 5) -> DataFrame:
    """Per cut date and catalogue item: expected, previous and actual orders in ``horizon`` days.

    The forecast is the item's mean rate of orders over the last weeks, newer days weighing more, which
    evens out the chance of a single period. previous are the orders of the ``horizon`` days before the cut;
    actual is NULL while the log doesn't reach the last day of the forecast. Rows repeated in full count once.
    """
    orders = actions.where((F.col("type") == ORDER) & F.col("sku_id").isNotNull()).distinct()
    daily = orders.groupBy("sku_id", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    weight = sum(0.5 ** (d / HALF_LIFE) for d in range(1, LOOKBACK + 1))
    per_cut = []
    for k, cut in enumerate(cuts):
        ago = days_before("day", cut)
        recent = F.when(ago.between(1, LOOKBACK), F.col("n") * F.pow(F.lit(0.5), ago / HALF_LIFE))
        per_cut += [
            (F.sum(recent) * (horizon / weight)).alias(f"expected_{k}"),
            F.sum(F.when(ago.between(1, horizon), F.col("n"))).alias(f"previous_{k}"),
            F.sum(F.when(ago.between(1 - horizon, 0), F.col("n"))).alias(f"actual_{k}"),
        ]
    reached = [F.max(F.col("time") >= ts_lit(cut + dt.timedelta(days=horizon - 1))).alias(f"reached_{k}") for k, cut in enumerate(cuts)]
    rows = products.select("sku_id").join(daily.groupBy("sku_id").agg(*per_cut), "sku_id", "left").crossJoin(actions.agg(*reached))  # one row
    zero = F.lit(0).cast("long")
    cells = [
        F.struct(
            date_lit(cut).alias("cut"), F.coalesce(f"expected_{k}", F.lit(0.0)).alias("expected"), F.coalesce(f"previous_{k}", zero).alias("previous"),
            F.when(F.col(f"reached_{k}"), F.coalesce(f"actual_{k}", zero)).alias("actual"),
        )
        for k, cut in enumerate(cuts)
    ]
    return rows.select("sku_id", F.explode(F.array(*cells)).alias("c")).select("c.cut", "sku_id", "c.expected", "c.previous", "c.actual")
