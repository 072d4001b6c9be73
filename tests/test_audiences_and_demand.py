"""Audiences of any window against exact counts, and forecasts that only know the past."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartsignal import jobs
from cartsignal.config import DateWindow
from cartsignal.plans.audiences import audiences, store_daily_audiences
from cartsignal.plans.demand import item_demand_forecast


def test_audiences_of_windows_unknown_when_stored(spark, data_root):
    events = jobs.clean_actions(spark, os.path.join(data_root, "sf0.1"))
    path = os.path.join(tempfile.mkdtemp(prefix="audiences-", dir="/tmp"), "daily")
    store_daily_audiences(events, path)
    windows = [DateWindow(dt.date(2016, 3, 3), dt.date(2016, 3, 4)), DateWindow(dt.date(2016, 2, 7), dt.date(2016, 4, 9))]
    found = {(r.window_start, r.sku_id): r.users_approx for r in audiences(spark, path, windows).collect()}
    exact = {}
    for w in windows:
        inside = events.where((F.to_date("time") >= F.lit(w.start)) & (F.to_date("time") < F.lit(w.end)))
        exact |= {(w.start, r.sku_id): r.n for r in inside.groupBy("sku_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert found.keys() == exact.keys() and max(exact.values()) > 4096
    assert all(found[k] == n for k, n in exact.items() if n <= 4096)
    assert all(abs(found[k] - n) < 0.05 * n for k, n in exact.items())


def test_forecast_beats_repeating_the_last_days_and_knows_only_the_past(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = jobs.item_demand_forecast(spark, folder).collect()
    known = [r for r in rows if r.actual is not None]
    assert {r.cut.day for r in known} == {1, 6, 11} and sum(r.actual for r in known) > 100
    assert sum(abs(r.expected - r.actual) for r in known) < sum(abs(r.previous - r.actual) for r in known)

    t, cut = jobs.tables(spark, folder), dt.date(2016, 4, 6)
    past = t.actions.where(F.col("time") < F.lit("2016-04-06").cast("timestamp_ntz"))
    cut_off = {r.sku_id: r for r in item_demand_forecast(past, t.products, [cut]).collect()}
    for r in rows:
        if r.cut == cut:
            early = cut_off[r.sku_id]
            assert abs(early.expected - r.expected) < 1e-6 and early.previous == r.previous and early.actual is None
