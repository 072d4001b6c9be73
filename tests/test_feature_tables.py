"""The feature tables compute their columns in one pass over shared aggregates; each
column must equal what the standalone operator returns for the same window."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartsignal import jobs, operators as ops
from cartsignal.config import FEATURE_WINDOW, SUB_WINDOW, DateWindow
from cartsignal.plans.feature_tables import _pair_base, pair_feature_table, prepare_window, sku_feature_table, user_feature_table
from golden import golden_tables

PAIR = ["user_id", "sku_id"]


@pytest.fixture(scope="module")
def window(spark, sf_dir):
    t = jobs.tables(spark, sf_dir)
    return t, prepare_window(t, FEATURE_WINDOW, sub_window=SUB_WINDOW)


def _same(table, part, keys):
    """Every row of ``part`` is in ``table`` with equal values (floats within 1e-9)."""
    cols = [c for c in part.columns if c not in keys]
    found = table.select(*keys, *cols, F.lit(1).alias("present"))
    joined = part.alias("r").join(found.alias("l"), keys, "left")
    differs = [
        F.count_if(
            ~(
                F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}"))
                | F.coalesce(F.abs(F.col(f"r.{c}") - F.col(f"l.{c}")) < 1e-9, F.lit(False))
            )
        ).alias(c)
        for c in cols
    ]
    row = joined.agg(F.count("l.present").alias("_rows"), *differs).first().asDict()
    assert row.pop("_rows") == part.count()
    assert {c: n for c, n in row.items() if n} == {}


def test_pair_table_columns(window):
    _, w = window
    table = pair_feature_table(w)
    end = FEATURE_WINDOW.end
    assert table.count() == w.base.count()
    _same(table, ops.pair_share_rank(w.pair_counts), PAIR)
    _same(table, ops.recency(w.base, end), PAIR)
    _same(table, ops.order_gaps(w.base), PAIR)
    _same(table, ops.cart_gaps(w.base), PAIR)
    _same(table, ops.click_module_shares(w.base), PAIR)
    _same(table, ops.pair_vs_user_mean(w.base), PAIR)
    _same(table, ops.pair_vs_sku_mean(w.base, ops.sku_audience_stats(w.base)), PAIR)
    _same(table, ops.active_days(w.days), PAIR)
    _same(table, ops.newcomer_flags(w.base, end).fillna(0), PAIR)
    _same(table, ops.repeat_orders(w.events), PAIR)


def test_user_table_columns(window):
    t, w = window
    table = user_feature_table(w, t.users)
    end = FEATURE_WINDOW.end
    profile = ops.user_time_profile(w.events, end)
    _same(table, ops.user_action_mix(w.pair_counts), ["user_id"])
    _same(table, ops.user_category_mix(w.base), ["user_id"])
    _same(table, ops.user_hour_shares(profile), ["user_id"])
    _same(table, ops.user_weekday_shares(profile), ["user_id"])
    _same(table, ops.user_order_timing(profile), ["user_id"])
    _same(table, ops.user_peak_days(w.days, end), ["user_id"])
    _same(table, ops.user_breadth_stats(w.pair_counts, w.events), ["user_id"])


def test_sku_table_columns(window):
    t, w = window
    table = sku_feature_table(w, t.products, t.comments)
    _same(table, ops.sku_action_mix(w.pair_counts), ["sku_id"])
    _same(table, ops.sku_conversion(w.base), ["sku_id"])
    _same(table, ops.sku_audience_stats(w.pair_counts), ["sku_id"])
    _same(table, ops.sku_peak_day(w.days, FEATURE_WINDOW.end), ["sku_id"])
    decayed = ops.sku_decayed_counts(w.events.transform(lambda e: ops.decayed_events(e, FEATURE_WINDOW.end)), SUB_WINDOW.start, SUB_WINDOW.end)
    renamed = decayed.select("sku_id", *[F.col(c).alias(f"product_decayed_{c}") for c in decayed.columns if c != "sku_id"])
    _same(table, renamed, ["sku_id"])


def test_pair_base_of_a_long_window_is_one_aggregate(spark):
    """All rows are made up for the test."""
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=k) for k in range(0, 100, 3)]
    log = [(900, 10, f"{day} {hour}:00:00", None, 1, 8, 100) for day in days for hour in ("09", "21")]
    log += [(900, 10, f"2016-04-0{k} 12:00:00", None, 4, 8, 100) for k in (1, 2, 2, 3)]  # one order row comes twice
    w = prepare_window(golden_tables(spark, log), DateWindow(dt.date(2016, 1, 1), dt.date(2016, 4, 11)))
    pair = w.base.where("user_id = 900 AND sku_id = 10").first()
    assert pair.ui_active_days == len({*days, *(dt.date(2016, 4, k) for k in (1, 2, 3))})
    assert (pair.repeat_buynum, pair.action_1, pair.action_4) == (2, 2 * len(days), 4)
    plan = _pair_base(w.events, w.window, w.sub_window, w.cfg)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
