"""Expected values on the hand-made log (see golden.py), one operator at a time."""

import datetime as dt

import pytest

from cartsignal import operators as ops
from cartsignal.sources import valid_actions
from golden import WINDOW, golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def events(t):
    return ops.action_window(ops.clean_actions(valid_actions(t.actions)), WINDOW.start, WINDOW.end)


def by_pair(df):
    return {(r["user_id"], r["sku_id"]): r.asDict() for r in df.collect()}


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_window_bounds(events):
    assert events.count() == 9


def test_pair_counts(events):
    row = by_pair(ops.pair_action_counts(events))[(1, 10)]
    assert [row[f"action_{i}"] for i in range(1, 7)] == [1, 1, 0, 3, 0, 1]


def test_decayed_counts_and_recency(events):
    decayed = ops.decayed_events(events, WINDOW.end)
    pair = by_pair(ops.pair_decayed_counts(decayed, WINDOW.start, WINDOW.end))[(1, 10)]
    assert pair["action_1"] == pytest.approx(0.95**10, abs=1e-9)
    rec = by_pair(ops.recency(ops.pair_summary(events), WINDOW.end))[(1, 20)]
    assert (rec["days_togo"], rec["days_togo_user"], rec["days_togo_product"]) == pytest.approx((1.5, 1.0, 0.5))


def test_user_conversions(events):
    mix = by_key(ops.user_action_mix(ops.pair_action_counts(events)), "user_id")
    u1, u2 = mix[1], mix[2]
    assert (u1["user_o2browsing"], u1["user_o2addcart"], u1["user_o2favor"], u1["user_o2click"]) == (1.5, 3.0, -1.0, 1.5)
    assert u2["user_o2browsing"] == 0.0
    assert u2["user_o2addcart"] is None and u2["user_o2favor"] is None and u2["user_o2click"] is None


def test_peak_days_tie_goes_to_earliest(events):
    peaks = by_key(ops.user_peak_days(ops.pair_days(events), WINDOW.end), "user_id")
    u1 = peaks[1]
    assert (u1["user_first_peak_time"], u1["user_first_peak_action"]) == (8, 2)
    assert (u1["user_second_peak_time"], u1["user_second_peak_action"]) == (6, 2)
    u2 = peaks[2]
    assert (u2["user_first_peak_time"], u2["user_first_peak_action"], u2["user_second_peak_time"], u2["user_second_peak_action"]) == (1, 1, 9999, 9999)


def test_order_timing(events):
    timing = by_key(ops.user_order_timing(ops.user_time_profile(events, WINDOW.end)), "user_id")
    assert set(timing) == {1}
    u1 = timing[1]
    assert u1["aver_time"] == pytest.approx(-22 / 3)
    assert u1["var_time"] == pytest.approx(1.154701, abs=1e-6)
    assert (u1["min_time"], u1["max_time"]) == (-8, -6)


def test_brand_sales(t):
    clean = ops.clean_actions(valid_actions(t.actions))
    whole = by_key(ops.sku_brand_sales(clean, t.products), "sku_id")
    assert {k: v["brand_sales"] for k, v in whole.items()} == {10: 4, 30: 4, 40: 0}
    before = by_key(ops.sku_brand_sales(clean, t.products, as_of=dt.date(2016, 4, 11)), "sku_id")
    assert {k: v["brand_sales"] for k, v in before.items()} == {10: 3, 30: 3, 40: 0}


def test_active_days(events):
    days = by_pair(ops.active_days(ops.pair_days(events)))
    assert (days[(1, 10)]["ui_active_days"], days[(1, 10)]["user_active_days"], days[(1, 10)]["user_cate_active_days"]) == (4, 6, 5)
    assert all(u != 2 for u, _ in days)


def test_rank_ties_take_highest(events):
    ranks = {k: v["ui_rank"] for k, v in by_pair(ops.pair_share_rank(ops.pair_action_counts(events))).items()}
    assert ranks == {(1, 10): 3, (1, 20): 2, (1, 30): 2, (2, 20): 1}


def test_repeat_orders_ignore_identical_rows(events):
    assert {k: v["repeat_buynum"] for k, v in by_pair(ops.repeat_orders(events)).items()} == {(1, 10): 1}


def test_order_gaps(events):
    g = by_pair(ops.order_gaps(ops.pair_summary(events)))[(1, 10)]
    assert (g["browsing_to_buy"], g["addcart_to_buy"], g["buy_to_click"]) == pytest.approx((2.0, 0.5, 0.5))
    for c in ("buy_to_browsing", "buy_to_addcart", "favor_to_buy", "buy_to_favor", "click_to_buy"):
        assert g[c] == 9999.0


def test_click_modules(events):
    shares = by_pair(ops.click_module_shares(ops.pair_summary(events)))
    assert shares[(1, 10)]["modelid_216"] == 1.0 and shares[(1, 10)]["modelid_other"] == 0.0
    assert shares[(1, 20)]["modelid_other"] == 1.0


def test_newcomer_flags(events):
    flags = by_pair(ops.newcomer_flags(ops.pair_summary(events), WINDOW.end))
    assert (1, 10) not in flags
    assert flags[(1, 20)]["new_ui"] is None and flags[(1, 20)]["new_ui_2_days_before"] == 1
    for pair in ((1, 30), (2, 20)):
        assert flags[pair]["new_ui"] == 1 and flags[pair]["new_ui_9_days_before"] == 1
    assert all(flags[p]["new_user_9_days_before"] is None for p in ((1, 20), (1, 30)))
    assert flags[(2, 20)]["new_user"] == 1


def test_age_codes_are_exact(t):
    codes = by_key(ops.age_bucket(t.users), "user_id")
    assert {k: v["age"] for k, v in codes.items()} == {1: 3, 2: -1, 3: -1}


def test_profile(t):
    prof = by_key(ops.user_profile(t.users, WINDOW.end), "user_id")
    assert prof[1]["account_age"] == pytest.approx(366 / 30) and prof[1]["sex_1"] == 1
    assert prof[1]["user_activity"] == pytest.approx(366 / 90)
    assert prof[2]["account_age"] is None and prof[2]["user_activity"] is None
    assert (prof[2]["sex_0"], prof[2]["sex_1"], prof[2]["sex_2"]) == (0, 0, 0)
    assert prof[3]["account_age"] < 0


def test_review_snapshot_uses_latest_date_before_end(t):
    snap = by_key(ops.sku_review_snapshot(t.comments, WINDOW.end), "sku_id")
    assert set(snap) == {10}
