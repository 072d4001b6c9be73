"""Runnable jobs: each takes a session and the folder holding the input tables
(``actions``, ``users``, ``products``, ``comments`` as Parquet) and returns the
result as a lazy DataFrame, over the whole tables, with the default parameters.

Single features are reported with doubles rounded to 6 decimals, so that reports are
stable across engines and summation orders. Feature tables, training sets and models
keep full precision.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import operators as ops
from cartsignal.config import DEFAULT, FEATURE_WINDOW, LABEL_WINDOW, SUB_WINDOW, DateWindow, FeatureConfig
from cartsignal.functions import round_doubles, ts_lit
from cartsignal.session import apply_job_conf
from cartsignal.sources import Tables, load_tables, valid_actions


def tables(spark: SparkSession, folder: str) -> Tables:
    apply_job_conf(spark)
    return load_tables(spark, folder)


def cleaned(t: Tables, cfg: FeatureConfig = DEFAULT, as_of=None) -> DataFrame:
    return ops.clean_actions(valid_actions(t.actions), cfg, as_of)


def window_events(spark: SparkSession, folder: str, window: DateWindow = FEATURE_WINDOW, cfg: FeatureConfig = DEFAULT, as_of=None) -> DataFrame:
    """Cleaned events of one window (cleaning lists from rows before ``as_of``)."""
    return ops.action_window(cleaned(tables(spark, folder), cfg, as_of), window.start, window.end)


def _out(df: DataFrame) -> DataFrame:
    return round_doubles(df)


# Log preparation -------------------------------------------------------------

def clean_actions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(tables(spark, folder))


def cleaning_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cleaning_exclusions(valid_actions(tables(spark, folder).actions))


def action_window(spark: SparkSession, folder: str) -> DataFrame:
    return window_events(spark, folder)


def action_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ops.action_log_quality(t.actions, t.users)


def sku_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sku_category_conflicts(tables(spark, folder).actions)


# Counts, decay, recency ------------------------------------------------------

def pair_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pair_action_counts(window_events(spark, folder))


def pair_counts_trailing_windows(spark: SparkSession, folder: str) -> DataFrame:
    end = FEATURE_WINDOW.end
    events = window_events(spark, folder, DateWindow(end - dt.timedelta(days=30), end))
    return ops.pair_counts_trailing_windows(events, end)


def decayed_events(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.decayed_events(window_events(spark, folder), FEATURE_WINDOW.end))


def _decayed(spark, folder):
    return ops.decayed_events(window_events(spark, folder), FEATURE_WINDOW.end)


def pair_decayed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.pair_decayed_counts(_decayed(spark, folder), SUB_WINDOW.start, SUB_WINDOW.end))


def user_decayed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_decayed_counts(_decayed(spark, folder), SUB_WINDOW.start, SUB_WINDOW.end))


def sku_decayed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.sku_decayed_counts(_decayed(spark, folder), SUB_WINDOW.start, SUB_WINDOW.end))


def recency(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.recency(ops.pair_summary(window_events(spark, folder)), FEATURE_WINDOW.end))


# Per user --------------------------------------------------------------------

def age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return ops.age_bucket(tables(spark, folder).users)


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_profile(tables(spark, folder).users, FEATURE_WINDOW.end))


def user_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_action_mix(ops.pair_action_counts(window_events(spark, folder))))


def user_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_category_mix(ops.pair_summary(window_events(spark, folder))))


def user_hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_hour_shares(ops.user_time_profile(window_events(spark, folder))))


def user_weekday_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_weekday_shares(ops.user_time_profile(window_events(spark, folder))))


def user_peak_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_peak_days(ops.pair_days(window_events(spark, folder)), FEATURE_WINDOW.end)


def user_order_timing(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.user_order_timing(ops.user_time_profile(window_events(spark, folder), FEATURE_WINDOW.end)))


def user_breadth_stats(spark: SparkSession, folder: str) -> DataFrame:
    events = window_events(spark, folder)
    return _out(ops.user_breadth_stats(ops.pair_action_counts(events), events))


# Per SKU ---------------------------------------------------------------------

def sku_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ops.sku_brand_sales(cleaned(t), t.products)


def sku_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.sku_action_mix(ops.pair_action_counts(window_events(spark, folder))))


def sku_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.sku_conversion(ops.pair_summary(window_events(spark, folder))))


def sku_audience_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.sku_audience_stats(ops.pair_action_counts(window_events(spark, folder))))


def sku_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sku_peak_day(ops.pair_days(window_events(spark, folder)), FEATURE_WINDOW.end)


def sku_review_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.sku_review_snapshot(tables(spark, folder).comments, FEATURE_WINDOW.end))


# Per pair --------------------------------------------------------------------

def active_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.active_days(ops.pair_days(window_events(spark, folder)))


def pair_vs_sku_mean(spark: SparkSession, folder: str) -> DataFrame:
    events = window_events(spark, folder)
    base = ops.pair_summary(events)
    return _out(ops.pair_vs_sku_mean(base, ops.sku_audience_stats(base)))


def pair_vs_user_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.pair_vs_user_mean(ops.pair_summary(window_events(spark, folder))))


def pair_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.pair_share_rank(ops.pair_action_counts(window_events(spark, folder))))


def repeat_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repeat_orders(window_events(spark, folder))


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.order_gaps(ops.pair_summary(window_events(spark, folder))))


def cart_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.cart_gaps(ops.pair_summary(window_events(spark, folder))))


def click_module_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _out(ops.click_module_shares(ops.pair_summary(window_events(spark, folder))))


def frequent_click_modules(spark: SparkSession, folder: str) -> DataFrame:
    return ops.frequent_click_modules(window_events(spark, folder)).drop("users_approx")


def newcomer_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.newcomer_flags(ops.pair_summary(window_events(spark, folder)), FEATURE_WINDOW.end)


# Labels and candidates -------------------------------------------------------

def purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    events = ops.action_window(cleaned(t), LABEL_WINDOW.start, LABEL_WINDOW.end)
    return ops.purchase_labels(events, t.products)


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.candidate_pairs(window_events(spark, folder, as_of=FEATURE_WINDOW.end))


def unseen_item_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten catalogue items per user that the user hasn't touched, from users of the same items."""
    return ops.unseen_item_candidates(candidate_pairs(spark, folder), tables(spark, folder).products)


def candidate_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the next five days' purchases that candidate pairs hold, per length of lookback."""
    t, end = tables(spark, folder), FEATURE_WINDOW.end
    return ops.candidate_recall(cleaned(t, as_of=end), t.products, end)


# Journeys -----------------------------------------------------------------------

# The whole days that the log covers.
LOG_WINDOW = DateWindow(dt.date(2016, 2, 1), dt.date(2016, 4, 16))


def shopping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's shopping visits, parted by more than 30 quiet minutes."""
    return ops.shopping_sessions(clean_actions(spark, folder))


def funnel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Where shoppers of each item drop out between browsing, cart and order."""
    return _out(ops.funnel_paths(clean_actions(spark, folder)))


def module_order_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Which page modules lead to orders, by the buyer's last click on the item."""
    return _out(ops.module_order_credit(clean_actions(spark, folder)))


def time_to_order_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How soon first interest turns into an order, per brand."""
    return _out(ops.time_to_order_curve(clean_actions(spark, folder), LOG_WINDOW.start, LOG_WINDOW.end))


def event_review_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Order rates of each item while its latest known review was bad, good or missing."""
    return _out(ops.event_review_asof(clean_actions(spark, folder), tables(spark, folder).comments))


def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders of each catalogue item in five days from 1, 6, 11 and 16 April 2016."""
    from cartsignal.plans.demand import item_demand_forecast as forecast

    t = tables(spark, folder)
    return _out(forecast(t.actions, t.products, [dt.date(2016, 4, day) for day in (1, 6, 11, 16)]))


# Approximate sizes -----------------------------------------------------------

def sku_audience_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sku_audience_size_approx(window_events(spark, folder))


def brand_audience_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.brand_audience_size_approx(window_events(spark, folder))


def user_breadth_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_breadth_approx(window_events(spark, folder))


def audience_any_window(spark: SparkSession, folder: str) -> DataFrame:
    """Users that each item reached in a week, in the feature window and in all days, from daily summaries."""
    from cartsignal.plans.audiences import audiences, store_daily_audiences
    from cartsignal.session import scratch_path

    path = scratch_path(spark, "daily-audiences")
    store_daily_audiences(clean_actions(spark, folder), path)
    return audiences(spark, path, [SUB_WINDOW, FEATURE_WINDOW, LOG_WINDOW])


def heavy_items_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_items_approx(window_events(spark, folder))


# Feature tables and training sets --------------------------------------------

def _prepared(spark: SparkSession, folder: str):
    from cartsignal.plans.feature_tables import prepare_window

    t = tables(spark, folder)
    return t, prepare_window(t, FEATURE_WINDOW, DEFAULT, SUB_WINDOW)


def user_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.feature_tables import user_feature_table as build

    t, w = _prepared(spark, folder)
    return build(w, t.users)


def sku_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.feature_tables import sku_feature_table as build

    t, w = _prepared(spark, folder)
    return build(w, t.products, t.comments)


def pair_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.feature_tables import pair_feature_table as build

    _, w = _prepared(spark, folder)
    return build(w)


def pair_training_set(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.training import pair_training_set as build

    return build(tables(spark, folder), FEATURE_WINDOW, LABEL_WINDOW)


def user_training_set(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.training import user_training_set as build

    return build(tables(spark, folder), FEATURE_WINDOW, LABEL_WINDOW)


# Models ----------------------------------------------------------------------

# The scoring job trains on the window that ends where the default feature window's
# labels would start being unknown: features [2016-03-05, 2016-04-06), labels
# [2016-04-06, 2016-04-11); it then scores the candidates of [2016-03-10, 2016-04-11).
TRAIN_FEATURE_WINDOW = DateWindow(dt.date(2016, 3, 5), dt.date(2016, 4, 6))
TRAIN_LABEL_WINDOW = DateWindow(dt.date(2016, 4, 6), dt.date(2016, 4, 11))


def pair_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.model import train_purchase_model
    from cartsignal.plans.training import pair_training_set as build

    model = train_purchase_model(build(tables(spark, folder), FEATURE_WINDOW, LABEL_WINDOW))
    return model.coefficients(spark)


def user_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.model import train_purchase_model
    from cartsignal.plans.training import user_training_set as build

    model = train_purchase_model(build(tables(spark, folder), FEATURE_WINDOW, LABEL_WINDOW))
    return model.coefficients(spark)


def purchase_prediction_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted buyer pairs of the default feature window, with their probability
    and the user model's probability for the same user."""
    from cartsignal.plans.feature_tables import prepare_window
    from cartsignal.plans.model import train_purchase_model
    from cartsignal.plans.training import candidate_features, pair_training_set, user_training_set
    from cartsignal.plans.feature_tables import user_feature_table as user_table

    t = tables(spark, folder)
    train = prepare_window(t, TRAIN_FEATURE_WINDOW)
    pair_model = train_purchase_model(pair_training_set(t, TRAIN_FEATURE_WINDOW, TRAIN_LABEL_WINDOW, prepared=train))
    user_model = train_purchase_model(user_training_set(t, TRAIN_FEATURE_WINDOW, TRAIN_LABEL_WINDOW, prepared=train))
    w = prepare_window(t, FEATURE_WINDOW)
    pairs = pair_model.score(candidate_features(w, t)).where(F.col("predicted") == 1)
    users = user_model.score(user_table(w, t.users)).select(
        "user_id", F.col("probability").alias("user_probability")
    )
    return pairs.join(users, "user_id", "left").select("user_id", "sku_id", "probability", "user_probability")


def model_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal.plans.model import cross_validate
    from cartsignal.plans.training import pair_training_set as build

    return cross_validate(spark, build(tables(spark, folder), FEATURE_WINDOW, LABEL_WINDOW))


def forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts made on 1, 6 and 11 April 2016 beside the orders of the five days after."""
    from cartsignal.plans.backtest import forward_backtest as test
    from cartsignal.session import lasting_path

    t, cuts = tables(spark, folder), [dt.date(2016, 4, day) for day in (1, 6, 11)]
    return test(spark, t, lasting_path(spark, "features", folder), cuts)


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """How well each training feature alone finds buyers, and its shift until the candidates of 15 April 2016."""
    from cartsignal.plans.feature_tables import prepare_window
    from cartsignal.plans.screening import feature_screening as screen
    from cartsignal.plans.training import candidate_features

    t = tables(spark, folder)
    latest = prepare_window(t, DateWindow(dt.date(2016, 3, 15), dt.date(2016, 4, 16)))
    return screen(pair_training_set(spark, folder), candidate_features(latest, t))


def prediction_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Scores a simple rule against the labels: a pair is predicted to buy when it
    added a target-category SKU to the cart in the last three days of the feature
    window and did not order it in the window."""
    from cartsignal.plans.model import evaluate_predictions

    t = tables(spark, folder)
    events = window_events(spark, folder, as_of=FEATURE_WINDOW.end)
    recent = F.col("time") >= ts_lit(FEATURE_WINDOW.end - dt.timedelta(days=3))
    target = F.col("cate") == DEFAULT.target_cate
    pairs = events.where(target).groupBy("user_id", "sku_id").agg(
        F.count_if(recent & (F.col("type") == 2)).alias("recent_carts"), F.count_if(F.col("type") == 4).alias("orders")
    )
    predicted = pairs.where((F.col("recent_carts") > 0) & (F.col("orders") == 0))
    label_events = ops.action_window(cleaned(t, as_of=FEATURE_WINDOW.end), LABEL_WINDOW.start, LABEL_WINDOW.end)
    return _out(evaluate_predictions(predicted, ops.purchase_labels(label_events, t.products)))


# Streams ---------------------------------------------------------------------
# Each job streams every actions file of the folder (available-now trigger) into a
# new folder under the shared checkpoint folder, then returns the resulting table.

def _log_source(folder: str) -> str:
    return os.path.join(folder, "actions*.parquet")


def _stream_root(spark: SparkSession, name: str) -> str:
    from cartsignal.session import scratch_path

    return scratch_path(spark, name)


def stream_ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st

    apply_job_conf(spark)
    root = _stream_root(spark, "stream-ingest")
    table, quarantine = st.StreamPaths.under(root, "actions"), st.StreamPaths.under(root, "quarantine")
    st.run_until_caught_up(st.stream_ingest_actions(spark, _log_source(folder), table, quarantine))
    return spark.read.parquet(table.output).select(
        "user_id", "sku_id", "time", "model_id", "type", "cate", "brand", F.col("dt").cast("date").alias("dt")
    )


def _running(spark, folder, name, start, keys, view=None):
    from cartsignal import streaming as st

    apply_job_conf(spark)
    paths = st.StreamPaths.under(_stream_root(spark, name), name)
    st.run_until_caught_up([start(paths)])
    latest = st.read_latest(spark, paths.output, keys)
    return view(latest) if view else latest


def stream_pair_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st

    return _running(spark, folder, "stream-pair-counts", lambda p: st.stream_pair_action_counts(spark, _log_source(folder), p), ["user_id", "sku_id"])


def stream_user_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st
    from cartsignal.streaming.log_stream import user_mix_view

    return _out(_running(spark, folder, "stream-user-mix", lambda p: st.stream_user_action_mix(spark, _log_source(folder), p), ["user_id"], user_mix_view))


def stream_sku_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st
    from cartsignal.streaming.log_stream import sku_mix_view

    return _running(spark, folder, "stream-sku-mix", lambda p: st.stream_sku_action_mix(spark, _log_source(folder), p), ["sku_id"], sku_mix_view)


def stream_purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st

    products = tables(spark, folder).products
    return _running(spark, folder, "stream-labels", lambda p: st.stream_purchase_labels(spark, _log_source(folder), products, p), ["user_id", "sku_id"]).drop("correction")


def stream_user_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st

    return _running(spark, folder, "stream-first-last", lambda p: st.stream_user_first_last_seen(spark, _log_source(folder), p), ["user_id"])


def stream_user_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st

    return _running(spark, folder, "stream-daily", lambda p: st.stream_user_daily_counts(spark, _log_source(folder), p), ["user_id", "dt"])


def stream_open_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items still in users' carts. A later run on the same tables goes on where an earlier one stopped."""
    from cartsignal import streaming as st
    from cartsignal.session import lasting_path

    apply_job_conf(spark)
    paths = st.StreamPaths.under(lasting_path(spark, "stream", st.log_identity(spark, _log_source(folder))), "open-carts")
    st.run_until_caught_up([st.stream_open_carts(spark, _log_source(folder), paths)])
    return st.open_carts_view(st.read_latest(spark, paths.output, ["user_id", "sku_id"]))


def stream_heavy_nonbuyers(spark: SparkSession, folder: str) -> DataFrame:
    from cartsignal import streaming as st
    from cartsignal.streaming.log_stream import heavy_nonbuyers_view

    return _running(spark, folder, "stream-heavy", lambda p: st.stream_heavy_nonbuyers(spark, _log_source(folder), p), ["kind", "id"], heavy_nonbuyers_view)


# Feature store -----------------------------------------------------------------

def store_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the default window's three feature tables in a new store under the
    shared folder and reports the stored row counts."""
    from cartsignal.plans.store import store_window_features as store
    from cartsignal.session import scratch_path

    t = tables(spark, folder)
    return store(spark, t, os.path.join(scratch_path(spark, "feature-store"), "store"), FEATURE_WINDOW)
