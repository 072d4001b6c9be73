"""Unseen items with split users and items, lookback counts, and feature screening against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartsignal.config import FeatureConfig
from cartsignal.operators import recommend
from cartsignal.plans import screening


def _touched():
    draw = random.Random(4)
    pairs = {(u, draw.choice((1, 1, 2, 3, *range(4, 40)))) for u in range(60) for _ in range(draw.randrange(1, 8))}
    return sorted(pairs | {(99, s) for s in range(40)})  # one user touched every item


def _check_unseen(spark, touched, listed, broadcast_max_rows):
    users, items = defaultdict(set), defaultdict(set)
    for u, s in touched:
        users[s].add(u)
        items[u].add(s)
    expected = []
    for u, seen in items.items():
        scores = {b: round(sum(len(users[a] & users[b]) / len(users[a]) for a in seen), 6) for b in listed if b in users and b not in seen}
        best = sorted((-x, b) for b, x in scores.items() if x > 0)[:10]
        expected += [(u, b, pytest.approx(-x, abs=2e-6), k + 1) for k, (x, b) in enumerate(best)]
    table = spark.createDataFrame(touched, "user_id long, sku_id long")
    products = spark.createDataFrame([(s,) for s in listed], "sku_id long")
    cfg = FeatureConfig(broadcast_max_rows=broadcast_max_rows)
    found = recommend.unseen_item_candidates(table, products, cfg=cfg).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[:2])
    return table, products, cfg


@pytest.mark.parametrize("broadcast_max_rows", [0, 2_000_000])
def test_unseen_items_match_brute_force(spark, monkeypatch, broadcast_max_rows):
    monkeypatch.setattr(recommend, "SPLIT", 3)
    table, products, cfg = _check_unseen(spark, _touched(), [s for s in range(45) if s % 5], broadcast_max_rows)
    assert recommend.unseen_item_candidates(table.limit(0), products, cfg=cfg).count() == 0


def test_unseen_items_with_busy_users_and_cut_lists(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BUSY", 12)
    monkeypatch.setattr(recommend, "BUSIEST", 2)
    monkeypatch.setattr(recommend, "DEPTHS", (4, 15))
    busy = {(u, s) for u, step in ((97, 2), (98, 3), (96, 4)) for s in range(0, 60, step)}
    _check_unseen(spark, sorted({*_touched(), *busy}), [s for s in range(65) if s % 5], 2_000_000)


def test_busiest_user_pairs_no_items(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BUSY", 50)
    paired = []
    count = recommend.follow_counts
    monkeypatch.setattr(recommend, "follow_counts", lambda *a: paired.append(count(*a)) or paired[-1])
    touched = spark.createDataFrame([*[(1, s) for s in range(300)], (2, 5), (2, 6), (3, 6)], "user_id long, sku_id long")
    found = recommend.unseen_item_candidates(touched, touched.select("sku_id").distinct())
    assert found.where("user_id = 3").count() == 10 and paired[0].count() == 2


def test_recall_of_an_empty_log(spark):
    events = spark.createDataFrame([], "user_id long, sku_id long, time timestamp_ntz, type int, cate int")
    products = spark.createDataFrame([(1,)], "sku_id long")
    rows = recommend.candidate_recall(events, products, dt.date(2016, 4, 11), (2, 1)).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0, None, 0, 0), (2, 0, 0, 0, None, 0, 0)]


def test_screening_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(screening, "RANGE_VALUES", 25)  # features spread over several ranges
    draw = random.Random(9)
    columns = ["many", "few", "one", "empty", "gone"]

    def rows(n, shift):
        return [
            (k, k, draw.gauss(shift, 1), draw.choice((1.0, 2.0, None, 9999.0)), 3.0, None, None if shift else 1.0, int(draw.random() < 0.2))
            for k in range(n)
        ]

    schema = "user_id long, sku_id long, " + ", ".join(f"{c} double" for c in columns) + ", label int"
    train, scored = rows(150, 0), rows(90, 0.7)
    found = screening.feature_screening(spark.createDataFrame(train, schema), spark.createDataFrame(scored, schema).drop("label"))
    found = {r.feature: tuple(r)[1:] for r in found.collect()}
    for k, name in enumerate(columns):
        old, new = ([(round(r[k + 2], 6), r[-1]) for r in part if r[k + 2] is not None] for part in (train, scored))
        buyers, others = ([v for v, label in old if label == x] for x in (1, 0))
        won = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
        auc = won / len(buyers) / len(others) if old else None
        x, y = Counter(v for v, _ in old), Counter(v for v, _ in new)
        steps = [abs(sum(x[w] for w in x if w <= v) / len(old) - sum(y[w] for w in y if w <= v) / len(new)) for v in {*x, *y}] if old and new else []
        assert found[name] == (len(old), len(new), pytest.approx(auc), pytest.approx(max(steps)) if steps else None), name
    assert found["one"][2] == 0.5


def test_screened_values_are_counted_by_batch(spark):
    values = [0.5, 0.5000001, 0.5, -0.0000001, 0.0, 0.0000005, 1e12, None] * 100
    rows = spark.createDataFrame([(v,) for v in values], "x double").coalesce(1)
    counts = screening._value_counts(rows, ["x"], {"scored": F.lit(True)})
    assert counts.count() <= 8
    found = {r.value: r.n for r in counts.groupBy("value").agg(F.sum("scored").alias("n")).collect()}
    assert found == {0.5: 300, 0.0: 200, 0.000001: 100, 1e12: 100}
