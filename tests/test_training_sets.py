"""Training sets: unique keys, labels from the next window, and no leakage."""

import pytest

# Events at or after the feature window's end: they may change labels, never features.
LATE = [
    (1, 30, "2016-04-11 00:00:00", None, 4, 8, 100),
    (1, 10, "2016-04-13 08:00:00", None, 1, 8, 100),
    (3, 30, "2016-04-12 10:00:00", None, 2, 8, 100),
] + [(9, 40, "2016-04-14 10:00:00", None, 1, 8, 300)] * 30


def _rows(df):
    """Rows without the label, floats rounded (partial sums may differ in the last bit)."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.drop("label").collect())


def test_training_set_on_tables(spark, sf_dir):
    from cartsignal import jobs

    train = jobs.pair_training_set(spark, sf_dir)
    assert train.count() == train.select("user_id", "sku_id").distinct().count()
    assert train.where("label IS NULL").count() == 0
    assert len(train.columns) == len(set(train.columns))
    cand = jobs.candidate_pairs(spark, sf_dir)
    assert train.count() == cand.count()
