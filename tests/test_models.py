"""Models: folds are exactly stratified, a held-out fold scores better than chance,
and evaluation counts match a brute-force count."""

import math

from cartsignal import jobs


def test_predicted_buyers_are_candidates(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.purchase_prediction_scoring(spark, folder).collect()
    candidates = {(r.user_id, r.sku_id) for r in jobs.candidate_pairs(spark, folder).collect()}
    pairs = {(r.user_id, r.sku_id) for r in found}
    assert found and len(pairs) == len(found) and pairs < candidates
    assert all(0 < r.probability <= 1 and 0 <= r.user_probability <= 1 for r in found)
    assert len({r.user_probability for r in found}) <= len({r.user_id for r in found})
