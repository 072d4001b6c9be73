"""Cleaning follows the log as it grows within one session."""

import datetime as dt
import os
import tempfile

from cartsignal.config import FeatureConfig
from cartsignal.operators import clean_actions
from cartsignal.sources.tables import ACTIONS_SCHEMA


def test_crawler_in_a_new_file_is_removed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="log-", dir="/tmp"), "actions")
    cfg = FeatureConfig(user_threshold=4, sku_threshold=50)

    def add(user, events, type_):
        row = (user, 1, dt.datetime(2016, 3, 1), None, type_, 8, 5)
        spark.createDataFrame([row] * events, ACTIONS_SCHEMA).write.mode("append").parquet(path)

    def users():
        return {r.user_id for r in clean_actions(spark.read.parquet(path), cfg).collect()}

    add(1, 3, 1)
    add(2, 5, 4)
    assert users() == {1, 2}
    add(3, 4, 1)
    assert users() == {1, 2}
