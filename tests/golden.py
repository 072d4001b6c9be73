"""A hand-made 11-event log whose expected features are worked out by hand: the
window bounds, a duplicated order, tied busiest days, gaps that go negative and a
SKU missing from the catalogue."""

import datetime as dt

from cartsignal.config import DateWindow
from cartsignal.sources import Tables
from cartsignal.sources.tables import ACTIONS_SCHEMA, COMMENTS_SCHEMA, PRODUCTS_SCHEMA, USERS_SCHEMA

WINDOW = DateWindow(dt.date(2016, 4, 1), dt.date(2016, 4, 11))
LABELS = DateWindow(dt.date(2016, 4, 11), dt.date(2016, 4, 16))


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


EVENTS = [
    (1, 10, "2016-04-01 00:00:00", None, 1, 8, 100),
    (1, 10, "2016-04-02 12:00:00", None, 2, 8, 100),
    (1, 10, "2016-04-03 00:00:00", None, 4, 8, 100),
    (1, 10, "2016-04-03 00:00:00", None, 4, 8, 100),
    (1, 10, "2016-04-05 06:00:00", None, 4, 8, 100),
    (1, 10, "2016-04-05 18:00:00", 216, 6, 8, 100),
    (1, 20, "2016-04-09 12:00:00", None, 6, 4, 200),
    (1, 30, "2016-04-10 00:00:00", None, 1, 8, 100),
    (2, 20, "2016-04-10 12:00:00", None, 1, 4, 200),
    (2, 10, "2016-04-11 00:00:00", None, 4, 8, 100),
    (2, 20, "2016-04-12 09:00:00", None, 4, 4, 200),
]


def golden_tables(spark, extra_events=()):
    rows = [(u, s, ts(t), m, ty, c, b) for (u, s, t, m, ty, c, b) in list(EVENTS) + list(extra_events)]
    actions = spark.createDataFrame(rows, ACTIONS_SCHEMA)
    users = spark.createDataFrame(
        [(1, "26-35岁", 1, 3, dt.date(2015, 4, 11)), (2, "26-35岁 ", None, 0, None), (3, "", 2, 5, dt.date(2016, 6, 1))],
        USERS_SCHEMA,
    )
    products = spark.createDataFrame([(10, 1, 1, 1, 8, 100), (30, 2, 2, 2, 8, 100), (40, -1, 3, 1, 8, 300)], PRODUCTS_SCHEMA)
    comments = spark.createDataFrame(
        [(dt.date(2016, 4, 4), 10, 2, 1, 0.1), (dt.date(2016, 3, 28), 30, 1, 0, 0.0), (dt.date(2016, 4, 11), 30, 3, 1, 0.2)],
        COMMENTS_SCHEMA,
    )
    return Tables(actions, users, products, comments)
