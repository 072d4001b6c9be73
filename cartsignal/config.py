"""Parameters shared by all operators, and the default windows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True, order=True)
class DateWindow:
    """A half-open date window ``[start, end)``; both bounds are midnights."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"empty window [{self.start}, {self.end})")

    @property
    def days(self) -> int:
        return (self.end - self.start).days


def _default_review_calendar() -> tuple[dt.date, ...]:
    # Weekly review snapshots from 2016-02-01 up to 2016-04-11, then a final one on 2016-04-15.
    first, last_weekly = dt.date(2016, 2, 1), dt.date(2016, 4, 11)
    weekly = tuple(first + dt.timedelta(days=7 * k) for k in range((last_weekly - first).days // 7 + 1))
    return weekly + (dt.date(2016, 4, 15),)


@dataclass(frozen=True)
class FeatureConfig:
    """Thresholds and constants of the feature job.

    target_cate: the category whose purchases are predicted.
    user_threshold / sku_threshold / new_user_date: the cleaning rule; users with at
        least ``user_threshold`` events, no order and a first event before
        ``new_user_date`` are treated as crawlers, and SKUs with at least
        ``sku_threshold`` events and no order are dropped.
    decay_base: weight of an event one day before the window end.
    click_modules: page modules whose click shares are reported, in order.
    newcomer_days: horizon of the newcomer flags.
    sentinel: value written for a gap that does not exist.
    broadcast_max_rows: largest key list that is broadcast after counting it; a table with
        more columns may have fewer rows, in proportion.
    review_calendar: dates on which review snapshots are published.
    """

    target_cate: int = 8
    user_threshold: int = 2500
    sku_threshold: int = 5000
    new_user_date: dt.date = dt.date(2016, 4, 7)
    decay_base: float = 0.95
    # Listed page-module ids for click shares, in report order.
    click_modules: tuple[int, ...] = (
        0, 216, 217, 27, 26, 218, 211, 24, 29, 21, 111, 17, 210, 219, 222, 23, 19, 31, 220, 13,
    )
    newcomer_days: int = 10
    sentinel: float = 9999.0
    broadcast_max_rows: int = 2_000_000
    review_calendar: tuple[dt.date, ...] | None = field(default_factory=_default_review_calendar)


DEFAULT = FeatureConfig()

FEATURE_WINDOW = DateWindow(dt.date(2016, 3, 10), dt.date(2016, 4, 11))
SUB_WINDOW = DateWindow(dt.date(2016, 4, 4), dt.date(2016, 4, 11))
LABEL_WINDOW = DateWindow(dt.date(2016, 4, 11), dt.date(2016, 4, 16))

ACTION_TYPES = (1, 2, 3, 4, 5, 6)
BROWSE, ADD_CART, CART_UNDO, ORDER, FAVOURITE, CLICK = ACTION_TYPES
