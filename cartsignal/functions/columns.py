"""Expression builders. All of them stay inside whole-stage codegen (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SECONDS_PER_DAY = 86400.0


def ts_lit(day: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; constant-folded, so filters on it reach the Parquet scan."""
    if not isinstance(day, dt.datetime):
        day = dt.datetime.combine(day, dt.time())
    return F.lit(day.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def in_window(col: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start 00:00:00 <= col < end 00:00:00``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days, with fractions (whole seconds / 86400)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e) / F.lit(SECONDS_PER_DAY)


def days_before(day: str | Column, end: dt.date) -> Column:
    """Whole calendar days from ``day`` to ``end``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(date_lit(end), d)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n / d).cast(DoubleType())


def conversion_ratio(orders: str | Column, actions: str | Column) -> Column:
    """Orders per action: ``orders / actions``; -1 when there are orders but no actions,
    NULL when both are 0. Never NaN or infinity."""
    o = F.col(orders) if isinstance(orders, str) else orders
    a = F.col(actions) if isinstance(actions, str) else actions
    return F.when(a != 0, o / a).when(o > 0, F.lit(-1.0)).cast(DoubleType())


def round_doubles(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column, so that results compare equal across engines."""
    return df.select(
        *[
            F.round(F.col(f.name), digits).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
