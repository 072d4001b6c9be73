"""Join helpers that decide broadcast from a counted size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Count ``df`` and mark it for broadcast only if it holds at most ``max_rows`` values:
    that many rows of a key list, and fewer of a table with more columns. A larger side
    is left to a shuffle join (with adaptive skew splitting), so a broadcast never grows
    with unbounded data. Callers pass stored tables, whose count is cheap (Parquet
    footers)."""
    return F.broadcast(df) if df.count() * len(df.columns) <= max_rows else df


def keep_keys(df: DataFrame, keys: DataFrame, on: str | list[str], max_rows: int) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi join)."""
    return df.join(sized_side(keys, max_rows), on=on, how="left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, on: str | list[str], max_rows: int) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys`` (an anti join)."""
    return df.join(sized_side(keys, max_rows), on=on, how="left_anti")
