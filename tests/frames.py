"""Order-insensitive comparison of result tables."""

import datetime as dt

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or (not isinstance(v, (list, dict)) and pd.isna(v)):
        return "<null>"
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(5)
        elif df[c].dtype.kind in "MOb" or df[c].dtype.kind in "iu":
            df[c] = [_cell(v) for v in df[c]] if df[c].dtype.kind in "MO" else df[c]
    return df.sort_values(
        list(df.columns), na_position="first", key=lambda s: s.astype(str) if s.dtype == object else s
    ).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, atol: float = 2e-6) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _sorted(actual), _sorted(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            assert np.isclose(xv, yv, atol=atol, equal_nan=True).all(), c
        else:
            assert [_cell(v) for v in x] == [_cell(v) for v in y], c
