"""Column helpers used by the operators: literals, time arithmetic, guarded division."""

from cartsignal.functions.columns import (
    conversion_ratio,
    date_lit,
    days_before,
    fractional_days,
    in_window,
    round_doubles,
    safe_ratio,
    ts_lit,
)

__all__ = [
    "conversion_ratio",
    "date_lit",
    "days_before",
    "fractional_days",
    "in_window",
    "round_doubles",
    "safe_ratio",
    "ts_lit",
]
