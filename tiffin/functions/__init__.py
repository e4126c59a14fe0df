"""Column expressions shared by the operators."""

from tiffin.functions.exprs import (
    CANCELLED,
    DATA_ERROR,
    DELIVERED,
    delivery_minutes,
    hour_of,
    is_cancelled,
    is_delivered,
    mean_half_up,
    month_of,
    pct_half_up,
    ratio_half_up,
    unscaled,
    weekday_of,
)

__all__ = [
    "CANCELLED",
    "DATA_ERROR",
    "DELIVERED",
    "delivery_minutes",
    "hour_of",
    "is_cancelled",
    "is_delivered",
    "mean_half_up",
    "month_of",
    "pct_half_up",
    "ratio_half_up",
    "unscaled",
    "weekday_of",
]
