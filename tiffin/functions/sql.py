"""Helpers for writing the independent DuckDB SQL that tests compare each
query with.  They produce SQL text only; the queries run on Spark."""

from __future__ import annotations


def ratio_sql(num: str, den: str, scale: int, precision: int = 20) -> str:
    """``num / den`` rounded half away from zero, by whole-number arithmetic."""
    a = f"CAST(({num}) AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = f"sign({a}) * sign({b}) * ((2 * abs({a}) * {10**scale} + abs({b})) // (2 * abs({b})))"
    return (
        f"CAST(CAST(CASE WHEN {b} = 0 THEN NULL ELSE {q} END AS DECIMAL(38,0)) "
        f"* CAST('{step}' AS DECIMAL({scale + 1},{scale})) AS DECIMAL({precision},{scale}))"
    )


def mean_sql(total: str, count: str, scale: int, value_scale: int = 0, precision: int = 20) -> str:
    m = 10**value_scale
    return ratio_sql(f"({total}) * {m}", f"({count}) * {m}", scale, precision)


def pct_sql(part: str, whole: str, scale: int = 2, value_scale: int = 0, precision: int = 20) -> str:
    m = 10**value_scale
    return ratio_sql(f"({part}) * {100 * m}", f"({whole}) * {m}", scale, precision)


def minutes_sql(start: str = "order_time", end: str = "delivered_time") -> str:
    """Whole minutes between two timestamps, truncated."""
    return f"date_sub('minute', {start}, {end})"
