"""Shared column expressions.

Reports round means and percentages half-up (half away from zero) to a fixed
number of decimals.  Spark's decimal division keeps only a bounded number of
digits before ``round`` sees the value, which can round twice when the count
is large.  ``ratio_half_up`` instead works on whole numbers:
``(2*|a|*10^s + b) div (2*b)`` is the half-up quotient of ``a/b`` scaled by
``10^s``, computed exactly with ``div`` (integral division).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Order statuses the reports recognise; comparisons are exact (case-sensitive).
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
DATA_ERROR = "Data_Error"

_WHOLE = DecimalType(38, 0)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: Column | str = "status") -> Column:
    return _c(status) == F.lit(DELIVERED)


def is_cancelled(status: Column | str = "status") -> Column:
    return _c(status) == F.lit(CANCELLED)


def delivery_minutes(start: Column | str = "order_time", end: Column | str = "delivered_time") -> Column:
    """Whole minutes from placement to hand-over, truncated; null if either time is null."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def month_of(ts: Column | str = "order_time") -> Column:
    """Calendar month as 'YYYY-MM'."""
    return F.date_format(_c(ts), "yyyy-MM")


def hour_of(ts: Column | str = "order_time") -> Column:
    return F.hour(_c(ts))


def weekday_of(ts: Column | str = "order_time") -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def unscaled(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` digits as the whole number of its smallest unit (e.g. cents)."""
    return (_c(c) * F.lit(10**scale)).cast(_WHOLE)


def _ratio_sql(a: str, b: str, scale: int, precision: int) -> str:
    """Spark SQL text of ``ratio_half_up`` for operands given as SQL text."""
    a = f"CAST(({a}) AS DECIMAL(38,0))"
    b = f"CAST(({b}) AS DECIMAL(38,0))"
    q = f"((abs({a}) * {2 * 10**scale} + abs({b})) div (abs({b}) * 2))"
    sign = f"CAST(signum({a}) * signum({b}) AS DECIMAL(1,0))"
    step = f"CAST({Decimal(1).scaleb(-scale)} AS DECIMAL({scale + 1},{scale}))"
    return f"CASE WHEN {b} != 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {sign} * {step} AS DECIMAL({precision},{scale})) END"


def ratio_half_up(num: Column | str, den: Column | str, scale: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` must hold whole numbers; each is a Column or the name
    of a column.  The result is a ``decimal(precision, scale)``; it is null
    when ``den`` is null or 0.  With two column names the expression is built
    from SQL text in one call, which keeps plan building cheap.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_ratio_sql(f"`{num}`", f"`{den}`", scale, precision))
    a = _c(num).cast(_WHOLE)
    b = _c(den).cast(_WHOLE)
    q = F.call_function("div", F.abs(a) * F.lit(2 * 10**scale) + F.abs(b), F.abs(b) * F.lit(2))
    sign = F.signum(a) * F.signum(b)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    value = (q.cast(_WHOLE) * sign.cast(DecimalType(1, 0)) * step).cast(DecimalType(precision, scale))
    return F.when(b != 0, value)


def mean_half_up(total: Column | str, count: Column | str, scale: int, value_scale: int = 0, precision: int = 20) -> Column:
    """Exact mean ``total / count`` rounded half-up, where ``total`` has ``value_scale`` decimals."""
    m = 10**value_scale
    if isinstance(total, str) and isinstance(count, str):
        return F.expr(_ratio_sql(f"`{total}` * {m}", f"`{count}` * {m}", scale, precision))
    return ratio_half_up(unscaled(total, value_scale), _c(count).cast(_WHOLE) * F.lit(m), scale, precision)


def pct_half_up(part: Column | str, whole: Column | str, scale: int = 2, value_scale: int = 0, precision: int = 20) -> Column:
    """``100 * part / whole`` rounded half-up; ``part`` and ``whole`` share ``value_scale`` decimals."""
    m = 10**value_scale
    if isinstance(part, str) and isinstance(whole, str):
        return F.expr(_ratio_sql(f"`{part}` * {100 * m}", f"`{whole}` * {m}", scale, precision))
    return ratio_half_up(unscaled(part, value_scale) * F.lit(100), unscaled(whole, value_scale), scale, precision)
