"""Null-safe arithmetic shared by the analyses.

Divisions never raise and never give infinity or NaN: a zero or missing
denominator yields NULL. Rounding is half away from zero at output only.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` with the same NULL rules as :func:`safe_div`."""
    return safe_div(num * F.lit(100.0), den)


def growth_pct(cur: Column, base: Column) -> Column:
    """``100 * (cur / base - 1)``; NULL when either side is missing or base is 0."""
    return (safe_div(cur, base) - F.lit(1.0)) * F.lit(100.0)


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero, the way SQL engines round decimals.

    Scaling by a power of ten first keeps ties such as 1.005 stable across
    engines, so results compare equal to a reference computed elsewhere.
    """
    scale = float(10 ** places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def dsum(x: Column | str, over: WindowSpec | None = None) -> Column:
    """Exact sum, of a group or ``over`` a window: skips NULLs, is NULL when
    nothing is summed, and adds as a decimal so the result does not depend on
    the order rows arrive in (a floating-point sum can land on either side of a
    rounding tie). Values or totals too large for a decimal are added as
    floating-point numbers."""
    value = F.col(x) if isinstance(x, str) else x
    parts = [F.count(value), F.count(exact(value)), F.try_sum(exact(value)), F.sum(value.cast("double"))]
    every, fitting, total, rough = (part if over is None else part.over(over) for part in parts)
    return F.coalesce(F.when(every == fitting, total.cast("double")), rough)


def exact(x: Column | str) -> Column:
    """A measure as a decimal for exact addition; NULL where it is too large for one."""
    return (F.col(x) if isinstance(x, str) else x).try_cast("decimal(38,9)")
