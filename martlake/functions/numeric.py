"""Exact money arithmetic.

Money is stored as decimal and every sum stays decimal. A ratio (a mean, a
share, a growth rate) is rounded exactly once, from the exact quotient, by
integer arithmetic: both operands are scaled to whole numbers ``n`` and
``d`` and the quotient is rounded with the remainder of ``n / d``. Spark's own
decimal division rounds to six places first, so ``round(a / b, 2)`` would
round twice and can land one cent off on ties such as 0.004999.

The ``*_sql`` helpers write the same arithmetic as SQL text for the
reference queries that check the Spark plans in the tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF_UP = "half_up"  # ties away from zero
HALF_EVEN = "half_even"  # ties to the even neighbour

_WHOLE = T.DecimalType(38, 0)


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def unscaled(c, scale: int) -> Column:
    """The whole number ``c * 10**scale``; ``c`` must have at most ``scale`` decimals."""
    c = _col(c)
    if scale == 0:
        return c.cast(_WHOLE)
    return (c.cast(T.DecimalType(38, scale)) * F.lit(10**scale)).cast(_WHOLE)


def round_quotient(n, d, scale: int = 0, mode: str = HALF_UP) -> Column:
    """Round the exact quotient of whole-number Columns ``n / d`` to an integer,
    then shift it ``scale`` places: returns decimal(38, scale), NULL when d is 0 or NULL."""
    n = _col(n).cast(_WHOLE)
    d = _col(d).cast(_WHOLE)
    an, ad = F.abs(n), F.abs(d)
    r = an % ad
    q = ((an - r) / ad).cast(_WHOLE)
    if mode == HALF_UP:
        bump = (r * 2) >= ad
    elif mode == HALF_EVEN:
        bump = ((r * 2) > ad) | (((r * 2) == ad) & ((q % 2) == 1))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    mag = (q + F.when(bump, F.lit(1)).otherwise(F.lit(0))).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    shifted = signed if scale == 0 else signed / F.lit(10**scale)
    return F.when(d != 0, shifted.cast(T.DecimalType(38, scale)))


def rounded_ratio(
    num,
    den,
    scale: int = 2,
    mode: str = HALF_UP,
    num_scale: int = 2,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded once to ``scale`` places (``factor`` is a
    whole number, such as 100 for a percentage).

    ``num`` may carry at most ``num_scale`` decimals and ``den`` at most
    ``den_scale`` (money has 2, counts 0). NULL when ``den`` is 0 or NULL.
    """
    n = unscaled(num, num_scale) * F.lit(int(factor) * 10 ** (den_scale + scale)).cast(_WHOLE)
    d = unscaled(den, den_scale) * F.lit(10**num_scale).cast(_WHOLE)
    return round_quotient(n, d, scale, mode)


def money(c) -> Column:
    """A money measure as decimal(38, 2)."""
    return _col(c).cast(T.DecimalType(38, 2))


def money_sum(c) -> Column:
    """Exact sum as decimal(38, 2)."""
    return F.sum(_col(c)).cast(T.DecimalType(38, 2))


# --- the same arithmetic as SQL text (DuckDB dialect, HUGEINT operands) ---


def _sql_whole(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)" if scale else f"CAST(({expr}) AS HUGEINT)"


def round_quotient_sql(n: str, d: str, scale: int = 0, mode: str = HALF_UP) -> str:
    an, ad = f"abs({n})", f"abs({d})"
    q, r = f"({an} // {ad})", f"({an} % {ad})"
    if mode == HALF_UP:
        bump = f"(2 * {r} >= {ad})"
    else:
        bump = f"(2 * {r} > {ad} OR (2 * {r} = {ad} AND {q} % 2 = 1))"
    mag = f"({q} + CASE WHEN {bump} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{mag} ELSE {mag} END)"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL(38,{scale})) END)"
    )


def rounded_ratio_sql(
    num: str,
    den: str,
    scale: int = 2,
    mode: str = HALF_UP,
    num_scale: int = 2,
    den_scale: int = 0,
) -> str:
    n = f"({_sql_whole(num, num_scale)} * CAST({10 ** (den_scale + scale)} AS HUGEINT))"
    d = f"({_sql_whole(den, den_scale)} * CAST({10**num_scale} AS HUGEINT))"
    return round_quotient_sql(n, d, scale, mode)
