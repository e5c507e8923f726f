"""Banding expressions used by several analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount bands, first match wins; upper edges are inclusive.
DISCOUNT_BANDS = ("No Discount", "1-10%", "11-20%", "20%+")

# Order-line revenue bands: label and inclusive lower edge, ascending.
REVENUE_BANDS = (("0-50", 0), ("50-200", 50), ("200-1000", 200), ("1000-5000", 1000), ("5000+", 5000))


def discount_band(discount="discount") -> Column:
    d = discount if isinstance(discount, Column) else F.col(discount)
    return (
        F.when(d == 0, F.lit("No Discount"))
        .when(d <= F.lit(0.10).cast("decimal(5,4)"), F.lit("1-10%"))
        .when(d <= F.lit(0.20).cast("decimal(5,4)"), F.lit("11-20%"))
        .otherwise(F.lit("20%+"))
    )


DISCOUNT_BAND_SQL = (
    "CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN '1-10%' "
    "WHEN discount <= 0.20 THEN '11-20%' ELSE '20%+' END"
)


def revenue_band(revenue="revenue") -> Column:
    r = revenue if isinstance(revenue, Column) else F.col(revenue)
    expr = None
    for label, lower in reversed(REVENUE_BANDS):
        cond = r >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # Negative revenue is not expected in the fact; it falls in the lowest band.
    return expr.otherwise(F.lit(REVENUE_BANDS[0][0]))


REVENUE_BAND_SQL = (
    "CASE WHEN revenue >= 5000 THEN '5000+' WHEN revenue >= 1000 THEN '1000-5000' "
    "WHEN revenue >= 200 THEN '200-1000' WHEN revenue >= 50 THEN '50-200' ELSE '0-50' END"
)
