"""Exact order statistics of columns of any size, without sorting them.

The value at a rank is enclosed between two bounds. Each round counts the rows in equal
shares of every enclosure, all in one job, and goes on with the share that holds the rank.
Only the counts reach the driver, so its work does not depend on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def values_at_ranks(rows: DataFrame, ranks: dict[str, list[int]]) -> dict[str, list[int]]:
    """For each column of whole numbers without nulls, the values at these ranks, smallest first, counted from 1."""
    bounds = rows.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ranks for f in (F.min, F.max))).first()
    # Column, rank among the values from the lower bound on, and both bounds, upper excluded.
    open_searches = {
        (c, r): (r, int(bounds[f"min_{c}"]), int(bounds[f"max_{c}"]) + 1) for c in ranks for r in ranks[c]
    }
    while any(high - low > 1 for _, low, high in open_searches.values()):
        enclosures = sorted({(c, low, high) for (c, _), (_, low, high) in open_searches.items() if high - low > 1})
        hits = []
        for number, (c, low, high) in enumerate(enclosures):
            width = -(-(high - low) // SHARES)
            value = F.col(c).cast("decimal(38,0)")
            share = F.call_function("div", value - F.lit(low), F.lit(width).cast("decimal(38,0)"))
            inside = (value >= F.lit(low)) & (value < F.lit(high))
            hits.append(F.when(inside, F.struct(F.lit(number).alias("number"), share.alias("share"))))
        counted = rows.select(F.explode(F.array_compact(F.array(*hits))).alias("hit")).groupBy("hit").count().collect()
        counts = {(row.hit.number, row.hit.share): row["count"] for row in counted}
        for key, (rank, low, high) in open_searches.items():
            if high - low > 1:
                number, width, share = enclosures.index((key[0], low, high)), -(-(high - low) // SHARES), 0
                while rank > counts.get((number, share), 0):
                    rank -= counts.get((number, share), 0)
                    share += 1
                low += share * width
                open_searches[key] = (rank, low, min(high, low + width))
    return {c: [open_searches[c, r][1] for r in ranks[c]] for c in ranks}
