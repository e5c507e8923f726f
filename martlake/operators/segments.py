"""Behavioural customer groups by k-means on recency, frequency and spend.

Measures are logarithms held as whole numbers, so sums over a group are exact and the
result doesn't depend on how the rows are spread. The first centres come from a bounded
sample chosen by hashed ids; every round then assigns and sums all customers on the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import money_sum
from martlake.operators.forecast import PLACEHOLDER_DATE
from martlake.session import checkpointed

MEASURES = ["recency", "frequency", "spend"]
UNIT = 1_000_000
SAMPLE = 5000
STARTS = 10


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the squared distance to it."""
    distances = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def first_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several k-means runs over a sample, each from points chosen far apart."""
    best, least = points[:k], np.inf
    for start in range(STARTS):
        rng = np.random.default_rng([seed, start])
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            far = nearest(points, centres)[1]
            if not far.sum():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(20):
            group, distance = nearest(points, centres)
            centres = np.array([points[group == g].mean(0) if (group == g).any() else centres[g] for g in range(len(centres))])
        if (total := nearest(points, centres)[1].sum()) < least:
            best, least = centres, total
    return best


def customer_segments(fact: DataFrame, k: int = 5, rounds: int = 30, seed: int = 1) -> DataFrame:
    """One row per customer: recency in days, orders, revenue and ``cluster``, from 1 (highest spend) to ``k``.

    Customers whose orders all carry the placeholder date have no recency and are left out.
    There are fewer clusters if fewer customers differ.
    """
    dated = fact.where(F.col("order_date") != F.lit(PLACEHOLDER_DATE).cast("date"))
    last = F.lit(dated.agg(F.max("order_date")).first()[0]).cast("date")
    whole = {
        name: F.round(F.log1p(value.cast("double")) * UNIT).cast("long")
        for name, value in zip(MEASURES, (F.col("recency_days"), F.col("orders"), F.greatest("revenue", F.lit(0))))
    }
    customers = checkpointed(
        dated.groupBy("customer_id")
        .agg(F.datediff(last, F.max("order_date")).alias("recency_days"), F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"))
        .withColumns(whole)
    )
    exact = [F.col(m).cast("decimal(38,0)") for m in MEASURES]
    stats = customers.agg(F.count(F.lit(1)), *(F.sum(m) for m in exact), *(F.sum(m * m) for m in exact)).first()
    if not stats[0]:
        return customers.select("customer_id", "recency_days", "orders", "revenue", F.lit(1).alias("cluster"))
    count, sums, squares = stats[0], stats[1:4], stats[4:7]
    # Exact sums, so the same scale on any cluster; a measure in which all agree keeps its unit.
    scale = [float((count * q - s * s) / (count * count)) ** 0.5 or 1.0 for s, q in zip(sums, squares)]
    sample = customers.orderBy(F.xxhash64("customer_id"), "customer_id").limit(SAMPLE).select(MEASURES).collect()
    centres = first_centres(np.array(sample, float) / scale, k, seed)

    def distance(centre: np.ndarray):
        parts = [(F.col(m) / s - F.lit(float(c))) ** 2 for m, s, c in zip(MEASURES, scale, centre)]
        return parts[0] + parts[1] + parts[2]

    def cluster(centres: np.ndarray):
        return F.array_min(F.array(*(F.struct(distance(c).alias("far"), F.lit(i).alias("i")) for i, c in enumerate(centres))))["i"]

    for _ in range(rounds):
        found = customers.groupBy(cluster(centres).alias("i")).agg(F.count(F.lit(1)).alias("n"), *(F.sum(e).alias(m) for e, m in zip(exact, MEASURES)))
        moved = centres.copy()
        for row in found.collect():  # one row per cluster
            moved[row.i] = [float(row[m] / row.n) / s for m, s in zip(MEASURES, scale)]
        if np.array_equal(moved, centres):
            break
        centres = moved
    centres = centres[np.lexsort(centres.T)[::-1]]
    return customers.select("customer_id", "recency_days", "orders", "revenue", (cluster(centres) + 1).alias("cluster"))
