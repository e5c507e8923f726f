"""Approximate analyses: cheaper than exact answers at scale, with bounded error.

* distinct customers per month use HyperLogLog++ sketches (relative error ``rsd``);
* line-revenue quantiles use Spark's percentile sketch (rank error 1/``accuracy``);
* heavy-hitter products come from per-product line counts, which partial
  aggregation reduces to one row per product per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_unique_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    g = fact.groupBy("year_month").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    return g.select("year_month", F.col("approx_customers").cast("double")).orderBy("year_month")


def approx_order_value_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of line revenue per catalog category."""
    j = fact.select("product_id", "revenue").join(products.select("product_id", "category"), "product_id")
    q = F.percentile_approx(F.col("revenue").cast("double"), list(QUANTILES), accuracy)
    g = j.groupBy("category").agg(q.alias("_q"))
    return g.select(
        "category", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    ).orderBy("category")


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all fact lines, with their line counts."""
    total = fact.select(F.count(F.lit(1))).scalar()
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        per_product.where(F.col("lines") >= total * F.lit(min_share))
        .select("product_id", F.col("lines").cast("double").alias("approx_lines"))
        .orderBy(F.desc("approx_lines"), "product_id")
    )
