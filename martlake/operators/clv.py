"""Customer lifetime value: historical revenue per customer.

Each analysis first aggregates the fact to one row per customer (partial
aggregation collapses a heavy buyer's lines map-side), and only then joins the
customer dimension, which grows with the data and is therefore joined with a
shuffle on one row per customer, never row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import HALF_UP, money_sum, rounded_ratio
from martlake.functions.numeric import rounded_ratio_sql as R
from martlake.operators.etl import DIM_CUSTOMERS_SQL, FACT_TRANSACTIONS_SQL

TIERS = ("High Value", "Medium Value", "Low Value")


def customer_totals(fact: DataFrame) -> DataFrame:
    """One row per fact customer: first/last order date, lines, revenue, profit.

    Analyses that start from these rows take them as ``totals``, so that a job
    running several of them can store the rows once.
    """
    return fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("lines"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )


def value_tier(total_revenue, high=5000, medium=1000):
    t = F.col(total_revenue) if isinstance(total_revenue, str) else total_revenue
    return (
        F.when(t > F.lit(high), F.lit(TIERS[0])).when(t > F.lit(medium), F.lit(TIERS[1])).otherwise(F.lit(TIERS[2]))
    )


def customer_lifetime_value(
    fact: DataFrame, customers: DataFrame, high=5000, medium=1000, totals: DataFrame | None = None
) -> DataFrame:
    """Per customer with fact rows and a dimension row: span, orders, revenue, profit,
    annualised revenue and value tier (strictly above ``high`` / ``medium``)."""
    t = customer_totals(fact) if totals is None else totals
    t = t.join(customers.select("customer_id", "region", "segment"), "customer_id")
    lifetime = F.datediff("last_order", "first_order")
    annualised = F.when(lifetime == 0, F.col("total_revenue")).otherwise(
        rounded_ratio(F.col("total_revenue") * 365, lifetime, 2, HALF_UP)
    )
    # Sorted first: a sort reads its input twice, and the ratios are the costly part.
    return t.orderBy(F.desc("total_revenue"), "customer_id").select(
        "customer_id",
        "first_order",
        "last_order",
        F.col("lines").alias("total_orders"),
        "total_revenue",
        rounded_ratio("total_revenue", "lines").alias("avg_order_value"),
        "total_profit",
        lifetime.alias("lifetime_days"),
        "region",
        "segment",
        annualised.cast("decimal(38,2)").alias("annualised_revenue"),
        value_tier("total_revenue", high, medium).alias("value_tier"),
    )


def clv_by_segment(fact: DataFrame, customers: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per dimension segment: buying customers, mean and largest customer revenue, total."""
    per = customer_totals(fact) if totals is None else totals
    j = per.withColumnRenamed("total_revenue", "clv").join(customers.select("customer_id", "segment"), "customer_id")
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("clv").alias("segment_total_revenue"),
        F.max("clv").cast("decimal(38,2)").alias("max_clv"),
    )
    return g.select(
        "segment",
        "customers",
        rounded_ratio("segment_total_revenue", "customers").alias("avg_clv"),
        "max_clv",
        "segment_total_revenue",
    ).orderBy(F.desc("avg_clv"), "segment")


def high_value_profile(
    fact: DataFrame, customers: DataFrame, threshold=5000, totals: DataFrame | None = None
) -> DataFrame:
    """Per dimension (region, segment): customers above ``threshold``, their mean line
    revenue and their row-weighted mean lifetime revenue.

    With per-customer total T and line count n, the mean over their lines of
    the line's customer total is sum(T*n) / sum(n): the fact is read once.
    """
    per = customer_totals(fact) if totals is None else totals
    high = per.withColumnRenamed("total_revenue", "clv").where(F.col("clv") > F.lit(threshold))
    j = high.join(customers.select("customer_id", "region", "segment"), "customer_id")
    g = j.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("high_value_customers"),
        F.sum("lines").alias("lines"),
        F.sum("clv").alias("revenue"),
        F.sum(F.col("clv") * F.col("lines")).alias("weighted"),
    )
    return g.select(
        "region",
        "segment",
        "high_value_customers",
        rounded_ratio("revenue", "lines").alias("avg_order_value"),
        rounded_ratio("weighted", "lines").alias("avg_clv"),
    ).orderBy(F.desc("avg_clv"), "region", "segment")


def value_tier_summary(fact: DataFrame, customers: DataFrame, high=5000, medium=1000) -> DataFrame:
    """Customers and revenue per (value_tier, segment) of customer_lifetime_value."""
    clv = customer_lifetime_value(fact, customers, high, medium)
    g = clv.groupBy("value_tier", "segment").agg(
        F.count(F.lit(1)).alias("customers"), money_sum("total_revenue").alias("total_revenue")
    )
    return g.withColumn("avg_clv", rounded_ratio("total_revenue", "customers")).orderBy("value_tier", "segment")


# ---- reference SQL (DuckDB) ----

_WITH = f"WITH {FACT_TRANSACTIONS_SQL}, {DIM_CUSTOMERS_SQL}"

_CLV_BODY = f"""
per AS (
  SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
         count(DISTINCT order_id) AS total_orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
         {R('sum(revenue)', 'count(*)')} AS avg_order_value, CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
         CAST(max(order_date) - min(order_date) AS INTEGER) AS lifetime_days
  FROM fact GROUP BY customer_id
),
clv AS (
  SELECT p.customer_id, first_order, last_order, total_orders, total_revenue, avg_order_value, total_profit,
         lifetime_days, d.region, d.segment,
         CASE WHEN lifetime_days = 0 THEN total_revenue
              ELSE {R('total_revenue * 365', 'lifetime_days')} END AS annualised_revenue,
         CASE WHEN total_revenue > 5000 THEN 'High Value' WHEN total_revenue > 1000 THEN 'Medium Value'
              ELSE 'Low Value' END AS value_tier
  FROM per p JOIN dim_customers d USING (customer_id)
)"""

CUSTOMER_LIFETIME_VALUE_SQL = f"{_WITH}, {_CLV_BODY} SELECT * FROM clv"

VALUE_TIER_SUMMARY_SQL = f"""{_WITH}, {_CLV_BODY}
SELECT value_tier, segment, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       {R('sum(total_revenue)', 'count(*)')} AS avg_clv
FROM clv GROUP BY value_tier, segment"""

CLV_BY_SEGMENT_SQL = f"""{_WITH},
per AS (SELECT customer_id, sum(revenue) AS clv FROM fact GROUP BY customer_id)
SELECT d.segment, count(*) AS customers, {R('sum(clv)', 'count(*)')} AS avg_clv,
       CAST(max(clv) AS DECIMAL(38,2)) AS max_clv, CAST(sum(clv) AS DECIMAL(38,2)) AS segment_total_revenue
FROM per JOIN dim_customers d USING (customer_id) GROUP BY d.segment"""

HIGH_VALUE_PROFILE_SQL = f"""{_WITH},
per AS (SELECT customer_id, sum(revenue) AS clv FROM fact GROUP BY customer_id HAVING sum(revenue) > 5000)
SELECT d.region, d.segment, count(DISTINCT f.customer_id) AS high_value_customers,
       {R('sum(f.revenue)', 'count(*)')} AS avg_order_value, {R('sum(p.clv)', 'count(*)')} AS avg_clv
FROM fact f JOIN per p USING (customer_id) JOIN dim_customers d USING (customer_id)
GROUP BY d.region, d.segment"""
