"""Recency, frequency and spend scores of customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import money_sum, unscaled
from martlake.functions.quantiles import values_at_ranks
from martlake.operators.etl import FACT_TRANSACTIONS_SQL
from martlake.session import checkpointed

GRADES = 5


def rfm_scores(fact: DataFrame) -> DataFrame:
    """One row per customer: recency, orders and revenue, each scored from 1 (worst) to 5 (best).

    A score counts how many fifths of all customers have a strictly worse value, so equal values
    score alike. It therefore only depends on the values at four ranks of each measure.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue")
    )
    days = F.datediff("latest", F.lit("1970-01-01").cast("date"))
    customers = checkpointed(per_customer.withColumns({"r": days, "f": F.col("orders"), "m": unscaled("revenue", 2)}))
    total, last = customers.agg(F.count(F.lit(1)), F.max("latest")).first()
    if not total:
        return customers.select("customer_id", F.lit(0).alias("recency_days"), "orders", "revenue", *(F.lit(1).alias(f"{c}_score") for c in "rfm"))
    ranks = [-(-grade * total // GRADES) for grade in range(1, GRADES)]
    limits = values_at_ranks(customers, {c: ranks for c in "rfm"})
    scores = [
        reduce(lambda a, b: a + b, ((F.col(c) > F.lit(limit)).cast("int") for limit in limits[c]), F.lit(1)).alias(f"{c}_score")
        for c in "rfm"
    ]
    return customers.select("customer_id", F.datediff(F.lit(last), "latest").alias("recency_days"), "orders", "revenue", *scores)


RFM_SCORES_SQL = f"""
WITH {FACT_TRANSACTIONS_SQL},
customers AS (
  SELECT customer_id, CAST((SELECT max(order_date) FROM fact) - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) OVER () AS n
  FROM fact GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS m_score
FROM customers"""
