"""Monthly revenue as it was known at the end of every month.

A delivery stands from the end of its month of arrival until a newer one of the same order
arrives. It is added where it begins and subtracted where it ends, so each delivery is
read once, however many reports it is part of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import money, rounded_ratio, rounded_ratio_sql
from martlake.operators.etl import FACT_CONDITION_SQL, RAW_TX_COLUMNS, accepted


def revenue_as_reported(transactions: DataFrame) -> DataFrame:
    """Per month's end and order month: the orders and revenue known by then, and the share of what is known last.

    Deliveries without a time of arrival or an order id belong to no report.
    """
    arrived = transactions.select(RAW_TX_COLUMNS).withColumn("begins", F.trunc("ingested_at", "month"))
    by_arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    standing = (
        arrived.where(F.col("order_id").isNotNull() & F.col("begins").isNotNull())
        .withColumn("ends", F.lead("begins").over(by_arrival))
        # Of several deliveries in one month, exact copies included, only the last one sees its end.
        .where((F.col("ends").isNull() | (F.col("ends") > F.col("begins"))) & accepted())
    )
    moves = F.array(
        F.struct(F.col("begins").alias("month"), F.lit(1).alias("orders"), F.col("revenue").alias("revenue")),
        F.struct(F.col("ends").alias("month"), F.lit(-1).alias("orders"), (-F.col("revenue")).alias("revenue")),
    )
    # From here on there is at most one row for each pair of months.
    changes = (
        standing.select(F.date_format("order_date", "yyyy-MM").alias("year_month"), F.inline(moves))
        .where(F.col("month").isNotNull())
        .groupBy("year_month", "month")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    by_month = Window.partitionBy("year_month").orderBy("month")
    known = changes.select(
        "year_month",
        "month",
        F.lead("month").over(by_month).alias("next"),
        F.sum("orders").over(by_month).alias("orders"),
        money(F.sum("revenue").over(by_month)).alias("revenue"),
        money(F.sum("revenue").over(Window.partitionBy("year_month"))).alias("final_revenue"),
    )
    reports = arrived.agg(F.collect_set("begins")).scalar()
    until_next = F.col("next").isNull() | (F.col("report") < F.col("next"))
    return (
        known.where(F.col("orders") > 0)
        .withColumn("report", F.explode(reports))
        .where((F.col("report") >= F.col("month")) & until_next)
        .select(
            F.date_format("report", "yyyy-MM").alias("reported_month"),
            "year_month",
            "orders",
            "revenue",
            "final_revenue",
            rounded_ratio("revenue", "final_revenue", 2, num_scale=2, den_scale=2, factor=100).alias("reported_pct"),
        )
    )


REVENUE_AS_REPORTED_SQL = f"""
WITH reports AS (
  SELECT DISTINCT date_trunc('month', ingested_at) AS month FROM retail_transactions WHERE ingested_at IS NOT NULL
),
known AS (
  SELECT month, t.* FROM reports JOIN (SELECT DISTINCT * FROM retail_transactions) t ON t.ingested_at < month + INTERVAL 1 MONTH
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY month, order_id)
),
sums AS (
  SELECT month, strftime(order_date, '%Y-%m') AS year_month, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM known WHERE {FACT_CONDITION_SQL} GROUP BY ALL
),
compared AS (
  SELECT s.*, CAST(coalesce(l.revenue, 0) AS DECIMAL(38,2)) AS final_revenue
  FROM sums s LEFT JOIN sums l ON l.year_month = s.year_month AND l.month = (SELECT max(month) FROM reports)
)
SELECT strftime(month, '%Y-%m') AS reported_month, year_month, orders, revenue, final_revenue,
       {rounded_ratio_sql("revenue * 100", "final_revenue", 2, num_scale=2, den_scale=2)} AS reported_pct
FROM compared"""
