"""Cohort and retention analyses.

A customer's cohort is the month of their first fact row; acquisition dates
play no part. Every plan starts by reducing the fact to one row per
(customer, month) with a map-side partial aggregate - a customer who places a
tenth of all lines becomes a few dozen rows before anything is shuffled - and
only then finds each customer's first month with a window over those small
per-customer groups. Because everyone is active in their own cohort month, a
cohort's size is its largest monthly active count, so no join back is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import HALF_UP, money_sum, rounded_ratio
from martlake.functions.numeric import rounded_ratio_sql as R
from martlake.operators.clv import customer_totals
from martlake.operators.etl import FACT_TRANSACTIONS_SQL


def month_lines(fact: DataFrame) -> DataFrame:
    """One row per (customer, year_month) with its line count.

    Analyses that start from these rows take them as ``months``, so that a job
    running several of them can store the rows once.
    """
    return fact.groupBy("customer_id", "year_month").agg(F.count(F.lit(1)).alias("lines"))


def with_cohort(months: DataFrame, *keys: str) -> DataFrame:
    """Customers' months with the cohort_month of each (first year_month within ``keys``)."""
    return months.withColumn("cohort_month", F.min("year_month").over(Window.partitionBy(*keys, "customer_id")))


def customer_months(fact: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, customer, year_month): line count, revenue and the customer's cohort_month."""
    cm = fact.groupBy(*keys, "customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    return with_cohort(cm, *keys)


def cohort_counts(fact: DataFrame, *keys: str, months: DataFrame | None = None) -> DataFrame:
    """Active customers per (keys, cohort_month, activity_month) and the cohort size."""
    active = customer_months(fact, *keys) if months is None else with_cohort(months, *keys)
    counts = (
        active.groupBy(*keys, "cohort_month", F.col("year_month").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max("active_customers").over(Window.partitionBy(*keys, "cohort_month"))
    return counts.withColumn("cohort_size", size)


def cohort_retention(fact: DataFrame, *keys: str, months: DataFrame | None = None) -> DataFrame:
    """Per (cohort_month, activity_month): cohort size, active members and retention %."""
    c = cohort_counts(fact, *keys, months=months)
    rate = rounded_ratio(F.col("active_customers") * 100, "cohort_size", 2, HALF_UP, num_scale=0)
    return c.select(
        *keys, "cohort_month", "activity_month", "cohort_size", "active_customers", rate.alias("retention_rate_pct")
    ).orderBy(*keys, "cohort_month", "activity_month")


def cohort_retention_by_region(fact: DataFrame) -> DataFrame:
    """cohort_retention computed separately within each region's lines."""
    return cohort_retention(fact, "region")


def cohort_revenue(fact: DataFrame) -> DataFrame:
    """Revenue each cohort brings in each calendar month, and revenue per active member."""
    g = (
        customer_months(fact)
        .groupBy("cohort_month", F.col("year_month").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue"))
    )
    return g.withColumn("revenue_per_active", rounded_ratio("revenue", "active_customers")).orderBy(
        "cohort_month", "activity_month"
    )


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Each month's buyers and revenue split into first-time and returning customers."""
    cm = customer_months(fact)
    is_new = F.col("cohort_month") == F.col("year_month")
    g = cm.groupBy("year_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("revenue")).otherwise(F.lit(0))).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("revenue")).otherwise(F.lit(0))).alias("returning_revenue"),
    )
    return g.select(
        "year_month",
        "new_customers",
        "returning_customers",
        F.col("new_revenue").cast("decimal(38,2)").alias("new_revenue"),
        F.col("returning_revenue").cast("decimal(38,2)").alias("returning_revenue"),
    ).orderBy("year_month")


def repeat_purchase_rate(fact: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Share of each month's customers with more than one line in that same month."""
    per = month_lines(fact) if months is None else months
    g = per.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("lines") > 1).alias("repeat_customers")
    )
    rate = rounded_ratio(F.col("repeat_customers") * 100, "total_customers", 2, HALF_UP, num_scale=0)
    return g.withColumn("repeat_rate_pct", rate).orderBy("year_month")


def order_intervals(fact: DataFrame, min_gaps: int = 2, totals: DataFrame | None = None) -> DataFrame:
    """Mean days between consecutive orders for customers with at least ``min_gaps`` gaps.

    Consecutive gaps of the date-sorted rows add up to last - first, so the
    mean is (last - first) / (rows - 1): one aggregate, no per-customer sort.
    """
    per = customer_totals(fact) if totals is None else totals
    gaps = F.col("lines") - 1
    avg = rounded_ratio(F.datediff("last_order", "first_order"), gaps, 1, HALF_UP, num_scale=0)
    return (
        per.where(gaps >= F.lit(min_gaps))
        .select("customer_id", avg.alias("avg_days_between_orders"))
        .orderBy("avg_days_between_orders", "customer_id")
    )


# ---- reference SQL (DuckDB), written in the direct form ----

_WITH_FACT = f"WITH {FACT_TRANSACTIONS_SQL}"

COHORT_RETENTION_SQL = f"""{_WITH_FACT},
first AS (SELECT customer_id, min(year_month) AS cohort_month FROM fact GROUP BY customer_id),
act AS (SELECT f.cohort_month, t.year_month AS activity_month, count(DISTINCT t.customer_id) AS active_customers
        FROM fact t JOIN first f USING (customer_id) GROUP BY 1, 2),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, activity_month, cohort_size, active_customers,
       {R('active_customers * 100', 'cohort_size', num_scale=0)} AS retention_rate_pct
FROM act JOIN size USING (cohort_month)"""

COHORT_RETENTION_BY_REGION_SQL = f"""{_WITH_FACT},
first AS (SELECT region, customer_id, min(year_month) AS cohort_month FROM fact GROUP BY region, customer_id),
act AS (SELECT t.region, f.cohort_month, t.year_month AS activity_month,
               count(DISTINCT t.customer_id) AS active_customers
        FROM fact t JOIN first f USING (region, customer_id) GROUP BY 1, 2, 3),
size AS (SELECT region, cohort_month, count(*) AS cohort_size FROM first GROUP BY 1, 2)
SELECT region, cohort_month, activity_month, cohort_size, active_customers,
       {R('active_customers * 100', 'cohort_size', num_scale=0)} AS retention_rate_pct
FROM act JOIN size USING (region, cohort_month)"""

COHORT_REVENUE_SQL = f"""{_WITH_FACT},
first AS (SELECT customer_id, min(year_month) AS cohort_month FROM fact GROUP BY customer_id)
SELECT f.cohort_month, t.year_month AS activity_month, count(DISTINCT t.customer_id) AS active_customers,
       CAST(sum(t.revenue) AS DECIMAL(38,2)) AS revenue,
       {R('sum(t.revenue)', 'count(DISTINCT t.customer_id)')} AS revenue_per_active
FROM fact t JOIN first f USING (customer_id) GROUP BY 1, 2"""

NEW_VS_RETURNING_REVENUE_SQL = f"""{_WITH_FACT},
first AS (SELECT customer_id, min(year_month) AS cohort_month FROM fact GROUP BY customer_id)
SELECT t.year_month,
       count(DISTINCT CASE WHEN f.cohort_month = t.year_month THEN t.customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN f.cohort_month < t.year_month THEN t.customer_id END) AS returning_customers,
       CAST(sum(CASE WHEN f.cohort_month = t.year_month THEN t.revenue ELSE 0 END) AS DECIMAL(38,2)) AS new_revenue,
       CAST(sum(CASE WHEN f.cohort_month < t.year_month THEN t.revenue ELSE 0 END) AS DECIMAL(38,2))
         AS returning_revenue
FROM fact t JOIN first f USING (customer_id) GROUP BY t.year_month"""

REPEAT_PURCHASE_RATE_SQL = f"""{_WITH_FACT},
per AS (SELECT year_month, customer_id, count(*) AS lines FROM fact GROUP BY 1, 2)
SELECT year_month, count(DISTINCT customer_id) AS total_customers,
       count(*) FILTER (WHERE lines > 1) AS repeat_customers,
       {R('count(*) FILTER (WHERE lines > 1) * 100', 'count(DISTINCT customer_id)', num_scale=0)} AS repeat_rate_pct
FROM per GROUP BY year_month"""

ORDER_INTERVALS_SQL = f"""{_WITH_FACT},
gaps AS (SELECT customer_id,
                order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
         FROM fact)
SELECT customer_id, {R('sum(gap)', 'count(gap)', scale=1, num_scale=0)} AS avg_days_between_orders
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id HAVING count(gap) >= 2"""
