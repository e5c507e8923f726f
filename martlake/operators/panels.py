"""Dashboard datasets: a filtered slice of the fact and the panels built from it.

A dashboard refresh asks for one year and/or one region. ``slice_transactions``
turns the choice into Column predicates (never SQL text), so a fact stored
partitioned by ``order_year`` is pruned to the chosen year's files and the
region test is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import HALF_EVEN, money_sum, rounded_ratio
from martlake.functions.numeric import rounded_ratio_sql as R
from martlake.operators.cohorts import cohort_counts
from martlake.operators.etl import DIM_PRODUCTS_SQL, FACT_TRANSACTIONS_SQL


def slice_transactions(fact: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """Fact rows of one order year and/or one region; ``None`` means all. The region
    is compared exactly, as a value."""
    out = fact
    if year is not None:
        out = out.where(F.col("order_year") == F.lit(int(year)))
    if region is not None:
        out = out.where(F.col("region") == F.lit(str(region)))
    return out


def with_category(slice_df: DataFrame, products: DataFrame) -> DataFrame:
    """Each slice row with its product's category, NULL for unknown products."""
    return slice_df.join(products.select("product_id", "category"), "product_id", "left").select(
        *slice_df.columns, "category"
    )


def kpi_measures() -> list:
    return [
        F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(38,2)")).alias("total_revenue"),
        F.coalesce(money_sum("profit"), F.lit(0).cast("decimal(38,2)")).alias("total_profit"),
        # order_id is the fact's key: distinct orders of a slice are its rows.
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def kpi_summary(slice_df: DataFrame) -> DataFrame:
    """One row: revenue, profit, orders, customers and mean line revenue (NULL when empty)."""
    g = slice_df.agg(*kpi_measures())
    return g.withColumn("avg_order_value", rounded_ratio("total_revenue", "orders", 2, HALF_EVEN))


def revenue_trend(slice_df: DataFrame) -> DataFrame:
    return slice_df.groupBy("year_month").agg(money_sum("revenue").alias("revenue")).orderBy("year_month")


def category_mix(slice_df: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per known category and its share of all listed categories."""
    per_product = slice_df.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    g = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
    )
    g = g.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    share = rounded_ratio(F.col("revenue") * 100, "_total", 2, HALF_EVEN, num_scale=2, den_scale=2)
    return g.select("category", "revenue", share.alias("share_pct")).orderBy(F.desc("revenue"), "category")


def region_performance(slice_df: DataFrame) -> DataFrame:
    """Revenue per region, ascending."""
    g = slice_df.groupBy("region").agg(money_sum("revenue").alias("revenue"))
    return g.orderBy("revenue", "region")


def segment_comparison(slice_df: DataFrame) -> DataFrame:
    g = slice_df.groupBy("segment").agg(money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit"))
    return g.orderBy("segment")


def retention_matrix(slice_df: DataFrame, rows: int = 12, cols: int = 12) -> DataFrame:
    """Cohort heatmap cells of a slice: cohorts recomputed inside the slice, the first
    ``rows`` cohort months by the first ``cols`` activity months, one row per
    non-empty cell, retention half-even to 1 place."""
    c = cohort_counts(slice_df)
    # The counts hold one row per (cohort, month): a global ranking over them is small.
    c = c.withColumn("_row", F.dense_rank().over(Window.orderBy("cohort_month")))
    c = c.withColumn("_col", F.dense_rank().over(Window.orderBy("activity_month")))
    kept = c.where((F.col("_row") <= rows) & (F.col("_col") <= cols))
    pct = rounded_ratio(F.col("active_customers") * 100, "cohort_size", 1, HALF_EVEN, num_scale=0)
    return kept.select("cohort_month", "activity_month", pct.alias("retention_pct")).orderBy(
        "cohort_month", "activity_month"
    )


def kpi_by_year_region(fact: DataFrame) -> DataFrame:
    """KPI cards for every filter choice: (year | all) x (region | all).

    The fact is reduced to one row per (year, region, customer) map-side, then
    expanded into the four grouping sets; distinct customers per set are the
    distinct customers of those reduced rows. The all/all row is always present.
    """
    lines = fact.select("order_year", "region", "customer_id", "revenue", "profit", F.lit(1).alias("line"))
    # Grouping sets over an empty input yield no rows; a row that counts nothing keeps the all/all card.
    nothing = fact.sparkSession.range(1).select(
        *(F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns[:-1]), F.lit(0).alias("line")
    )
    per = lines.union(nothing).groupBy("order_year", "region", "customer_id").agg(
        F.sum("line").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    sets = per.groupingSets(
        [["order_year", "region"], ["order_year"], ["region"], []], "order_year", "region"
    ).agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.sum("lines").alias("orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.grouping_id().alias("_all"),
    )
    out = sets.where("orders > 0 or _all = 3").select(
        "order_year",
        "region",
        F.coalesce("total_revenue", F.lit(0).cast("decimal(38,2)")).alias("total_revenue"),
        F.coalesce("total_profit", F.lit(0).cast("decimal(38,2)")).alias("total_profit"),
        "orders",
        "unique_customers",
        rounded_ratio("total_revenue", "orders", 2, HALF_EVEN).alias("avg_order_value"),
    )
    return out.orderBy("order_year", "region")


def dashboard_panels(fact: DataFrame, products: DataFrame, year=None, region=None) -> dict[str, DataFrame]:
    """The KPI row and the five panel datasets for one filter choice."""
    s = slice_transactions(fact, year, region)
    return {
        "kpi_summary": kpi_summary(s),
        "revenue_trend": revenue_trend(s),
        "category_mix": category_mix(s, products),
        "region_performance": region_performance(s),
        "segment_comparison": segment_comparison(s),
        "retention_matrix": retention_matrix(s),
    }


# ---- reference SQL (DuckDB) ----
# The panels for the default choice (all years, all regions) and, as a second
# check of the filters, for one year and region.

EXAMPLE_YEAR = 2022
EXAMPLE_REGION = "North"


def _panel_sql(slice_predicate: str) -> dict[str, str]:
    head = f"""WITH {FACT_TRANSACTIONS_SQL}, {DIM_PRODUCTS_SQL},
slice AS (SELECT * FROM fact WHERE {slice_predicate})"""
    return {
        "slice_transactions": f"{head} SELECT * FROM slice",
        "with_category": f"{head} SELECT slice.*, p.category FROM slice LEFT JOIN dim_products p USING (product_id)",
        "kpi_summary": f"""{head}
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS total_profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
       {R('sum(revenue)', 'count(*)', mode='half_even')} AS avg_order_value
FROM slice""",
        "revenue_trend": f"{head} SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM slice GROUP BY 1",
        "category_mix": f"""{head},
g AS (SELECT p.category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM slice LEFT JOIN dim_products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1),
t AS (SELECT *, sum(revenue) OVER () AS total FROM g)
SELECT category, revenue, {R('revenue * 100', 'total', mode='half_even', den_scale=2)} AS share_pct FROM t""",
        "region_performance": f"{head} SELECT region, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM slice GROUP BY 1",
        "segment_comparison": f"""{head}
SELECT segment, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM slice GROUP BY 1""",
        "retention_matrix": f"""{head},
first AS (SELECT customer_id, min(year_month) AS cohort_month FROM slice GROUP BY customer_id),
act AS (SELECT f.cohort_month, s.year_month AS activity_month, count(DISTINCT s.customer_id) AS active
        FROM slice s JOIN first f USING (customer_id) GROUP BY 1, 2),
size AS (SELECT cohort_month, count(*) AS size FROM first GROUP BY 1),
rows_kept AS (SELECT DISTINCT cohort_month FROM first ORDER BY cohort_month LIMIT 12),
cols_kept AS (SELECT DISTINCT year_month AS activity_month FROM slice ORDER BY 1 LIMIT 12)
SELECT cohort_month, activity_month, {R('active * 100', 'size', scale=1, mode='half_even', num_scale=0)} AS retention_pct
FROM act JOIN size USING (cohort_month)
WHERE cohort_month IN (SELECT cohort_month FROM rows_kept) AND activity_month IN (SELECT activity_month FROM cols_kept)""",
    }


_ALL = _panel_sql("TRUE")
SLICE_TRANSACTIONS_SQL = _ALL["slice_transactions"]
WITH_CATEGORY_SQL = _ALL["with_category"]
KPI_SUMMARY_SQL = _ALL["kpi_summary"]
REVENUE_TREND_SQL = _ALL["revenue_trend"]
CATEGORY_MIX_SQL = _ALL["category_mix"]
REGION_PERFORMANCE_SQL = _ALL["region_performance"]
SEGMENT_COMPARISON_SQL = _ALL["segment_comparison"]
RETENTION_MATRIX_SQL = _ALL["retention_matrix"]

# The same panels for the example choice: year 2022, region 'North'.
EXAMPLE_CHOICE_PANEL_SQL = _panel_sql(f"order_year = {EXAMPLE_YEAR} AND region = '{EXAMPLE_REGION}'")

KPI_BY_YEAR_REGION_SQL = f"""WITH {FACT_TRANSACTIONS_SQL}
SELECT order_year, region, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS total_profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
       {R('sum(revenue)', 'count(*)', mode='half_even')} AS avg_order_value
FROM fact GROUP BY GROUPING SETS ((order_year, region), (order_year), (region), ())"""
