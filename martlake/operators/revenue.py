"""Revenue analyses over the warehouse fact.

Conventions shared by every function here:

* ``fact`` is ``fact_transactions`` (see ``etl.build_fact_transactions``);
  ``order_id`` is its key, so "distinct orders" of any group is its row count
  and needs no distinct aggregation.
* Sums stay exact decimals; means and ratios are rounded once from the exact
  quotient (``functions.numeric``), half away from zero unless stated.
* Joins to the product catalog happen *after* aggregating the fact by
  ``product_id``: the join input is one row per product (and group key), so a
  best-selling product cannot skew the join, whether or not the catalog is
  small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.bands import DISCOUNT_BAND_SQL, REVENUE_BAND_SQL, discount_band, revenue_band
from martlake.functions.numeric import HALF_UP, money_sum, rounded_ratio
from martlake.functions.numeric import rounded_ratio_sql as R
from martlake.operators.etl import DEFAULT_END, DEFAULT_START, DIM_PRODUCTS_SQL, FACT_TRANSACTIONS_SQL, calendar_days


def _line_measures(prefix: str = "") -> list:
    """Re-aggregatable measures of a group of fact rows."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.sum("quantity").alias(f"{prefix}units"),
        F.sum("revenue").alias(f"{prefix}revenue"),
        F.sum("profit").alias(f"{prefix}profit"),
        F.sum("profit_margin").alias(f"{prefix}margin_sum"),
        F.count("profit_margin").alias(f"{prefix}margin_n"),
    ]


def _merge_measures() -> list:
    return [
        F.sum("rows").alias("rows"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
    ]


def _mean_margin() -> F.Column:
    return rounded_ratio("margin_sum", "margin_n", 2, HALF_UP)


def per_product(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact measures per product id (and extra keys), before any catalog join."""
    return fact.groupBy("product_id", *keys).agg(*_line_measures())


def monthly_revenue(fact: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Per year_month: orders, buying customers, revenue, profit, mean margin, order value.

    With ``months`` (see ``cohorts.month_lines``) customers are counted there, and the
    fact's lines are summed up where they are read.
    """
    measures = [
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
    ]
    if months is None:
        g = fact.groupBy("year_month").agg(F.count_distinct("customer_id").alias("unique_customers"), *measures)
    else:
        buyers = months.groupBy("year_month").agg(F.count("customer_id").alias("unique_customers"))
        g = fact.groupBy("year_month").agg(*measures).join(buyers, "year_month")
    return g.select(
        "year_month",
        "total_orders",
        "unique_customers",
        "total_revenue",
        "total_profit",
        _mean_margin().alias("avg_profit_margin"),
        rounded_ratio("total_revenue", "total_orders").alias("avg_order_value"),
    ).orderBy("year_month")


def _by_product_attributes(fact: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    joined = per_product(fact).join(products.select("product_id", *keys), "product_id")
    g = joined.groupBy(*keys).agg(*_merge_measures())
    return g.select(
        *keys,
        F.col("rows").alias("orders"),
        F.col("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("profit").cast("decimal(38,2)").alias("total_profit"),
        _mean_margin().alias("avg_margin_pct"),
    ).orderBy(F.desc("total_revenue"), *keys)


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category: orders, revenue, profit and mean margin."""
    return _by_product_attributes(fact, products, ["category"])


def revenue_by_subcategory(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, subcategory): a subcategory name under two categories stays two rows."""
    return _by_product_attributes(fact, products, ["category", "subcategory"])


def revenue_by_region_segment(fact: DataFrame) -> DataFrame:
    """Per (region, segment) as recorded on the order lines."""
    g = fact.groupBy("region", "segment").agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.withColumn("revenue_per_customer", rounded_ratio("total_revenue", "customers")).orderBy(
        F.desc("total_revenue"), "region", "segment"
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue; ties by product id. Products that
    share a name stay separate."""
    joined = per_product(fact).join(products.select("product_id", "product_name", "category"), "product_id")
    out = joined.select(
        "product_id",
        "product_name",
        "category",
        F.col("rows").alias("orders"),
        F.col("units").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(38,2)").alias("total_revenue"),
        _mean_margin().alias("avg_margin_pct"),
    )
    return out.orderBy(F.desc("total_revenue"), "product_id").limit(k)


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of each category by revenue (ties by product id)."""
    joined = per_product(fact).join(products.select("product_id", "product_name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("units").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(38,2)").alias("total_revenue"),
    ).orderBy("category", "rank")


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue (ties by customer id), ranked 1..k."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )
    top = per_customer.orderBy(F.desc("total_revenue"), "customer_id").limit(k)
    # The window sees at most k rows: the top-k is taken first, distributed.
    w = Window.orderBy(F.desc("total_revenue"), "customer_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "orders", "total_revenue", "total_profit"
    )


def quarterly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per quarter with growth over the latest earlier quarter that has rows."""
    q = fact.groupBy("order_year", "order_quarter").agg(money_sum("revenue").alias("revenue"))
    # One row per quarter with sales: a single-partition window over a few dozen rows.
    prev = F.lag("revenue").over(Window.orderBy("order_year", "order_quarter"))
    q = q.withColumn("_prev", prev)
    growth = rounded_ratio((F.col("revenue") - F.col("_prev")) * 100, "_prev", 2, HALF_UP, num_scale=2, den_scale=2)
    return q.select("order_year", "order_quarter", "revenue", growth.alias("qoq_growth_pct")).orderBy(
        "order_year", "order_quarter"
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Per discount band: line count, mean revenue and mean margin."""
    g = fact.groupBy(discount_band().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
    )
    return g.select(
        "discount_band",
        "orders",
        rounded_ratio("revenue", "orders").alias("avg_order_revenue"),
        _mean_margin().alias("avg_margin_pct"),
    ).orderBy(F.desc("avg_margin_pct"), "discount_band")


def discount_impact_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """discount_impact within each product category."""
    banded = per_product(fact.withColumn("discount_band", discount_band()), "discount_band")
    joined = banded.join(products.select("product_id", "category"), "product_id")
    g = joined.groupBy("category", "discount_band").agg(*_merge_measures())
    return g.select(
        "category",
        "discount_band",
        F.col("rows").alias("orders"),
        rounded_ratio("revenue", "rows").alias("avg_order_revenue"),
        _mean_margin().alias("avg_margin_pct"),
    ).orderBy("category", "discount_band")


def monthly_revenue_by_region(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("year_month", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    return g.orderBy("year_month", "region")


def yearly_revenue_by_region(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_year", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
    )
    return g.select(
        "order_year", "region", "orders", "customers", "revenue", "profit", _mean_margin().alias("avg_margin_pct")
    ).orderBy("order_year", "region")


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Per (calendar year, ISO week) as stored on the fact."""
    return (
        fact.groupBy("order_year", "order_week")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit"))
        .orderBy("order_year", "order_week")
    )


def weekday_revenue(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_day_of_week").agg(F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"))
    return g.withColumn("avg_order_revenue", rounded_ratio("revenue", "orders")).orderBy("order_day_of_week")


def running_revenue_ytd(fact: DataFrame) -> DataFrame:
    """Monthly revenue and the running total within each year."""
    m = fact.groupBy("order_year", "order_month").agg(money_sum("revenue").alias("revenue"))
    w = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("decimal(38,2)")).orderBy(
        "order_year", "order_month"
    )


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier (NULL when that month has no rows)."""
    m = fact.groupBy("year_month").agg(money_sum("revenue").alias("revenue"))
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    prior = m.select(
        F.date_format(F.add_months(month_start, 12), "yyyy-MM").alias("year_month"),
        F.col("revenue").alias("prior_year_revenue"),
    )
    j = m.join(prior, "year_month", "left")
    growth = rounded_ratio(
        (F.col("revenue") - F.col("prior_year_revenue")) * 100, "prior_year_revenue", 2, HALF_UP, num_scale=2, den_scale=2
    )
    return j.select("year_month", "revenue", "prior_year_revenue", growth.alias("yoy_growth_pct")).orderBy("year_month")


def category_monthly_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category and its share of the month's catalog revenue."""
    pm = fact.groupBy("year_month", "product_id").agg(F.sum("revenue").alias("revenue"))
    joined = pm.join(products.select("product_id", "category"), "product_id")
    g = joined.groupBy("year_month", "category").agg(money_sum("revenue").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    g = g.withColumn("_month_total", month_total)
    share = rounded_ratio(F.col("revenue") * 100, "_month_total", 2, HALF_UP, num_scale=2, den_scale=2)
    return g.select("year_month", "category", "revenue", share.alias("share_pct")).orderBy("year_month", "category")


def order_value_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of line revenue in fixed bands with each band's share of revenue."""
    g = fact.groupBy(revenue_band().alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("revenue")
    )
    # At most five rows: the global window is cheap.
    g = g.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    share = rounded_ratio(F.col("revenue") * 100, "_total", 2, HALF_UP, num_scale=2, den_scale=2)
    return g.select("band", "lines", "revenue", share.alias("share_of_revenue_pct")).orderBy("band")


def daily_revenue_calendar(spark: SparkSession, fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily orders and revenue over every calendar day in [start, end], zero-filled."""
    days = calendar_days(spark, start, end)
    daily = fact.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    j = days.join(daily, "date", "left")
    return j.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.weekday("date").alias("day_of_week"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    ).orderBy("date")


def region_segment_rollup(fact: DataFrame) -> DataFrame:
    """Region x segment revenue with region subtotals and a grand total; customers are
    distinct per covered rows. The fact is first reduced to one row per
    (region, segment, customer), so a heavy buyer is summed map-side."""
    per_cust = fact.groupBy("region", "segment", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    g = per_cust.rollup("region", "segment").agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.withColumn("revenue_per_customer", rounded_ratio("total_revenue", "customers")).orderBy(
        "region", "segment"
    )


# ---- reference SQL (DuckDB) ----

_WITH_FACT = f"WITH {FACT_TRANSACTIONS_SQL}"
_WITH_FACT_PRODUCTS = f"WITH {FACT_TRANSACTIONS_SQL}, {DIM_PRODUCTS_SQL}"
_MEAN_MARGIN_SQL = R("sum(profit_margin)", "count(profit_margin)")

MONTHLY_REVENUE_SQL = f"""{_WITH_FACT}
SELECT year_month, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
       {_MEAN_MARGIN_SQL} AS avg_profit_margin,
       {R('sum(revenue)', 'count(DISTINCT order_id)')} AS avg_order_value
FROM fact GROUP BY year_month"""

REVENUE_BY_CATEGORY_SQL = f"""{_WITH_FACT_PRODUCTS}
SELECT category, count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit, {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact JOIN dim_products USING (product_id) GROUP BY category"""

REVENUE_BY_SUBCATEGORY_SQL = f"""{_WITH_FACT_PRODUCTS}
SELECT category, subcategory, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit, {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact JOIN dim_products USING (product_id) GROUP BY category, subcategory"""

REVENUE_BY_REGION_SEGMENT_SQL = f"""{_WITH_FACT}
SELECT region, segment, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit, count(DISTINCT customer_id) AS customers,
       {R('sum(revenue)', 'count(DISTINCT customer_id)')} AS revenue_per_customer
FROM fact GROUP BY region, segment"""

TOP_PRODUCTS_SQL = f"""{_WITH_FACT_PRODUCTS}
SELECT product_id, product_name, category, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact JOIN dim_products USING (product_id)
GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_WITH_FACT_PRODUCTS},
per_product AS (
  SELECT category, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue
  FROM fact JOIN dim_products USING (product_id) GROUP BY category, product_id, product_name
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, units_sold, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rank
  FROM per_product)
WHERE rank <= 3"""

TOP_CUSTOMERS_SQL = f"""{_WITH_FACT},
per_customer AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit
  FROM fact GROUP BY customer_id
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, orders, total_revenue, total_profit FROM (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rank FROM per_customer)
WHERE rank <= 10"""

QUARTERLY_GROWTH_SQL = f"""{_WITH_FACT},
q AS (SELECT order_year, order_quarter, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM fact GROUP BY order_year, order_quarter),
l AS (SELECT *, lag(revenue) OVER (ORDER BY order_year, order_quarter) AS prev FROM q)
SELECT order_year, order_quarter, revenue,
       CASE WHEN prev IS NULL THEN NULL ELSE {R('(revenue - prev) * 100', 'prev', den_scale=2)} END AS qoq_growth_pct
FROM l"""

DISCOUNT_IMPACT_SQL = f"""{_WITH_FACT}
SELECT {DISCOUNT_BAND_SQL} AS discount_band, count(*) AS orders,
       {R('sum(revenue)', 'count(*)')} AS avg_order_revenue, {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact GROUP BY 1"""

DISCOUNT_IMPACT_BY_CATEGORY_SQL = f"""{_WITH_FACT_PRODUCTS}
SELECT category, {DISCOUNT_BAND_SQL} AS discount_band, count(*) AS orders,
       {R('sum(revenue)', 'count(*)')} AS avg_order_revenue, {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact JOIN dim_products USING (product_id) GROUP BY 1, 2"""

MONTHLY_REVENUE_BY_REGION_SQL = f"""{_WITH_FACT}
SELECT year_month, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM fact GROUP BY year_month, region"""

YEARLY_REVENUE_BY_REGION_SQL = f"""{_WITH_FACT}
SELECT order_year, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {_MEAN_MARGIN_SQL} AS avg_margin_pct
FROM fact GROUP BY order_year, region"""

WEEKLY_REVENUE_SQL = f"""{_WITH_FACT}
SELECT order_year, order_week, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM fact GROUP BY order_year, order_week"""

WEEKDAY_REVENUE_SQL = f"""{_WITH_FACT}
SELECT order_day_of_week, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {R('sum(revenue)', 'count(*)')} AS avg_order_revenue
FROM fact GROUP BY order_day_of_week"""

RUNNING_REVENUE_YTD_SQL = f"""{_WITH_FACT},
m AS (SELECT order_year, order_month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM fact GROUP BY order_year, order_month)
SELECT order_year, order_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY order_year ORDER BY order_month) AS DECIMAL(38,2)) AS ytd_revenue
FROM m"""

YOY_MONTHLY_GROWTH_SQL = f"""{_WITH_FACT},
m AS (SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY year_month)
SELECT a.year_month, a.revenue, b.revenue AS prior_year_revenue,
       CASE WHEN b.revenue IS NULL THEN NULL
            ELSE {R('(a.revenue - b.revenue) * 100', 'b.revenue', den_scale=2)} END AS yoy_growth_pct
FROM m a LEFT JOIN m b
  ON b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')"""

CATEGORY_MONTHLY_TREND_SQL = f"""{_WITH_FACT_PRODUCTS},
g AS (SELECT year_month, category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM fact JOIN dim_products USING (product_id) GROUP BY year_month, category),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY year_month) AS month_total FROM g)
SELECT year_month, category, revenue, {R('revenue * 100', 'month_total', den_scale=2)} AS share_pct FROM t"""

ORDER_VALUE_DISTRIBUTION_SQL = f"""{_WITH_FACT},
g AS (SELECT {REVENUE_BAND_SQL} AS band, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM fact GROUP BY 1),
t AS (SELECT *, sum(revenue) OVER () AS total FROM g)
SELECT band, lines, revenue, {R('revenue * 100', 'total', den_scale=2)} AS share_of_revenue_pct FROM t"""

DAILY_REVENUE_CALENDAR_SQL = f"""{_WITH_FACT},
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)),
daily AS (SELECT order_date AS date, count(*) AS orders, sum(revenue) AS revenue FROM fact GROUP BY order_date)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM days LEFT JOIN daily USING (date)"""

REGION_SEGMENT_ROLLUP_SQL = f"""{_WITH_FACT}
SELECT region, segment, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit, count(DISTINCT customer_id) AS customers,
       {R('sum(revenue)', 'count(DISTINCT customer_id)')} AS revenue_per_customer
FROM fact GROUP BY ROLLUP (region, segment)"""


def customer_concentration(fact: DataFrame) -> DataFrame:
    """Per month: lines and revenue, and the share taken by that month's largest
    customer (highest revenue, ties by customer id).

    The largest customer is found with partially aggregated minima of
    (-revenue, customer_id) per month, so no month's customers are gathered
    into one task.
    """
    per_customer = fact.groupBy("year_month", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    g = per_customer.groupBy("year_month").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.min(F.struct((-F.col("revenue")).alias("neg_revenue"), "customer_id", "lines")).alias("_top"),
    )
    top_revenue = -F.col("_top.neg_revenue")
    return g.select(
        "year_month",
        "lines",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("_top.customer_id").alias("top_customer_id"),
        F.col("_top.lines").alias("top_customer_lines"),
        top_revenue.cast("decimal(38,2)").alias("top_customer_revenue"),
        rounded_ratio(top_revenue, "revenue", 2, HALF_UP, num_scale=2, den_scale=2, factor=100).alias(
            "top_customer_share_pct"
        ),
    ).orderBy("year_month")


CUSTOMER_CONCENTRATION_SQL = f"""{_WITH_FACT},
per AS (SELECT year_month, customer_id, count(*) AS lines, sum(revenue) AS revenue FROM fact GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, customer_id) AS rk,
                  sum(lines) OVER (PARTITION BY year_month) AS month_lines,
                  sum(revenue) OVER (PARTITION BY year_month) AS month_revenue
           FROM per)
SELECT year_month, month_lines AS lines, CAST(month_revenue AS DECIMAL(38,2)) AS revenue,
       customer_id AS top_customer_id, lines AS top_customer_lines,
       CAST(revenue AS DECIMAL(38,2)) AS top_customer_revenue,
       {R('revenue * 100', 'month_revenue', den_scale=2)} AS top_customer_share_pct
FROM ranked WHERE rk = 1"""
