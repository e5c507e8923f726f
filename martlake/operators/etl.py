"""Load transforms: from raw tables to the star-schema tables.

``build_fact_transactions`` is the one every analysis starts from: it keeps
the latest delivery of each ``order_id`` (the feed resends rows and sends
corrections later), drops incomplete rows, and adds calendar parts and the
profit margin. All transforms are narrow except the de-duplication, which
shuffles once on ``order_id`` - a near-unique key, so no partition runs hot.
"""

from __future__ import annotations

import datetime as dt
import decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import schemas
from martlake.functions.calendar import calendar_parts, calendar_parts_sql, month_label
from martlake.functions.numeric import HALF_EVEN, rounded_ratio_sql, unscaled

RAW_TX_COLUMNS = schemas.column_names(schemas.RAW_TRANSACTIONS)
FACT_COLUMNS = schemas.column_names(schemas.FACT_TRANSACTIONS)


def enrich_customers(customers: DataFrame) -> DataFrame:
    """Add ``acquisition_month`` ('yyyy-MM') to every customer row."""
    return customers.withColumn("acquisition_month", month_label("acquisition_date"))


def order_calendar_columns(date_col: str = "order_date") -> dict:
    parts = calendar_parts(date_col, prefix="order_")
    parts["year_month"] = month_label(date_col)
    return parts


def add_order_calendar(transactions: DataFrame) -> DataFrame:
    """Calendar parts of each line's ``order_date``: year, month, quarter, ISO week
    paired with the calendar year, weekday (Monday 0) and 'yyyy-MM'."""
    return transactions.withColumns(order_calendar_columns())


# Below this revenue the one-division margin is exact (see ``profit_margin``).
_DIVISION_EXACT_BELOW = 10**14


def profit_margin(profit="profit", revenue="revenue"):
    """100 * profit / revenue, half-even to 2 places; NULL when revenue is 0 or NULL.

    This runs once per order line, so it avoids the general exact-ratio
    expression where it can: for decimal(18,2) operands Spark divides to 20
    decimal places (one division), and rounding that quotient at 4 places is
    the margin at 2 places. The quotient is off by at most 0.5e-20, while a
    non-tie lies at least 1 / (20000 * revenue in cents) from a tie, so the
    result is exact for revenue below 10**14; larger revenue takes the
    general exact path.
    """
    p = (F.col(profit) if isinstance(profit, str) else profit).cast(schemas.MONEY)
    r = (F.col(revenue) if isinstance(revenue, str) else revenue).cast(schemas.MONEY)
    quotient = F.try_divide(p, r)
    fast = (F.bround(quotient, 4).cast("decimal(24,4)") * F.lit(100)).cast(schemas.MONEY)
    return F.when(F.abs(r) < F.lit(_DIVISION_EXACT_BELOW), fast).otherwise(_margin_of_huge_revenue(p, r))


def _margin_of_huge_revenue(p, r):
    """The margin for |revenue| >= 10**14, exactly and in a compact expression.

    In cents, margin * 100 = 10**4 * P / R rounded half-even. Half-up of a/b is
    (2a + b) div 2b, a tie when 2b divides (2a + b); with |R| >= 10**16 the
    quotient is below 10**7, so the integral division fits a long.
    """
    n = unscaled(p, 2) * F.lit(10**4).cast("decimal(38,0)")
    d = unscaled(r, 2)
    top = F.abs(n) * 2 + F.abs(d)
    two_b = F.abs(d) * 2
    up = F.call_function("div", top, two_b)
    mag = up - (((top % two_b) == 0) & ((up % 2) == 1)).cast("long")
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return (signed.cast("decimal(18,0)") * F.lit(decimal.Decimal("0.01"))).cast(schemas.MONEY)


def add_profit_margin(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("profit_margin", profit_margin())


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (or in every column of ``subset``)."""
    return df.na.drop("any", subset=subset)


def latest_deliveries(transactions: DataFrame) -> DataFrame:
    """The latest delivery (greatest ``ingested_at``) of each order id.

    One shuffle on ``order_id``: each order's rows meet in one task, sorted by
    arrival, newest first, and the first row is kept. Rows equal in
    ``order_id`` and ``ingested_at`` are exact copies, so whichever copy comes
    first is the current delivery. The row counter is a running count rather
    than ``row_number``, which keeps Spark from adding a map-side sort of the
    whole input to drop the few resends early.
    """
    newest_first = (
        Window.partitionBy("order_id")
        .orderBy(F.col("ingested_at").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = transactions.withColumn("_arrival_rank", F.count(F.lit(1)).over(newest_first))
    return ranked.where(F.col("_arrival_rank") == 1).drop("_arrival_rank")


def accepted() -> Column:
    """Whether the fact accepts a delivery: no NULL in any raw column, and not zero revenue with zero profit."""
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in RAW_TX_COLUMNS))
    return complete & ~((F.col("revenue") == 0) & (F.col("profit") == 0))


def loadable(transactions: DataFrame) -> DataFrame:
    """The rows that the fact accepts."""
    return transactions.where(accepted())


def fact_rows(current: DataFrame) -> DataFrame:
    """Fact rows from current deliveries (at most one per order id): the loadable
    ones, with calendar parts and profit margin."""
    fact = loadable(current.select(RAW_TX_COLUMNS)).withColumns(order_calendar_columns())
    return fact.withColumn("profit_margin", profit_margin()).select(FACT_COLUMNS)


def build_fact_transactions(transactions: DataFrame) -> DataFrame:
    """The warehouse fact: one row per order id, its latest complete delivery,
    with calendar parts and profit margin (NULL on zero revenue)."""
    return fact_rows(latest_deliveries(transactions.select(RAW_TX_COLUMNS)))


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct complete customer rows with their acquisition month; labels kept as given."""
    complete = customers.na.drop("any")
    # Rows equal in customer_id are exact copies, so one key is enough to de-duplicate.
    return enrich_customers(complete.dropDuplicates(["customer_id"])).select(
        schemas.column_names(schemas.DIM_CUSTOMERS)
    )


def build_dim_products(products: DataFrame) -> DataFrame:
    """Complete catalog rows; product ids are unique in the catalog."""
    return products.na.drop("any").select(schemas.column_names(schemas.DIM_PRODUCTS))


DEFAULT_START = dt.date(2021, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_days(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (empty when end < start),
    generated across the cluster from a row range."""
    start, end = _as_date(start), _as_date(end)
    n_days = max((end - start).days + 1, 0)
    return spark.range(0, n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def date_dimension(
    spark: SparkSession, transactions: DataFrame | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The calendar dimension: every day in [start, end], plus each distinct order
    date of ``transactions`` outside that range, with its calendar parts."""
    days = calendar_days(spark, start, end)
    if transactions is not None:
        s, e = F.lit(_as_date(start)), F.lit(_as_date(end))
        d = F.col("order_date")
        outside = (
            transactions.select(d.alias("date"))
            .where(F.col("date").isNotNull() & ((F.col("date") < s) | (F.col("date") > e)))
            .distinct()
        )
        days = days.unionByName(outside)
    parts = calendar_parts("date")
    return days.select("date", *[c.alias(name) for name, c in parts.items()])


def price_transactions(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice order lines from the catalog and copy the buyer's region and segment.

    revenue = quantity * unit_price * (1 - discount) and cost = quantity * unit_cost,
    each half-even to cents; profit is the difference of the rounded values.
    Lines whose product or customer is unknown (or NULL) are dropped.
    """
    # Rows of one customer are copies. Joining on a copy of the key gives both sides an exchange
    # of their own, which lets adaptive execution split the lines of a very large buyer.
    cust = customers.groupBy("customer_id").agg(
        F.max("customer_id").alias("_buyer"), F.first("region").alias("region"), F.first("segment").alias("segment")
    ).drop("customer_id")
    prod = products.select("product_id", "unit_price", "unit_cost")
    line_cols = [c for c in ("order_id", "ingested_at", "order_date") if c in lines.columns]
    base = lines.select(*line_cols, "customer_id", "product_id", "quantity", "discount")
    priced = base.join(prod, "product_id").join(cust, F.col("customer_id") == F.col("_buyer"))
    revenue = F.bround(F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount")), 2)
    cost = F.bround(F.col("quantity") * F.col("unit_cost"), 2)
    priced = priced.withColumns(
        {"revenue": revenue.cast(schemas.MONEY), "cost": cost.cast(schemas.MONEY)}
    ).withColumn("profit", (F.col("revenue") - F.col("cost")).cast(schemas.MONEY))
    out = [
        *line_cols,
        "customer_id",
        "product_id",
        "quantity",
        "discount",
        "unit_price",
        "unit_cost",
        "revenue",
        "cost",
        "profit",
        "region",
        "segment",
    ]
    return priced.select(out)


# Reference SQL (DuckDB) for the fact, shared by the analyses' reference queries.
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in RAW_TX_COLUMNS)
FACT_CONDITION_SQL = f"{_NOT_NULL} AND NOT (revenue = 0 AND profit = 0)"
_MARGIN_SQL = rounded_ratio_sql("profit * 100", "revenue", 2, HALF_EVEN, num_scale=2, den_scale=2)

FACT_TRANSACTIONS_SQL = f"""
fact_latest AS (
  SELECT DISTINCT * FROM retail_transactions
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY order_id)
),
fact AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, discount,
         revenue, cost, profit, region, segment, ingested_at,
         {calendar_parts_sql('order_date', 'order_')},
         strftime(order_date, '%Y-%m') AS year_month,
         CAST({_MARGIN_SQL} AS DECIMAL(18,2)) AS profit_margin
  FROM fact_latest
  WHERE {FACT_CONDITION_SQL}
)"""

DIM_CUSTOMERS_SQL = """
dim_customers AS (
  SELECT DISTINCT customer_id, customer_name, region, segment, acquisition_date,
         strftime(acquisition_date, '%Y-%m') AS acquisition_month
  FROM retail_customers
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND region IS NOT NULL
    AND segment IS NOT NULL AND acquisition_date IS NOT NULL
)"""

DIM_PRODUCTS_SQL = """
dim_products AS (
  SELECT * FROM retail_products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND subcategory IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
)"""

BUILD_FACT_TRANSACTIONS_SQL = f"WITH {FACT_TRANSACTIONS_SQL} SELECT * FROM fact"
BUILD_DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_SQL} SELECT * FROM dim_customers"
BUILD_DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_SQL} SELECT * FROM dim_products"

ENRICH_CUSTOMERS_SQL = "SELECT *, strftime(acquisition_date, '%Y-%m') AS acquisition_month FROM retail_customers"

ADD_ORDER_CALENDAR_SQL = f"""
SELECT order_id, ingested_at, order_date, {calendar_parts_sql('order_date', 'order_')},
       strftime(order_date, '%Y-%m') AS year_month
FROM retail_transactions"""

ADD_PROFIT_MARGIN_SQL = f"""
SELECT order_id, ingested_at, revenue, profit, CAST({_MARGIN_SQL} AS DECIMAL(18,2)) AS profit_margin
FROM retail_transactions"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM retail_transactions WHERE {_NOT_NULL}"

DATE_DIMENSION_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
  UNION
  SELECT DISTINCT order_date FROM retail_transactions
  WHERE order_date IS NOT NULL AND (order_date < DATE '2021-01-01' OR order_date > DATE '2023-12-31')
)
SELECT date, {calendar_parts_sql('date')} FROM days"""

PRICE_TRANSACTIONS_SQL = """
WITH cust AS (SELECT DISTINCT customer_id, region, segment FROM retail_customers),
priced AS (
  SELECT t.order_id, t.ingested_at, t.customer_id, t.product_id, t.quantity, t.discount,
         p.unit_price, p.unit_cost,
         CAST(round_even(t.quantity * p.unit_price * (1 - t.discount), 2) AS DECIMAL(18,2)) AS revenue,
         CAST(round_even(t.quantity * p.unit_cost, 2) AS DECIMAL(18,2)) AS cost,
         c.region, c.segment
  FROM retail_transactions t
  JOIN retail_products p ON t.product_id = p.product_id
  JOIN cust c ON t.customer_id = c.customer_id
)
SELECT order_id, ingested_at, customer_id, product_id, quantity, discount, unit_price, unit_cost,
       revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS profit, region, segment
FROM priced"""

