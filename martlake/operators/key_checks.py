"""Checks of the keys that the star schema declares and no storage enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators.etl import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_TRANSACTIONS_SQL

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_dates": "date",
    "fact_transactions": "order_id",
}
#: Fact column and the dimension that must hold its values.
FOREIGN_KEYS = {"customer_id": "dim_customers", "product_id": "dim_products"}


def check_key(rows: DataFrame, column: str, dimension: DataFrame | None = None) -> DataFrame:
    """One row with the rows, violating rows, violating values and, for rows with revenue, the revenue of violating rows.

    Without a ``dimension`` each value must be present and unique, otherwise it must stand in the dimension's column
    of the same name. Rows are first counted per value, so a value on many rows is no burden to any task.
    """
    has_revenue = "revenue" in rows.columns
    revenue = F.sum("revenue") if has_revenue else F.lit(None)
    values = rows.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("times"), revenue.cast(schemas.MEASURE).alias("revenue")
    )
    if dimension is None:
        broken = F.col("value").isNull() | (F.col("times") > 1)
    else:
        known = dimension.select(F.col(column).alias("known")).distinct()
        values = values.join(known, F.col("value") == F.col("known"), "left")
        broken = F.col("known").isNull()
    at_risk = F.coalesce(F.sum(F.when(broken, F.col("revenue"))), F.lit(0)) if has_revenue else F.lit(None)
    return values.agg(
        F.coalesce(F.sum("times"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(broken, F.col("times"))), F.lit(0)).alias("violating_rows"),
        F.count_if(broken & F.col("value").isNotNull()).alias("violating_values"),
        at_risk.cast(schemas.MEASURE).alias("violating_revenue"),
    )


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared key of the four warehouse tables; no table is changed."""
    checks = [(name, column, "primary", None) for name, column in PRIMARY_KEYS.items()]
    checks += [("fact_transactions", column, "foreign", tables[name]) for column, name in FOREIGN_KEYS.items()]
    found = [
        check_key(tables[name], column, dimension).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("key_type"), "*"
        )
        for name, column, kind, dimension in checks
    ]
    return reduce(DataFrame.unionByName, found)


def _check_sql(table: str, column: str, kind: str, broken: str, revenue: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS key_type, count(*) AS row_count,
       count(*) FILTER ({broken}) AS violating_rows, count(DISTINCT {column}) FILTER ({broken}) AS violating_values,
       CAST({revenue} AS DECIMAL(38,2)) AS violating_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY {column}) AS copies FROM {table})"""


def _checks_sql() -> str:
    twice, at_risk = "{0} IS NULL OR copies > 1", "coalesce(sum(revenue) FILTER ({0}), 0)"
    parts = [
        _check_sql(t, c, "primary", twice.format(c), at_risk.format(twice.format(c)) if t.startswith("fact") else "NULL")
        for t, c in PRIMARY_KEYS.items()
    ]
    for column, dimension in FOREIGN_KEYS.items():
        broken = f"{column} IS NULL OR {column} NOT IN (SELECT {column} FROM {dimension})"
        parts.append(_check_sql("fact_transactions", column, "foreign", broken, at_risk.format(broken)))
    return "\nUNION ALL".join(parts)


CHECK_KEYS_SQL = f"""
WITH {FACT_TRANSACTIONS_SQL}, {DIM_CUSTOMERS_SQL}, {DIM_PRODUCTS_SQL},
fact_transactions AS (SELECT * FROM fact),
dim_dates AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
  UNION SELECT order_date FROM retail_transactions WHERE order_date IS NOT NULL
)
{_checks_sql()}"""
