"""Declared schemas of the raw tables and of the star-schema warehouse.

Nothing is inferred: every reader conforms its input to these types, so a
column that changes type upstream fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
DISCOUNT = T.DecimalType(5, 4)
MEASURE = T.DecimalType(38, 2)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("acquisition_date", T.DateType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
    ]
)

# The twelve columns of an order line as landed in CSV files; the feed adds ingested_at.
ORDER_LINE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount", DISCOUNT),
        T.StructField("revenue", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

RAW_TRANSACTIONS = T.StructType(
    ORDER_LINE.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    RAW_CUSTOMERS.fields + [T.StructField("acquisition_month", T.StringType())]
)

DIM_PRODUCTS = RAW_PRODUCTS

DIM_DATES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    RAW_TRANSACTIONS.fields
    + [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_quarter", T.IntegerType()),
        T.StructField("order_week", T.IntegerType()),
        T.StructField("order_day_of_week", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("profit_margin", MONEY),
    ]
)

RAW_TABLES = {
    "retail_customers": RAW_CUSTOMERS,
    "retail_products": RAW_PRODUCTS,
    "retail_transactions": RAW_TRANSACTIONS,
}

WAREHOUSE_TABLES = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_dates": DIM_DATES,
    "fact_transactions": FACT_TRANSACTIONS,
}

# Which raw table each warehouse table is built from (dim_dates reads order dates).
WAREHOUSE_SOURCES = {
    "dim_customers": "retail_customers",
    "dim_products": "retail_products",
    "dim_dates": "retail_transactions",
    "fact_transactions": "retail_transactions",
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
