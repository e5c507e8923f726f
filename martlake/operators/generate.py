"""Seeded stand-in tables, generated on the executors.

Every random draw is a hash of ``(seed, purpose, row number)``, so the same
size and seed give the same rows on any cluster layout and partition count;
nothing is generated on the driver. Transactions draw a customer and a
product by position among the distinct ids of the input tables; positions
are assigned by a distributed dense index (range partitioning plus
per-partition offsets), never by collecting ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators.etl import price_transactions
from martlake.session import checkpoint_root

# Regions, and segments with their probabilities, of the generated customers.
REGIONS = ("North", "South", "East", "West", "Central")
SEGMENTS = (("Consumer", 0.5), ("Corporate", 0.3), ("Home Office", 0.2))

# The product hierarchy: each category with its four subcategories.
CATEGORIES = (
    ("Electronics", ("Phones", "Laptops", "Tablets", "Accessories")),
    ("Furniture", ("Chairs", "Tables", "Storage", "Bookcases")),
    ("Office Supplies", ("Paper", "Binders", "Pens", "Labels")),
    ("Clothing", ("Shirts", "Pants", "Shoes", "Accessories")),
    ("Food & Beverage", ("Snacks", "Beverages", "Meals", "Condiments")),
)

# Discount levels of generated order lines with their probabilities.
DISCOUNTS = (("0.00", 0.5), ("0.05", 0.15), ("0.10", 0.15), ("0.15", 0.1), ("0.20", 0.1))

PRICE_RANGE = (5.0, 2000.0)
COST_SHARE_RANGE = (0.4, 0.7)
ACQUISITION_START = "2021-01-01"
ACQUISITION_DAYS = 365
ORDER_START = "2021-01-01"
ORDER_DAYS = 1094  # 2021-01-01 .. 2023-12-30
MAX_QUANTITY = 9

_UNIT = float(2**53)


def _draw(seed: int, purpose: str, row: Column) -> Column:
    """A stable 64-bit hash of (seed, purpose, row)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), row)


def uniform(seed: int, purpose: str, row: Column) -> Column:
    """A double in [0, 1) from the hash of (seed, purpose, row)."""
    return F.pmod(_draw(seed, purpose, row), F.lit(2**53)).cast("double") / F.lit(_UNIT)


def integer_below(seed: int, purpose: str, row: Column, k: int) -> Column:
    """An integer in [0, k) from the hash of (seed, purpose, row)."""
    return F.pmod(_draw(seed, purpose, row), F.lit(int(k)))


def weighted_choice(u: Column, choices) -> Column:
    """The first choice whose cumulative probability exceeds ``u``."""
    acc, expr = 0.0, None
    for value, p in choices[:-1]:
        acc += p
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def generate_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    i = F.col("id")
    rows = spark.range(1, int(n) + 1)
    region = F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (integer_below(seed, "region", i, 5) + 1).cast("int"))
    return rows.select(
        F.format_string("CUST%05d", i).alias("customer_id"),
        F.concat(F.lit("Customer_"), i.cast("string")).alias("customer_name"),
        region.alias("region"),
        weighted_choice(uniform(seed, "segment", i), SEGMENTS).alias("segment"),
        F.date_add(F.lit(ACQUISITION_START).cast("date"), integer_below(seed, "acquired", i, ACQUISITION_DAYS).cast("int"))
        .alias("acquisition_date"),
    )


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    i = F.col("id")
    rows = spark.range(1, int(n) + 1)
    cat_idx = (integer_below(seed, "category", i, len(CATEGORIES)) + 1).cast("int")
    sub_idx = (integer_below(seed, "subcategory", i, 4) + 1).cast("int")
    names = F.array(*[F.lit(c) for c, _ in CATEGORIES])
    subs = F.array(*[F.array(*[F.lit(s) for s in subs]) for _, subs in CATEGORIES])
    lo, hi = PRICE_RANGE
    price = F.bround(F.lit(lo) + uniform(seed, "price", i) * F.lit(hi - lo), 2).cast(schemas.MONEY)
    clo, chi = COST_SHARE_RANGE
    share = F.lit(clo) + uniform(seed, "cost", i) * F.lit(chi - clo)
    out = rows.select(
        i,
        F.format_string("PROD%04d", i).alias("product_id"),
        F.element_at(names, cat_idx).alias("category"),
        F.element_at(F.element_at(subs, cat_idx), sub_idx).alias("subcategory"),
        price.alias("unit_price"),
        share.alias("_share"),
    )
    return out.select(
        "product_id",
        F.concat(F.col("subcategory"), F.lit("_Product_"), i.cast("string")).alias("product_name"),
        "category",
        "subcategory",
        "unit_price",
        F.bround(F.col("unit_price").cast("double") * F.col("_share"), 2).cast(schemas.MONEY).alias("unit_cost"),
    )


def dense_index(df: DataFrame, key: str, index: str = "idx") -> DataFrame:
    """Distinct ``key`` values numbered 0..n-1 in key order, computed in parallel.

    Keys are range-partitioned and sorted; each partition's offset is the
    row count of the partitions before it (one small row per partition).
    The numbered keys are checkpointed first so both uses see the same rows.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(key).sortWithinPartitions(key)
    local = ordered.select(
        key,
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() % F.lit(2**33)).alias("_pos"),
    ).checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: small by construction.
    return local.join(F.broadcast(offsets), "_pid").select(key, (F.col("_offset") + F.col("_pos")).alias(index))


def generate_transactions(
    customers: DataFrame, products: DataFrame, n: int = 50_000, seed: int = 42
) -> DataFrame:
    """Seeded priced order lines drawing customers and products uniformly by id."""
    spark = customers.sparkSession
    cust_ids = dense_index(customers, "customer_id", "_c")
    prod_ids = dense_index(products, "product_id", "_p")
    n_cust, n_prod = cust_ids.count(), prod_ids.count()
    if n_cust == 0 or n_prod == 0:
        raise ValueError("cannot generate order lines without customers and products")
    i = F.col("id")
    lines = spark.range(1, int(n) + 1).select(
        F.format_string("ORD%06d", i).alias("order_id"),
        F.date_add(F.lit(ORDER_START).cast("date"), integer_below(seed, "order_date", i, ORDER_DAYS).cast("int"))
        .alias("order_date"),
        integer_below(seed, "customer", i, n_cust).alias("_c"),
        integer_below(seed, "product", i, n_prod).alias("_p"),
        (integer_below(seed, "quantity", i, MAX_QUANTITY) + 1).cast("int").alias("quantity"),
        weighted_choice(uniform(seed, "discount", i), DISCOUNTS).cast(schemas.DISCOUNT).alias("discount"),
    )
    lines = lines.join(cust_ids, "_c").join(prod_ids, "_p").drop("_c", "_p")
    priced = price_transactions(lines, customers, products)
    return priced.select(schemas.column_names(schemas.ORDER_LINE))
