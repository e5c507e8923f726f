"""Generated tables: shapes, ranges, weights, keys and layout independence."""

from pyspark.sql import functions as F

from conftest import rows_of
from martlake.operators import generate


def test_customers(spark):
    df = generate.generate_customers(spark, 100_000, seed=7)
    assert df.count() == 100_000
    assert df.select("customer_id").distinct().count() == 100_000
    assert df.first().customer_id.startswith("CUST")
    shares = {r[0]: r[1] / 100_000 for r in df.groupBy("region").count().collect()}
    assert set(shares) == set(generate.REGIONS)
    assert all(abs(s - 0.2) <= 0.01 for s in shares.values())
    seg = {r[0]: r[1] / 100_000 for r in df.groupBy("segment").count().collect()}
    for name, p in generate.SEGMENTS:
        assert abs(seg[name] - p) <= 0.01
    lo, hi = df.agg(F.min("acquisition_date"), F.max("acquisition_date")).first()
    assert str(lo) >= "2021-01-01" and str(hi) <= "2021-12-31"
    assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count() == 0


def test_products(spark):
    df = generate.generate_products(spark, 100_000, seed=7)
    shares = {r[0]: r[1] / 100_000 for r in df.groupBy("category").count().collect()}
    assert all(abs(s - 0.2) <= 0.01 for s in shares.values())
    pairs = {(c, s) for c, subs in generate.CATEGORIES for s in subs}
    assert {tuple(r) for r in df.select("category", "subcategory").distinct().collect()} <= pairs
    bad = df.where(
        (F.col("unit_price") < 5)
        | (F.col("unit_price") > 2000)
        | (F.col("unit_cost") < F.col("unit_price") * 0.4 - 0.01)
        | (F.col("unit_cost") > F.col("unit_price") * 0.7 + 0.01)
        | ~F.col("product_name").endswith(F.concat(F.lit("_Product_"), F.regexp_extract("product_id", "([0-9]+)$", 1).cast("int").cast("string")))
    )
    assert bad.count() == 0


def test_transactions_are_priced_and_layout_independent(spark):
    cust = generate.generate_customers(spark, 2_000, seed=3)
    prod = generate.generate_products(spark, 300, seed=3)
    tx = generate.generate_transactions(cust, prod, 100_000, seed=3)
    assert tx.count() == 100_000
    shares = {str(r[0]): r[1] / 100_000 for r in tx.groupBy("discount").count().collect()}
    for value, p in generate.DISCOUNTS:
        assert abs(shares[value + "00"] - p) <= 0.01
    priced = tx.join(prod.select("product_id", F.col("unit_cost").alias("uc")), "product_id")
    wrong = priced.where(
        (F.col("revenue") != F.bround(F.col("quantity") * F.col("unit_price") * (1 - F.col("discount")), 2))
        | (F.col("cost") != F.bround(F.col("quantity") * F.col("uc"), 2))
        | (F.col("profit") != F.col("revenue") - F.col("cost"))
    )
    assert wrong.count() == 0
    assert tx.join(cust, "customer_id", "left_anti").count() == 0
    lo, hi = tx.agg(F.min("order_date"), F.max("order_date")).first()
    assert str(lo) >= "2021-01-01" and str(hi) <= "2023-12-30"
    # Same rows whatever the partitioning of the inputs.
    again = generate.generate_transactions(cust.repartition(7), prod.repartition(3), 100_000, seed=3)
    assert rows_of(again.where(F.col("order_id") < "ORD002000")) == rows_of(tx.where(F.col("order_id") < "ORD002000"))
