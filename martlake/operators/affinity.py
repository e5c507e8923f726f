"""Products that the same customers buy.

Only products with enough buyers can be part of a frequent pair, so the others are
dropped before any pair is formed. A customer's remaining products are cut into
blocks of bounded size, and each pair of blocks is a row of its own: a buyer of
almost every product is worked on by many tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.etl import FACT_TRANSACTIONS_SQL
from martlake.session import checkpointed, sent_if_few

#: Products in a block; a pair of blocks forms at most the square of it.
BLOCK = 200


def product_pairs(purchases: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``both_buyers`` of all pairs among distinct (customer_id, product_id) rows."""
    baskets = purchases.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    numbers = F.sequence(F.lit(0), F.floor((F.size("basket") - 1) / BLOCK).cast("int"))
    block_pairs = (
        baskets.where(F.size("basket") > 1)
        .withColumn("i", F.explode(numbers))
        .withColumn("j", F.explode(F.filter(numbers, lambda j: j >= F.col("i"))))
        .select(
            F.slice("basket", F.col("i") * BLOCK + 1, F.lit(BLOCK)).alias("left"),
            F.slice("basket", F.col("j") * BLOCK + 1, F.lit(BLOCK)).alias("right"),
        )
        .repartition(F.xxhash64("left", "right"))
    )
    pairs = block_pairs.select(F.explode("left").alias("first"), "right").select("first", F.explode("right").alias("second"))
    # Baskets are sorted, so each pair of products comes in this order once for each buyer.
    return pairs.where(F.col("first") < F.col("second")).groupBy("first", "second").agg(F.count(F.lit(1)).alias("both_buyers"))


def product_affinity(fact: DataFrame, min_support: float = 0.001, distinct: bool = False) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of all customers buy, with confidence and lift.

    ``distinct`` says that ``fact`` is stored and has each product of a customer once.
    """
    purchases = fact if distinct else checkpointed(fact.select("customer_id", "product_id").distinct())
    customers = purchases.agg(F.count_distinct("customer_id")).first()[0]
    enough = Decimal(str(min_support)) * customers
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= F.lit(enough))
    frequent = sent_if_few(checkpointed(buyers))  # few however many customers there are, as each buys only so much
    pairs = product_pairs(purchases.join(frequent.select(F.col("product_id").alias("_known")), F.col("product_id") == F.col("_known"), "left_semi"))
    pairs = pairs.where(F.col("both_buyers") >= F.lit(enough))
    both_ways = pairs.select(
        F.explode(F.array(F.struct(F.col("first").alias("product_id"), F.col("second").alias("also_bought")),
                          F.struct(F.col("second").alias("product_id"), F.col("first").alias("also_bought")))).alias("pair"),
        "both_buyers",
    ).select("pair.*", "both_buyers")
    others = frequent.select(F.col("product_id").alias("also_bought"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("both_buyers") / F.col("buyers")
    lift = (F.col("both_buyers") * customers) / (F.col("buyers") * F.col("other_buyers"))  # the same both ways
    return (
        both_ways.join(frequent, "product_id")
        .join(others, "also_bought")
        .select("product_id", "also_bought", "buyers", "both_buyers", confidence.alias("confidence"), lift.alias("lift"))
    )


PRODUCT_AFFINITY_SQL = f"""
WITH {FACT_TRANSACTIONS_SQL},
bought AS (SELECT DISTINCT customer_id, product_id FROM fact),
totals AS (SELECT count(DISTINCT customer_id) AS customers FROM fact),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS also_bought, count(*) AS both_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT p.product_id, p.also_bought, x.buyers, p.both_buyers, p.both_buyers / x.buyers AS confidence,
       (p.both_buyers * customers) / (x.buyers * y.buyers) AS lift
FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.also_bought, totals
WHERE p.both_buyers * 1000 >= customers"""
