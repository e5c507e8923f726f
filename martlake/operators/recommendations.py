"""Products to offer to each customer.

The first ``k`` offers of a customer can only come from the front of a sorted list: of any
``k`` + n products in order, at most the n that the customer owns are left out. So every
owned product contributes that many of its links, and the bestsellers as many of theirs.

Most customers need only the first ``FRONT`` bestsellers and the products with links. Every
task holds these, so such customers are dealt out once and finished where they are. The few
who own almost all of them choose from all products.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import round_quotient
from martlake.operators.affinity import PRODUCT_AFFINITY_SQL, product_affinity
from martlake.operators.etl import FACT_TRANSACTIONS_SQL
from martlake.session import checkpointed, sent_if_few

#: Shares of up to a million million buyers differ if they are scaled by this and rounded.
EXACT = Decimal(10**24)
#: Bestsellers that every task holds.
FRONT = 1000
#: Candidates that one task ranks, at most about.
CANDIDATES = 1_000_000


def by_buyers() -> list[Column]:
    return [F.col("buyers").desc(), F.col("product_id")]


def sorted_links(affinity: DataFrame, buyers: DataFrame) -> DataFrame:
    """For each product with links, ``because_of``, all of them in the order in which they are offered."""
    link = F.struct(
        (-round_quotient(F.col("both_buyers").cast("decimal(38,0)") * F.lit(EXACT), "buyers")).alias("order"),
        (-F.col("offer_buyers")).alias("fewer"),
        F.col("also_bought").alias("offer"),
        F.col("confidence"),
    )
    offer_buyers = buyers.select(F.col("product_id").alias("also_bought"), F.col("buyers").alias("offer_buyers"))
    links = affinity.join(offer_buyers, "also_bought").groupBy("product_id")
    # Joined by a copy of the key, so that the buyers of a very popular product can be split over tasks.
    return links.agg(F.max("product_id").alias("because_of"), F.sort_array(F.collect_list(link)).alias("links")).drop("product_id")


def bestsellers(buyers: DataFrame, number: int) -> DataFrame:
    return buyers.orderBy(*by_buyers()).limit(number).withColumn("place", F.row_number().over(Window.orderBy(*by_buyers())))


def first_offers(purchases: DataFrame, reach: DataFrame, links: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """The first ``k`` offers for each customer.

    ``reach``, also in every row of ``purchases``, says how far down the lists a customer may have to go.
    """
    linked = (
        purchases.where(F.col("customer_id").isNotNull())
        .join(links, F.col("product_id") == F.col("because_of"))
        .select("customer_id", "because_of", F.explode(F.slice("links", F.lit(1), F.col("reach"))).alias("link"))
        .select(
            "customer_id",
            F.col("link.offer").alias("product_id"),
            (-F.col("link.fewer")).alias("buyers"),
            F.struct("link.order", "because_of", "link.confidence").alias("reason"),
            F.lit(False).alias("owned"),
        )
    )
    no_reason = F.lit(None).cast(linked.schema["reason"].dataType).alias("reason")
    popular = reach.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("place")).join(best, "place")
    popular = popular.select("customer_id", "product_id", "buyers", no_reason, F.lit(False).alias("owned"))
    owned = purchases.select("customer_id", "product_id", F.lit(0).cast("long").alias("buyers"), no_reason, F.lit(True).alias("owned"))

    offers = (
        linked.unionByName(popular)
        .unionByName(owned)
        .groupBy("customer_id", "product_id")
        .agg(F.max("buyers").alias("buyers"), F.min("reason").alias("reason"), F.max("owned").alias("owned"))
        .where(~F.col("owned"))
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.col("reason.order").asc_nulls_last(), *by_buyers())
    return (
        offers.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "reason.confidence", "reason.because_of")
    )


def product_recommendations(fact: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` products for each customer that they have not bought yet.

    Products come in order of the highest confidence with which something the customer owns
    leads to them, named in ``because_of``; then, also where nothing does, by number of buyers.
    """
    purchases = checkpointed(fact.select("customer_id", "product_id").distinct())
    buyers = checkpointed(purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    links = checkpointed(sorted_links(product_affinity(purchases, distinct=True), buyers))
    links = sent_if_few(links, links.agg(F.sum(F.size("links"))).first()[0] or 0)
    front = F.broadcast(checkpointed(bestsellers(buyers, FRONT)))

    known = checkpointed(front.select(F.col("product_id").alias("known")).union(links.select("because_of")).distinct())
    known = sent_if_few(known).withColumn("is_known", F.lit(True))
    marked = purchases.join(known, F.col("product_id").eqNullSafe(F.col("known")), "left")
    reach = checkpointed(marked.groupBy("customer_id").agg((F.count("is_known") + k).cast("int").alias("reach")))

    most = reach.where(F.col("reach") <= FRONT)
    candidates = most.agg(F.sum(F.col("reach").cast("long") * (F.col("reach") - k + 1))).first()[0] or 0
    parts = 1 + candidates // CANDIDATES
    held = marked.where("is_known").select("customer_id", "product_id").repartition(parts, "customer_id")
    held = held.withColumn("reach", (F.count(F.lit(1)).over(Window.partitionBy("customer_id")) + k).cast("int"))
    offers = first_offers(held.where(F.col("reach") <= FRONT), most.repartition(parts, "customer_id"), links, front, k)

    others = checkpointed(reach.where(F.col("reach") > FRONT).select(F.col("customer_id").alias("other")))
    if others.isEmpty():
        return offers
    theirs = purchases.join(sent_if_few(others), F.col("customer_id").eqNullSafe(F.col("other")), "left_semi")
    theirs = checkpointed(theirs)
    reach = checkpointed(theirs.groupBy("customer_id").agg((F.count(F.lit(1)) + k).cast("int").alias("reach")))
    longest = reach.agg(F.max("reach")).first()[0]
    theirs = theirs.join(reach.withColumnRenamed("customer_id", "other"), F.col("customer_id").eqNullSafe(F.col("other")))
    return offers.unionByName(first_offers(theirs, reach, links, bestsellers(buyers, longest), k))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {FACT_TRANSACTIONS_SQL},
links AS ({PRODUCT_AFFINITY_SQL}),
bought AS (SELECT DISTINCT customer_id, product_id FROM fact),
products AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
reasons AS (
  SELECT customer_id, also_bought AS product_id, confidence, product_id AS because_of
  FROM bought JOIN links USING (product_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id, also_bought ORDER BY confidence DESC, because_of) = 1
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC NULLS LAST, buyers DESC, product_id) AS INTEGER) AS rank,
       product_id, confidence, because_of
FROM (SELECT DISTINCT customer_id FROM bought) CROSS JOIN products
ANTI JOIN bought USING (customer_id, product_id)
LEFT JOIN reasons USING (customer_id, product_id)
QUALIFY rank <= 10"""
