"""What moved a category's revenue from one year to the next.

The change of every product sold in both years is split in three steps: first only its
quantity changes, then its list prices, then its discounts. Products that came, went or
were given away have no such split; their whole change is the effect of the assortment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import money, money_sum, round_quotient, round_quotient_sql, unscaled
from martlake.operators.etl import DIM_PRODUCTS_SQL, FACT_TRANSACTIONS_SQL


def revenue_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and year after a year with sales: both years' revenue and the four effects between them.

    ``previous_revenue`` and the effects add up to ``revenue``. A product that continues has a
    quantity and a list value above zero in both years.
    """
    yearly = fact.groupBy("product_id", "order_year").agg(
        F.sum("quantity").alias("quantity"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("listed"),
        money_sum("revenue").alias("revenue"),
    )
    sold = yearly.join(products.select("product_id", "category"), "product_id")
    # Each year's sums count for that year and, as the year before, for the next one.
    sides = sold.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "order_year", F.col("order_year") + F.col("later")
    )

    def side(column: str, later: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(column))), F.lit(0))

    pairs = sides.groupBy("category", "product_id", "order_year").agg(
        *(side(c, 1).alias(f"{c}_before") for c in ("quantity", "listed")),
        *(side(c, 0).alias(f"{c}_now") for c in ("quantity", "listed")),
        money(side("revenue", 1)).alias("before"),
        money(side("revenue", 0)).alias("now"),
        F.max(F.col("later") == 1).alias("sold_before"),
        F.max(F.col("later") == 0).alias("sold_now"),
    )
    continues = F.least("quantity_before", "quantity_now") > 0
    continues = continues & (F.least("listed_before", "listed_now") > 0)
    cents = unscaled("before", 2)
    at_old_prices = round_quotient(F.col("quantity_now") * cents, "quantity_before", 2)
    at_old_discounts = round_quotient(unscaled("listed_now", 2) * cents, unscaled("listed_before", 2), 2)
    steps = pairs.withColumns({"_a": F.when(continues, at_old_prices), "_b": F.when(continues, at_old_discounts)})

    def effect(change: Column) -> Column:
        return money(F.coalesce(F.sum(change), F.lit(0)))

    return (
        steps.groupBy("category", "order_year")
        .agg(
            money_sum("before").alias("previous_revenue"),
            effect(F.col("_a") - F.col("before")).alias("volume_effect"),
            effect(F.col("_b") - F.col("_a")).alias("price_effect"),
            effect(F.col("now") - F.col("_b")).alias("discount_effect"),
            effect(F.when(F.col("_a").isNull(), F.col("now") - F.col("before"))).alias("assortment_effect"),
            money_sum("now").alias("revenue"),
            F.max("sold_before").alias("sold_before"),
            F.max("sold_now").alias("sold_now"),
        )
        .where("sold_before AND sold_now")
        .drop("sold_before", "sold_now")
    )


REVENUE_BRIDGE_SQL = f"""
WITH {FACT_TRANSACTIONS_SQL}, {DIM_PRODUCTS_SQL},
sold AS (
  SELECT category, product_id, order_year AS y, sum(quantity) AS q, CAST(100 * sum(quantity * f.unit_price) AS HUGEINT) AS g,
         CAST(100 * sum(revenue) AS HUGEINT) AS r
  FROM fact f JOIN dim_products USING (product_id) GROUP BY ALL
),
years AS (SELECT DISTINCT category, y FROM sold WHERE (category, y - 1) IN (SELECT (category, y) FROM sold)),
both_years AS (
  SELECT years.category, years.y, coalesce(a.r, 0) AS r0, coalesce(b.r, 0) AS r1,
         coalesce(a.q > 0 AND a.g > 0 AND b.q > 0 AND b.g > 0, false) AS continues,
         CASE WHEN continues THEN {round_quotient_sql("b.q * a.r", "a.q")} END AS qa,
         CASE WHEN continues THEN {round_quotient_sql("b.g * a.r", "a.g")} END AS gb
  FROM years JOIN (SELECT DISTINCT category, product_id FROM sold) p USING (category)
  LEFT JOIN sold a ON a.product_id = p.product_id AND a.y = years.y - 1
  LEFT JOIN sold b ON b.product_id = p.product_id AND b.y = years.y
)
SELECT category, y AS order_year, CAST(sum(r0) / 100 AS DECIMAL(38,2)) AS previous_revenue,
       CAST(coalesce(sum(qa - r0), 0) / 100 AS DECIMAL(38,2)) AS volume_effect,
       CAST(coalesce(sum(gb - qa), 0) / 100 AS DECIMAL(38,2)) AS price_effect,
       CAST(coalesce(sum(r1 - gb), 0) / 100 AS DECIMAL(38,2)) AS discount_effect,
       CAST(coalesce(sum(r1 - r0) FILTER (NOT continues), 0) / 100 AS DECIMAL(38,2)) AS assortment_effect,
       CAST(sum(r1) / 100 AS DECIMAL(38,2)) AS revenue
FROM both_years GROUP BY ALL"""
