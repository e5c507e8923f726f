"""Data-quality reports over the raw feed and the warehouse.

The feed resends rows, corrects orders later, arrives late, misspells labels
and references unknown customers and products. These reports find each case.
Joins against the customer export, which grows with the data, are made on
de-duplicated key sets, so the heavy wholesale account never makes one join
partition large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.labels import normal_form
from martlake.functions.numeric import HALF_UP, rounded_ratio, rounded_ratio_sql
from martlake.operators.etl import (
    DIM_CUSTOMERS_SQL,
    FACT_TRANSACTIONS_SQL,
    RAW_TX_COLUMNS,
    latest_deliveries,
)


def deliveries(transactions: DataFrame) -> DataFrame:
    """Distinct rows of the feed: an exact resend counts once."""
    return transactions.select(RAW_TX_COLUMNS).distinct()


def orphan_transactions(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Deliveries whose non-NULL customer or whose product is missing from the export or catalog."""
    rows = transactions.select("order_id", "ingested_at", "customer_id", "product_id")
    lost = {}
    for key, known in (("customer_id", customers), ("product_id", products)):
        ids = rows.select(key).where(F.col(key).isNotNull()).distinct()
        # Few ids are lost. A copy of the key gives the row-level join exchanges of its own on
        # both sides, so that adaptive execution can split a very common buyer or product.
        missing = ids.join(known.select(key).distinct(), key, "left_anti").groupBy(key)
        lost[key] = missing.agg(F.max(key).alias(f"_{key}")).drop(key)
    flagged = rows
    for key, missing in lost.items():
        flagged = flagged.join(missing, F.col(key) == F.col(f"_{key}"), "left")
    no_customer, no_product = F.col("_customer_id").isNotNull(), F.col("_product_id").isNotNull()
    missing = (
        F.when(no_customer & no_product, F.lit("both"))
        .when(no_customer, F.lit("customer"))
        .otherwise(F.lit("product"))
    )
    orphans = flagged.where(no_customer | no_product)
    return orphans.select("order_id", "ingested_at", "customer_id", "product_id", missing.alias("missing")).distinct()


def duplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Order ids delivered more than once: row count, distinct versions, first and last
    delivery, and whether any two rows differ beyond ``ingested_at``."""
    # Dealt out by order once, the rows need no further exchange for either grouping.
    copies = transactions.repartition("order_id").groupBy(*RAW_TX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    content = [c for c in RAW_TX_COLUMNS if c not in ("order_id", "ingested_at")]
    g = copies.groupBy("order_id").agg(
        F.sum("copies").alias("deliveries"),
        # Rows equal in (order_id, ingested_at) are copies: distinct rows are versions.
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct(F.struct(*content)).alias("_contents"),
    )
    return g.where(F.col("deliveries") > 1).select(
        "order_id",
        "deliveries",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        (F.col("_contents") > 1).alias("corrected"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table: one pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        counted = df.agg(*aggs)
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        long = counted.selectExpr(
            f"'{name}' AS table_name", "_rows AS row_count", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)"
        )
        parts.append(long.select("table_name", "column_name", "row_count", F.col("null_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_reason() -> F.Column:
    """Why the load drops a current delivery: its first NULL column, else zero revenue and profit."""
    checks = [(F.col(c).isNull(), f"null {c}") for c in RAW_TX_COLUMNS if c != "ingested_at"]
    checks.append(((F.col("revenue") == 0) & (F.col("profit") == 0), "zero revenue and profit"))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        reason = reason.when(cond, F.lit(text))
    return reason


def load_rejects(transactions: DataFrame) -> DataFrame:
    """Orders whose latest delivery the fact drops, with the reason."""
    current = latest_deliveries(transactions.select(RAW_TX_COLUMNS))
    r = current.select("order_id", "ingested_at", reject_reason().alias("reason"))
    return r.where(F.col("reason").isNotNull())


def late_arrivals(transactions: DataFrame, max_days: int = 7) -> DataFrame:
    """Distinct deliveries that arrived more than ``max_days`` after their order date."""
    d = transactions.select("order_id", "order_date", "ingested_at").where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    return (
        d.withColumn("days_late", late)
        .where(F.col("days_late") > F.lit(max_days))
        .distinct()
    )


def label_variants(tables: dict[str, DataFrame], columns=("region", "segment")) -> DataFrame:
    """Labels stored in more than one spelling that differ only in case or surrounding
    white space, with how many rows hold each spelling."""
    parts = []
    for name, df in tables.items():
        for c in columns:
            parts.append(
                df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("variant"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "variant", "rows")
            )
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    labels = labels.withColumn("normal_form", normal_form("variant"))
    spellings = labels.groupBy("table_name", "column_name", "normal_form").agg(
        F.count(F.lit(1)).alias("_spellings")
    )
    return (
        labels.join(spellings, ["table_name", "column_name", "normal_form"])
        .where(F.col("_spellings") > 1)
        .select("table_name", "column_name", "variant", "normal_form", "rows")
        .orderBy("table_name", "column_name", "normal_form", "variant")
    )


def pricing_mismatches(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Current order lines whose charged price, revenue or cost disagree with the catalog."""
    current = latest_deliveries(transactions.select(RAW_TX_COLUMNS))
    cat = products.select("product_id", F.col("unit_price").alias("catalog_price"), "unit_cost")
    j = current.join(cat, "product_id")
    exp_rev = F.bround(F.col("quantity") * F.col("catalog_price") * (F.lit(1) - F.col("discount")), 2)
    exp_cost = F.bround(F.col("quantity") * F.col("unit_cost"), 2)
    j = j.withColumns(
        {"expected_revenue": exp_rev.cast("decimal(18,2)"), "expected_cost": exp_cost.cast("decimal(18,2)")}
    )

    def differs(a: str, b: str) -> F.Column:
        return F.coalesce(F.col(a) != F.col(b), F.lit(False))

    bad = differs("unit_price", "catalog_price") | differs("revenue", "expected_revenue") | differs(
        "cost", "expected_cost"
    )
    return j.where(bad).select(
        "order_id", "product_id", "unit_price", "catalog_price", "revenue", "expected_revenue", "cost", "expected_cost"
    )


def acquisition_after_first_order(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Dimension customers whose first fact order predates their acquisition date."""
    first = fact.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    j = customers.select("customer_id", "acquisition_date").join(first, "customer_id")
    return (
        j.where(F.col("first_order") < F.col("acquisition_date"))
        .select("customer_id", "acquisition_date", "first_order",
                F.datediff("acquisition_date", "first_order").alias("days_early"))
    )


def customers_without_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Dimension customers with no fact row."""
    buyers = fact.select("customer_id").distinct()
    cols = ["customer_id", "customer_name", "region", "segment", "acquisition_date"]
    return customers.select(cols).join(buyers, "customer_id", "left_anti")


def fact_dimension_label_mismatch(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Region/segment combinations where the order lines' copies differ from the
    customer dimension, compared exactly."""
    per = fact.groupBy("customer_id", "region", "segment").agg(F.count(F.lit(1)).alias("lines"))
    dim = customers.select(
        "customer_id", F.col("region").alias("dim_region"), F.col("segment").alias("dim_segment")
    )
    j = per.join(dim, "customer_id").where(
        (F.col("region") != F.col("dim_region")) | (F.col("segment") != F.col("dim_segment"))
    )
    g = j.groupBy(
        F.col("region").alias("fact_region"), "dim_region", F.col("segment").alias("fact_segment"), "dim_segment"
    ).agg(F.sum("lines").alias("lines"), F.count_distinct("customer_id").alias("customers"))
    return g.orderBy("fact_region", "dim_region", "fact_segment", "dim_segment")


# ---- reference SQL (DuckDB) ----

ORPHAN_TRANSACTIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, ingested_at, customer_id, product_id FROM retail_transactions),
f AS (
  SELECT d.*,
         d.customer_id IS NOT NULL AND d.customer_id NOT IN (SELECT customer_id FROM retail_customers) AS c_lost,
         d.product_id NOT IN (SELECT product_id FROM retail_products) AS p_lost
  FROM d
)
SELECT order_id, ingested_at, customer_id, product_id,
       CASE WHEN c_lost AND p_lost THEN 'both' WHEN c_lost THEN 'customer' ELSE 'product' END AS missing
FROM f WHERE c_lost OR p_lost"""

DUPLICATE_DELIVERIES_SQL = """
SELECT order_id, count(*) AS deliveries, count(DISTINCT ingested_at) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (order_date, customer_id, product_id, quantity, unit_price, discount, revenue, cost,
                       profit, region, segment)) > 1 AS corrected
FROM retail_transactions GROUP BY order_id HAVING count(*) > 1"""

LOAD_REJECTS_SQL = """
WITH cur AS (
  SELECT DISTINCT * FROM retail_transactions
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY order_id)
)
SELECT order_id, ingested_at,
       CASE WHEN order_id IS NULL THEN 'null order_id' WHEN order_date IS NULL THEN 'null order_date'
            WHEN customer_id IS NULL THEN 'null customer_id' WHEN product_id IS NULL THEN 'null product_id'
            WHEN quantity IS NULL THEN 'null quantity' WHEN unit_price IS NULL THEN 'null unit_price'
            WHEN discount IS NULL THEN 'null discount' WHEN revenue IS NULL THEN 'null revenue'
            WHEN cost IS NULL THEN 'null cost' WHEN profit IS NULL THEN 'null profit'
            WHEN region IS NULL THEN 'null region' WHEN segment IS NULL THEN 'null segment'
            WHEN revenue = 0 AND profit = 0 THEN 'zero revenue and profit' END AS reason
FROM cur WHERE reason IS NOT NULL"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT order_id, order_date, ingested_at, CAST(CAST(ingested_at AS DATE) - order_date AS INTEGER) AS days_late
FROM retail_transactions
WHERE order_date IS NOT NULL AND CAST(ingested_at AS DATE) - order_date > 7"""

LABEL_VARIANTS_SQL = """
WITH labels AS (
  SELECT 'retail_customers' AS table_name, 'region' AS column_name, region AS variant FROM retail_customers
  UNION ALL SELECT 'retail_customers', 'segment', segment FROM retail_customers
  UNION ALL SELECT 'retail_transactions', 'region', region FROM retail_transactions
  UNION ALL SELECT 'retail_transactions', 'segment', segment FROM retail_transactions
),
counted AS (
  SELECT table_name, column_name, variant, lower(trim(variant)) AS normal_form, count(*) AS rows
  FROM labels WHERE variant IS NOT NULL GROUP BY 1, 2, 3
)
SELECT table_name, column_name, variant, normal_form, rows FROM counted
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, normal_form) > 1"""

PRICING_MISMATCHES_SQL = """
WITH cur AS (
  SELECT DISTINCT * FROM retail_transactions
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY order_id)
),
j AS (
  SELECT c.order_id, c.product_id, c.unit_price, p.unit_price AS catalog_price, c.revenue,
         CAST(round_even(c.quantity * p.unit_price * (1 - c.discount), 2) AS DECIMAL(18,2)) AS expected_revenue,
         c.cost, CAST(round_even(c.quantity * p.unit_cost, 2) AS DECIMAL(18,2)) AS expected_cost
  FROM cur c JOIN retail_products p USING (product_id)
)
SELECT * FROM j
WHERE coalesce(unit_price <> catalog_price, false) OR coalesce(revenue <> expected_revenue, false)
   OR coalesce(cost <> expected_cost, false)"""

ACQUISITION_AFTER_FIRST_ORDER_SQL = f"""WITH {FACT_TRANSACTIONS_SQL}, {DIM_CUSTOMERS_SQL},
first AS (SELECT customer_id, min(order_date) AS first_order FROM fact GROUP BY customer_id)
SELECT d.customer_id, d.acquisition_date, f.first_order,
       CAST(d.acquisition_date - f.first_order AS INTEGER) AS days_early
FROM dim_customers d JOIN first f USING (customer_id) WHERE f.first_order < d.acquisition_date"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""WITH {FACT_TRANSACTIONS_SQL}, {DIM_CUSTOMERS_SQL}
SELECT customer_id, customer_name, region, segment, acquisition_date FROM dim_customers
WHERE customer_id NOT IN (SELECT customer_id FROM fact)"""

FACT_DIMENSION_LABEL_MISMATCH_SQL = f"""WITH {FACT_TRANSACTIONS_SQL}, {DIM_CUSTOMERS_SQL}
SELECT f.region AS fact_region, d.region AS dim_region, f.segment AS fact_segment, d.segment AS dim_segment,
       count(*) AS lines, count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN dim_customers d USING (customer_id)
WHERE f.region <> d.region OR f.segment <> d.segment
GROUP BY 1, 2, 3, 4"""

NULL_PROFILE_COLUMNS = {
    "retail_customers": ["customer_id", "customer_name", "region", "segment", "acquisition_date"],
    "retail_products": ["product_id", "product_name", "category", "subcategory", "unit_price", "unit_cost"],
    "retail_transactions": RAW_TX_COLUMNS,
    "transaction_csv_lines": ["file_name", "line_no", "line"],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in NULL_PROFILE_COLUMNS.items()
    for c in cols
)


def correction_impact(transactions: DataFrame) -> DataFrame:
    """Per order month: orders delivered in more than one version, and how much the
    corrections moved their revenue (latest version minus first version).

    One aggregate per order id picks its first and latest delivery (partial
    aggregation, no window), then a second aggregate sums per month of the
    latest version's order date (NULL when that date is missing).
    """
    # Versions ordered by arrival; copies share their arrival time and values.
    version = F.struct("ingested_at", "revenue", "order_date")
    per_order = transactions.groupBy("order_id").agg(
        F.min(version).alias("_first"),
        F.max(version).alias("_latest"),
    )
    corrected = per_order.where("_first.ingested_at < _latest.ingested_at")
    g = corrected.groupBy(F.date_format("_latest.order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("corrected_orders"),
        F.sum("_first.revenue").cast("decimal(38,2)").alias("first_revenue"),
        F.sum("_latest.revenue").cast("decimal(38,2)").alias("latest_revenue"),
    )
    return g.withColumn(
        "revenue_change", (F.col("latest_revenue") - F.col("first_revenue")).cast("decimal(38,2)")
    ).orderBy("year_month")


def late_arrival_rate(transactions: DataFrame, max_days: int = 7) -> DataFrame:
    """Per month of arrival: distinct deliveries, how many arrived more than
    ``max_days`` after their order date, and their share of deliveries and revenue."""
    d = transactions.select("order_id", "ingested_at", "order_date", "revenue").distinct()
    late = F.coalesce(F.datediff(F.to_date("ingested_at"), F.col("order_date")) > F.lit(max_days), F.lit(False))
    g = d.groupBy(F.date_format("ingested_at", "yyyy-MM").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(late).alias("late_deliveries"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(late, F.col("revenue")).otherwise(F.lit(0))).alias("late_revenue"),
    )
    return g.select(
        "arrival_month",
        "deliveries",
        "late_deliveries",
        rounded_ratio(F.col("late_deliveries"), "deliveries", 2, HALF_UP, num_scale=0, factor=100).alias(
            "late_share_pct"
        ),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("late_revenue").cast("decimal(38,2)").alias("late_revenue"),
        rounded_ratio("late_revenue", "revenue", 2, HALF_UP, num_scale=2, den_scale=2, factor=100).alias(
            "late_revenue_pct"
        ),
    ).orderBy("arrival_month")


CORRECTION_IMPACT_SQL = """
WITH per_order AS (
  SELECT order_id, count(DISTINCT ingested_at) AS versions,
         min({'t': ingested_at, 'r': revenue}).r AS first_revenue,
         max({'t': ingested_at, 'r': revenue}).r AS latest_revenue,
         max({'t': ingested_at, 'd': order_date}).d AS order_date
  FROM retail_transactions GROUP BY order_id
)
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS corrected_orders,
       CAST(sum(first_revenue) AS DECIMAL(38,2)) AS first_revenue,
       CAST(sum(latest_revenue) AS DECIMAL(38,2)) AS latest_revenue,
       CAST(sum(latest_revenue) - sum(first_revenue) AS DECIMAL(38,2)) AS revenue_change
FROM per_order WHERE versions > 1 GROUP BY 1"""

LATE_ARRIVAL_RATE_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, ingested_at, order_date, revenue FROM retail_transactions),
f AS (SELECT *, coalesce(CAST(ingested_at AS DATE) - order_date > 7, false) AS late FROM d)
SELECT strftime(ingested_at, '%Y-%m') AS arrival_month, count(*) AS deliveries,
       count(*) FILTER (WHERE late) AS late_deliveries,
       {rounded_ratio_sql('count(*) FILTER (WHERE late) * 100', 'count(*)', num_scale=0)} AS late_share_pct,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CASE WHEN late THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS late_revenue,
       {rounded_ratio_sql('sum(CASE WHEN late THEN revenue ELSE 0 END) * 100', 'sum(revenue)', den_scale=2)}
         AS late_revenue_pct
FROM f GROUP BY 1"""


def region_moves(fact: DataFrame) -> DataFrame:
    """Customers whose order lines carry more than one region (customers who moved keep
    the old region on old lines): how many regions, the first and the latest one by
    order date, and the dates of their first and latest lines.

    The fact is reduced to one row per (customer, region) map-side before the
    per-customer aggregate, so a heavy buyer is a few rows by then.
    """
    per = fact.groupBy("customer_id", "region").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    g = per.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("regions"),
        F.min(F.struct(F.col("_first").alias("d"), F.col("region").alias("r"))).alias("_earliest"),
        F.max(F.struct(F.col("_last").alias("d"), F.col("region").alias("r"))).alias("_latest"),
    )
    return (
        g.where(F.col("regions") > 1)
        .select(
            "customer_id",
            "regions",
            F.col("_earliest.r").alias("first_region"),
            F.col("_latest.r").alias("latest_region"),
            F.col("_earliest.d").alias("first_order"),
            F.col("_latest.d").alias("last_order"),
        )
        .orderBy("customer_id")
    )


REGION_MOVES_SQL = f"""WITH {FACT_TRANSACTIONS_SQL},
per AS (SELECT customer_id, region, min(order_date) AS first_d, max(order_date) AS last_d
        FROM fact GROUP BY 1, 2)
SELECT customer_id, count(*) AS regions,
       min({{'d': first_d, 'r': region}}).r AS first_region,
       max({{'d': last_d, 'r': region}}).r AS latest_region,
       min(first_d) AS first_order, max(last_d) AS last_order
FROM per GROUP BY customer_id HAVING count(*) > 1"""
