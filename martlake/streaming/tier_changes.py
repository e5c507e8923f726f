"""Report every change of a customer's value tier while order lines stream in.

The feed must come in order of arrival. A micro-batch turns each delivery into a change of
its customer's revenue: the order's earlier amount goes, from whichever customer had it, and
the new one comes. Running totals per customer then show where a tier changes.

The last instant of a batch may go on in the next one, so its deliveries are held back until
a later one arrives. ``read_tier_changes`` can include them once the input has ended.

What the next batch needs is stored under ``location``: the current version of each order
and the total of each customer, as additions by batch, and all of them anew every
``BATCHES_IN_BLOCK`` batches. A batch reads only what earlier ones stored and replaces its own
files when it is repeated, so a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.functions.numeric import money
from martlake.operators.clv import value_tier
from martlake.operators.etl import FACT_CONDITION_SQL, accepted
from martlake.plans.fact_merge import batches_in
from martlake.streaming.fact_stream import _start

BATCHES_IN_BLOCK = 50
TABLES = {
    "orders": "order_id string, ingested_at timestamp_ntz, customer_id string, revenue decimal(18,2), counts boolean",
    "totals": "customer_id string, changed_at timestamp_ntz, orders bigint, total_revenue decimal(38,2)",
    "changes": "customer_id string, changed_at timestamp_ntz, old_tier string, new_tier string, total_revenue decimal(38,2)",
}
#: Deliveries of the last instant; written last, so a batch with this table is complete.
HELD = "held"
TABLES[HELD] = TABLES["orders"]


def names(table: str) -> list[str]:
    return [column.split(" ")[0] for column in TABLES[table].split(", ")]


class TierStore:
    """The tables that earlier batches stored, as a batch or a reader sees them."""

    def __init__(self, spark: SparkSession, location: str, before: int | None = None) -> None:
        self.spark, self.location = spark, location
        done = sorted(int(name) for name in batches_in(spark, os.path.join(location, HELD)))
        self.done = [n for n in done if before is None or n < before]

    def read(self, table: str, since: int = 0) -> DataFrame:
        if not self.done:
            return self.spark.createDataFrame([], TABLES[table])
        stored = self.spark.read.schema(f"{TABLES[table]}, batch bigint").parquet(os.path.join(self.location, table))
        return stored.where(F.col("batch").between(since, self.done[-1])).select(names(table))

    def latest(self, table: str, of: DataFrame | None = None) -> DataFrame:
        """One row per key, the latest, from the current block; its first batch stored all of them.

        With ``of``, only for its keys. Files hold their rows in order of the key, so those outside
        its range are mostly not read; the others are left out before they are moved if ``of`` is small.
        """
        since = self.done[-1] // BATCHES_IN_BLOCK * BATCHES_IN_BLOCK if self.done else 0
        rows = self.read(table, since)
        if of is not None and self.done:
            key = names(table)[0]
            lowest, highest = of.agg(F.min(key), F.max(key)).first()
            rows = rows.where(F.col(key).between(lowest, highest)).join(of.select(key), key, "left_semi")
        return latest(rows, table)

    def held(self) -> DataFrame:
        return self.read(HELD, self.done[-1] if self.done else 0)


def latest(rows: DataFrame, table: str) -> DataFrame:
    """The row with the latest time for each key; a table's first two columns are its key and its time."""
    key, *rest = names(table)
    return rows.groupBy(key).agg(F.max(F.struct(*rest)).alias("row")).select(key, "row.*")


def tier(orders: Column, revenue: Column) -> Column:
    return F.when(orders > 0, value_tier(revenue))


def customer_courses(deliveries: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Each customer's orders, revenue and tiers at every instant at which ``deliveries`` change them.

    ``orders`` and ``totals`` hold the state before. Deliveries that are no newer than their order's state are passed over.
    """
    deliveries = deliveries.dropDuplicates(["order_id", "ingested_at"])
    version = F.struct("customer_id", "revenue", "counts")
    stored = orders.select("order_id", F.col("ingested_at").alias("_stored_at"), version.alias("_stored"))
    by_arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    versions = (
        deliveries.select("order_id", "ingested_at", version.alias("after"))
        .join(stored, "order_id", "left")
        .where(F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at")))
        .withColumn("before", F.coalesce(F.lag("after").over(by_arrival), F.col("_stored")))
    )
    moves = F.array(
        F.struct("after.*", F.lit(1).alias("sign")),
        F.struct("before.*", F.lit(-1).alias("sign")),
    )
    instants = (
        versions.select(F.col("ingested_at").alias("changed_at"), F.inline(moves))
        .where("counts")
        .groupBy("customer_id", "changed_at")
        .agg(F.sum("sign").alias("more"), F.sum(F.col("sign") * F.col("revenue")).alias("added"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("changed_at")
    base = totals.select("customer_id", F.col("orders").alias("_orders"), F.col("total_revenue").alias("_revenue"))
    running = instants.join(base, "customer_id", "left").select(
        "customer_id",
        "changed_at",
        (F.coalesce("_orders", F.lit(0)) + F.sum("more").over(so_far)).alias("orders"),
        money(F.coalesce("_revenue", F.lit(0)) + F.sum("added").over(so_far)).alias("total_revenue"),
        "more",
        "added",
    )
    old_tier = tier(F.col("orders") - F.col("more"), F.col("total_revenue") - F.col("added"))
    return running.select(
        *names("totals"), old_tier.alias("old_tier"), tier(F.col("orders"), F.col("total_revenue")).alias("new_tier")
    )


def tier_moves(courses: DataFrame) -> DataFrame:
    return courses.where(~F.col("old_tier").eqNullSafe(F.col("new_tier"))).select(names("changes"))


def add_deliveries(location: str, batch: DataFrame, number: int) -> None:
    """Store the tier changes of one micro-batch of raw deliveries."""
    spark = batch.sparkSession
    store = TierStore(spark, location, number)
    known = batch.where(F.col("order_id").isNotNull() & F.col("ingested_at").isNotNull())
    rows = known.withColumn("counts", accepted()).select(names(HELD)).unionByName(store.held())
    rows = rows.repartition("order_id").persist()  # the steps below follow orders, so none has to move them again
    last = rows.agg(F.max("ingested_at")).first()[0]
    finished = rows.where(F.col("ingested_at") < F.lit(last).cast("timestamp_ntz"))
    totals = store.latest("totals")
    courses = customer_courses(finished, store.latest("orders", finished), totals).persist()
    new = {"orders": finished, "totals": courses.select(names("totals"))}
    if not store.done or store.done[-1] // BATCHES_IN_BLOCK != number // BATCHES_IN_BLOCK:
        new = {"orders": finished.unionByName(store.latest("orders")), "totals": new["totals"].unionByName(totals)}
    new = {table: latest(added, table) for table, added in new.items()}
    new |= {"changes": tier_moves(courses), HELD: rows.where(F.col("ingested_at") == F.lit(last).cast("timestamp_ntz"))}
    for table, added in new.items():
        if table == "orders":
            added = added.sortWithinPartitions("order_id")  # so that a few orders can be read without the rest
        added.write.mode("overwrite").parquet(os.path.join(location, table, f"batch={number}"))
    courses.unpersist()
    rows.unpersist()


def start_tier_stream(
    source: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the tier changes of a stream of raw deliveries at ``location`` after every micro-batch."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_deliveries(location, batch, batch_id)

    return _start(source, add, checkpoint, available_now, processing_time)


def read_tier_changes(spark: SparkSession, location: str, include_open: bool = False) -> DataFrame:
    """The changes published so far; ``include_open`` adds those of the last instant, for an input that has ended."""
    store = TierStore(spark, location)
    changes = store.read("changes")
    if not include_open:
        return changes
    held = store.held()
    return changes.unionByName(tier_moves(customer_courses(held, store.latest("orders", held), store.latest("totals"))))


TIER_CHANGES_SQL = f"""
WITH versions AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS replaced_at
  FROM (SELECT DISTINCT * FROM retail_transactions WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL)
),
counted AS (SELECT * FROM versions WHERE {FACT_CONDITION_SQL}),
instants AS (
  SELECT customer_id, ingested_at AS changed_at FROM counted
  UNION SELECT customer_id, replaced_at FROM counted WHERE replaced_at IS NOT NULL
),
totals AS (
  SELECT i.customer_id, changed_at, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
         CASE WHEN count(order_id) = 0 THEN NULL WHEN sum(revenue) > 5000 THEN 'High Value'
              WHEN sum(revenue) > 1000 THEN 'Medium Value' ELSE 'Low Value' END AS new_tier
  FROM instants i LEFT JOIN counted c
    ON c.customer_id = i.customer_id AND ingested_at <= changed_at AND (replaced_at IS NULL OR replaced_at > changed_at)
  GROUP BY ALL
)
SELECT customer_id, changed_at, lag(new_tier) OVER (PARTITION BY customer_id ORDER BY changed_at) AS old_tier, new_tier, total_revenue
FROM totals QUALIFY old_tier IS DISTINCT FROM new_tier"""
