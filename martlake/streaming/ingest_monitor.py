"""Monitor the order-line feed per clock hour of arrival.

Per hour of ``ingested_at``: rows (copies included), deliveries (distinct
rows), distinct orders, late deliveries (order date more than ``late_days``
before the arrival date) and the revenue of distinct deliveries.

Distinct counts cannot be merged from per-batch counts, so each micro-batch
first reduces its rows to one row per delivery - ``(hour, order_id,
ingested_at)``, since rows equal in order id and arrival time are copies -
and stores them in a *partials* table under its own ``(ingest_month,
batch_id)`` partitions. The hours the batch touched are then recomputed from
the partials of those hours. Everything a batch writes is keyed by its batch
id and replaced on replay, so a batch applied twice after a failure counts
once, and the stream checkpoint resumes after a stop.

An hour is *closed* once arrivals pass its end by the lateness allowance;
``read_hours`` returns the closed hours, or all hours once the input has been
read completely (``include_open=True``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.plans.warehouse import path_exists
from martlake.streaming.fact_stream import _start

PARTIALS_DDL = (
    "hour timestamp_ntz, order_id string, ingested_at timestamp_ntz, copies bigint, late boolean, "
    "revenue decimal(18,2), batch_id bigint, ingest_month string"
)
HOURS_DDL = (
    "window_start timestamp_ntz, rows bigint, deliveries bigint, orders bigint, late_rows bigint, "
    "revenue decimal(38,2), ingest_month string"
)
ROWS_IN_PART = 250_000
HOUR_COLUMNS = ["window_start", "rows", "deliveries", "orders", "late_rows", "revenue"]


def delivery_keys(rows: DataFrame, late_days: int = 7) -> DataFrame:
    """One row per (hour, order_id, ingested_at) with its copies, lateness and revenue."""
    late = F.coalesce(F.datediff(F.to_date("ingested_at"), F.col("order_date")) > F.lit(late_days), F.lit(False))
    # Built from its parts, the hour never passes through the session's time zone.
    hour = F.expr(
        "make_timestamp_ntz(year(ingested_at), month(ingested_at), day(ingested_at), hour(ingested_at), 0, 0)"
    )
    return rows.groupBy(hour.alias("hour"), "order_id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"), F.max(late).alias("late"), F.max("revenue").alias("revenue"))


def spread(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """The rows in order of these columns, in parts of a bounded size: a task's memory does not grow with the feed."""
    return rows.repartitionByRange(count // ROWS_IN_PART + 1, *columns)


def hourly_from_keys(keys: DataFrame) -> DataFrame:
    """Hourly measures from per-delivery rows (which may repeat across batches)."""
    per_delivery = keys.groupBy("hour", "order_id", "ingested_at").agg(
        F.sum("copies").alias("copies"), F.max("late").alias("late"), F.max("revenue").alias("revenue")
    )
    per_order = per_delivery.groupBy("hour", "order_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("late").alias("late_rows"),
        F.sum("revenue").alias("revenue"),
    )
    return per_order.groupBy(F.col("hour").alias("window_start")).agg(
        F.sum("copies").alias("rows"),
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def ingest_hourly(transactions: DataFrame, late_days: int = 7) -> DataFrame:
    """The hourly monitor computed in one pass over a whole table."""
    return hourly_from_keys(delivery_keys(transactions, late_days)).orderBy("window_start")


def apply_batch(spark: SparkSession, location: str, batch: DataFrame, batch_id: int, late_days: int = 7) -> None:
    """Add one micro-batch: store its per-delivery rows, then recompute the hours it touched.

    A batch writes only its own ``(ingest_month, batch_id)`` partitions of the
    partials table, so a replay replaces exactly what it wrote before and the
    cost of a batch does not grow with the data already stored. The touched
    hours are recomputed from the partials of those hours alone (rows are
    sorted by hour within a month, so the Parquet reader skips other hours),
    and each touched month's hour rows (at most 744) are rewritten in the hours table.
    """
    partials_path = os.path.join(location, "partials")
    hours_path = os.path.join(location, "hours")
    staging = os.path.join(location, "_staging")
    # The copies of a delivery meet in one part, and even an hour with most of the rows is dealt out.
    rows = batch.select("order_id", "ingested_at", "order_date", "revenue")
    rows = spread(rows, batch.count(), "ingested_at", "order_id")
    keys = delivery_keys(rows, late_days).withColumns(
        {"batch_id": F.lit(int(batch_id)).cast("bigint"), "ingest_month": F.substring(F.col("hour").cast("string"), 1, 7)}
    )
    (
        keys.sortWithinPartitions("ingest_month", "batch_id", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_month", "batch_id")
        .parquet(partials_path)
    )
    partials = spark.read.schema(PARTIALS_DDL).parquet(partials_path)
    mine = partials.where(F.col("batch_id") == F.lit(int(batch_id)))
    # Arrival months of one micro-batch: a handful of values.
    months = sorted(r[0] for r in mine.select("ingest_month").distinct().collect())
    if not months:
        return
    touched = mine.select("hour").distinct()
    stored = partials.where(F.col("ingest_month").isin(months))
    affected = spread(stored.join(touched, "hour", "left_semi"), stored.count(), "hour", "order_id")
    fresh = hourly_from_keys(affected).withColumn(
        "ingest_month", F.substring(F.col("window_start").cast("string"), 1, 7)
    )
    merged = fresh
    if path_exists(spark, hours_path):
        kept = (
            spark.read.schema(HOURS_DDL)
            .parquet(hours_path)
            .where(F.col("ingest_month").isin(months))
            .join(touched.withColumnRenamed("hour", "window_start"), "window_start", "left_anti")
        )
        merged = kept.unionByName(fresh)
    # Stage first: the hours table cannot be overwritten while the plan reads it.
    merged.repartition("ingest_month").write.mode("overwrite").partitionBy("ingest_month").parquet(
        os.path.join(staging, "hours")
    )
    (
        spark.read.schema(HOURS_DDL)
        .parquet(os.path.join(staging, "hours"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_month")
        .parquet(hours_path)
    )
    progress = batch.agg(F.max("ingested_at").alias("max_ingested_at"))
    progress.write.mode("overwrite").parquet(os.path.join(location, "progress", f"batch_id={batch_id}"))


def start_ingest_monitor(
    source: DataFrame,
    location: str,
    checkpoint: str,
    late_days: int = 7,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, location, batch, batch_id, late_days)

    return _start(source, handle, checkpoint, available_now, processing_time)


def read_hours(spark: SparkSession, location: str, lateness: str = "1 hour", include_open: bool = False) -> DataFrame:
    """Hours whose end arrivals have passed by ``lateness`` (or every hour)."""
    hours_path = os.path.join(location, "hours")
    if not path_exists(spark, hours_path):
        return spark.createDataFrame([], HOURS_DDL).select(HOUR_COLUMNS)
    hours = spark.read.schema(HOURS_DDL).parquet(hours_path).select(HOUR_COLUMNS)
    if not include_open:
        seen = spark.read.parquet(os.path.join(location, "progress")).select(F.max("max_ingested_at")).scalar()
        watermark = seen - F.expr(f"INTERVAL {lateness}")
        hours = hours.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= watermark)
    return hours.orderBy("window_start")


# Reference SQL (DuckDB) for the monitor over a whole table, in the direct form.
STREAMING_INGEST_HOURLY_SQL = """
WITH deliveries AS (SELECT DISTINCT * FROM retail_transactions),
copies AS (SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS rows
           FROM retail_transactions GROUP BY 1)
SELECT d.window_start, c.rows, d.deliveries, d.orders, d.late_rows, d.revenue
FROM (
  SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS deliveries,
         count(DISTINCT order_id) AS orders,
         count(*) FILTER (WHERE CAST(ingested_at AS DATE) - order_date > 7) AS late_rows,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM deliveries GROUP BY 1
) d JOIN copies c USING (window_start)"""
