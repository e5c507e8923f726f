"""Event-time daily revenue over the streamed feed, with a lateness bound.

The event time is the order date. The watermark trails the latest order date seen
by ``lateness``; a delivery whose order date is behind it when it arrives is
dropped. Until then the stream keeps one row per order with its latest revenue, so
resends add nothing and corrections replace the earlier amount. Every micro-batch
writes the orders it changed under its batch id; the daily figures are summed from
the latest row of each order, and hold the newest days too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.plans.warehouse import path_exists

ORDERS_DDL = "order_date date, order_id string, revenue decimal(18,2), ingested_at timestamp_ntz"


def orders_within_lateness(source: DataFrame, lateness: str = "7 days") -> DataFrame:
    """The latest revenue of each order whose date is not behind the watermark."""
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    return (
        source.where(F.col("order_date").isNotNull())
        # Midnight UTC of the order date, whatever the session's time zone.
        .withColumn("event_time", F.timestamp_seconds(day.cast("long") * 86_400))
        .withWatermark("event_time", lateness)
        .groupBy("event_time", "order_date", "order_id")
        .agg(F.max_by("revenue", "ingested_at").alias("revenue"), F.max("ingested_at").alias("ingested_at"))
        .drop("event_time")
    )


def start_daily_revenue(
    source: DataFrame,
    location: str,
    checkpoint: str,
    lateness: str = "7 days",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(location, "orders", f"batch={batch_id}"))

    orders = orders_within_lateness(source, lateness)
    # Update mode emits changed orders in every batch instead of waiting for the watermark.
    writer = orders.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """``order_date``, ``orders`` and ``revenue`` of every day so far."""
    path = os.path.join(location, "orders")
    stored = spark.read.schema(ORDERS_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ORDERS_DDL)
    latest = stored.groupBy("order_date", "order_id").agg(F.max_by("revenue", "ingested_at").alias("revenue"))
    daily = latest.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    return daily.orderBy("order_date")
