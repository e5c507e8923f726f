"""Continuously load order-line deliveries into the warehouse fact.

Each micro-batch is merged into the stored fact (``plans.fact_merge``) under its batch id, so
a batch repeated after a failure is merged once, and the stream's checkpoint lets a stopped
job resume where it left off.

``start_monthly_revenue_stream`` also publishes the monthly revenue trend after every
micro-batch, as a new version in its own folder: the months of the years that the batch
touched are computed anew, the others are taken over. Readers take the latest version; one
that is being written is not yet visible.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.operators.revenue import monthly_revenue
from martlake.plans import fact_merge
from martlake.plans.warehouse import path_exists

MONTHLY = "monthly_revenue"
MONTHLY_DDL = (
    "year_month string, total_orders bigint, unique_customers bigint, total_revenue decimal(38,2), "
    "total_profit decimal(38,2), avg_profit_margin decimal(38,2), avg_order_value decimal(38,2)"
)


def _start(source: DataFrame, handler, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_fact_stream(
    source: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge a stream of raw deliveries into the fact at ``location``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        fact_merge.merge_batch(location, batch, f"stream-{batch_id}")

    return _start(source, merge, checkpoint, available_now, processing_time)


def publish_monthly(spark: SparkSession, location: str, version: int, years: list[int]) -> None:
    """Write the monthly trend of the fact as it is now, given the order years that changed since the last version."""
    changed = monthly_revenue(fact_merge.read_fact(spark, location).where(F.col("order_year").isin(years)))
    earlier = read_monthly(spark, location, version)
    trend = earlier.where(~F.substring("year_month", 1, 4).cast("int").isin(years)).unionByName(changed)
    trend.coalesce(1).write.mode("overwrite").parquet(os.path.join(location, MONTHLY, f"version={version}"))


def read_monthly(spark: SparkSession, location: str, before: int | None = None) -> DataFrame:
    """The latest published monthly trend, or the latest one ``before`` a version."""
    path = os.path.join(location, MONTHLY)
    columns = [c.split()[0] for c in MONTHLY_DDL.split(", ")]
    if not path_exists(spark, path):
        return spark.createDataFrame([], MONTHLY_DDL)
    trend = spark.read.schema(f"{MONTHLY_DDL}, version bigint").parquet(path)
    if before is not None:
        trend = trend.where(F.col("version") < before)
    latest = trend.agg(F.max("version")).first()[0]
    return trend.where(F.col("version") == F.lit(latest)).select(columns).orderBy("year_month")


def start_monthly_revenue_stream(
    source: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge a stream of deliveries and publish the monthly trend after every micro-batch."""

    def merge_and_publish(batch: DataFrame, batch_id: int) -> None:
        years = fact_merge.merge_batch(location, batch, f"stream-{batch_id}")
        publish_monthly(batch.sparkSession, location, batch_id, years)

    return _start(source, merge_and_publish, checkpoint, available_now, processing_time)
