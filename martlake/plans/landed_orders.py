"""Load order lines from landed CSV files into the fact, beside those of the feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl
from martlake.plans import warehouse
from martlake.sources import csv_lines

log = logging.getLogger(__name__)

LANDED_FACT_COLUMNS = [c for c in etl.FACT_COLUMNS if c != "ingested_at"]
#: Delivery times before any real one, for landed orders and for the feed's deliveries without a time.
LANDED, UNDATED = "-9999-01-01 00:00:00", "-9999-01-02 00:00:00"


def last_lines(accepted: DataFrame) -> DataFrame:
    """The last accepted line of each order, by file name, then line number."""
    newest_first = (
        Window.partitionBy("order_id")
        .orderBy(F.desc("file_name"), F.desc("line_no"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return accepted.withColumn("_place", F.count(F.lit(1)).over(newest_first)).where(F.col("_place") == 1).drop("_place")


def landed_fact(accepted: DataFrame, transactions: DataFrame) -> DataFrame:
    """The fact of the feed's deliveries and the landed orders, without delivery times.

    An order that the feed has ever delivered is the feed's alone, even where its latest delivery is
    incomplete. A landed order counts by its last line, so loading the same files again changes nothing.

    Landed orders therefore join the feed as its oldest deliveries: the latest one of each order is then
    the feed's wherever it has any, and the feed is read only once.
    """
    landed = last_lines(accepted).withColumn("ingested_at", F.lit(LANDED).cast("timestamp_ntz"))
    arrival = F.col("ingested_at")
    feed = transactions.withColumns({
        "ingested_at": F.coalesce(arrival, F.lit(UNDATED).cast("timestamp_ntz")),
        "order_date": F.when(arrival.isNotNull(), F.col("order_date")),  # without a time a delivery is incomplete
    })
    deliveries = feed.select(etl.RAW_TX_COLUMNS).unionByName(landed.select(etl.RAW_TX_COLUMNS))
    return etl.build_fact_transactions(deliveries).select(LANDED_FACT_COLUMNS)


def load_landed_orders(spark: SparkSession, lines: DataFrame, transactions: DataFrame, location: str) -> DataFrame:
    """Parse landed lines, write the fact with their orders under ``location``, and return the written fact.

    Rejected lines go to ``quarantine`` beside it, with their file, number, text and a reason.
    """
    accepted = csv_lines.load_csv_lines(lines, location)
    warehouse.write_table(landed_fact(accepted, transactions), location, warehouse.FACT, register=False)
    schema = schemas.FACT_TRANSACTIONS
    written = spark.read.schema(schema).parquet(warehouse.table_path(location, warehouse.FACT)).select(LANDED_FACT_COLUMNS)
    # The fact's files hold their rows in order of the id, so orders outside the landed range are mostly not read.
    first, last = accepted.agg(F.min("order_id"), F.max("order_id")).first()
    in_range = written.where(F.col("order_id").between(first, last))
    loaded = in_range.join(accepted.select("order_id"), "order_id", "left_semi").count()
    log.info("%d landed lines read, %d landed orders loaded", lines.count(), loaded)
    return written
