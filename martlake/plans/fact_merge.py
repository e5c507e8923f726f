"""Merge batches of deliveries into the stored fact, rewriting only the years they touch.

A batch first goes to the delivery log (``delivery_log``), which keeps the latest delivery of
every order per batch, then into ``fact_transactions``, partitioned by order year. The log tells
which orders of a batch came before and in which years they stand. Only these years are written
again; other years of the batch get further files, and the rest is neither read nor written.

A finished merge is recorded with its years under the batch's name, so a repeated batch is not
merged twice. If a merge was stopped half-way, the next one finds a batch in the log without a
record and builds the whole fact from the log. A reader during a merge may see a year half
replaced, as with any plain Parquet table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl
from martlake.plans import delivery_log
from martlake.plans.warehouse import (
    FACT,
    PARTITION_COLUMN,
    a_file_open_for_each_year,
    path_exists,
    read_table,
    table_path,
    write_table,
)

MERGED = "merged"
RETURNED = "returned"


def batches_in(spark: SparkSession, folder: str) -> set[str]:
    """The names of the finished batches in a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return set()
    names = (status.getPath().getName() for status in files.listStatus(path))
    return {name.removeprefix("batch=") for name in names if path_exists(spark, os.path.join(folder, name, "_SUCCESS"))}


def find_returned(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The batch's orders that other batches hold too, with their newest delivery and all years there.

    They are stored, as the merge reads them several times: in most feeds they are few, and Spark
    then sends them to the stored rows instead of moving those.
    """
    versions = delivery_log.stored_deliveries(spark, location, other_than=name)
    versions = versions.select("order_id", F.year("order_date").alias("year"), F.col("ingested_at").alias("_other"))
    batch = delivery_log.read_batch(spark, location, name).select("order_id", "ingested_at")
    returned = batch.join(versions, "order_id").groupBy("order_id", "ingested_at")
    path = os.path.join(location, RETURNED, f"batch={name}")
    found = returned.agg(F.max("_other").alias("other"), F.collect_set("year").alias("years"))
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema("order_id string, ingested_at timestamp_ntz, other timestamp_ntz, years array<int>").parquet(path)


def write_years(rows: DataFrame, path: str, mode: str, replaces: str = "dynamic") -> None:
    """Write fact rows into the order years at ``path``."""
    with a_file_open_for_each_year(rows.sparkSession):
        writer = rows.write.mode(mode).option("partitionOverwriteMode", replaces)
        writer.partitionBy(PARTITION_COLUMN).parquet(path)


def update_years(spark: SparkSession, location: str, name: str) -> list[int]:
    """Put the batch's winning deliveries in place of their orders' earlier rows; returns the years of both.

    Only years that hold earlier rows are written again; the others get further files.
    """
    path, batch = table_path(location, FACT), delivery_log.read_batch(spark, location, name)
    returned = find_returned(spark, location, name)
    replaced = returned.where("ingested_at >= other").select("order_id", F.col("ingested_at").alias("_newest"))
    winners = etl.fact_rows(batch.join(returned.where("ingested_at < other"), "order_id", "left_anti"))
    earlier = {r[0] for r in returned.select(F.explode("years")).distinct().collect()}
    years = earlier | {r[0] for r in batch.select(F.year("order_date")).distinct().collect() if r[0] is not None}
    held = F.col(PARTITION_COLUMN).isin(sorted(earlier))
    if earlier:
        stored = read_table(spark, location, FACT).where(held)
        kept = stored.join(replaced, "order_id", "left_anti").select(etl.FACT_COLUMNS)
        write_years(kept.unionByName(winners.where(held)), path, "overwrite")
        # A year that lost its last order got no new files, so its old ones are still there.
        gone = read_table(spark, location, FACT).where(held).join(replaced, "order_id").where("ingested_at < _newest")
        for (year,) in gone.select(PARTITION_COLUMN).distinct().collect():
            nothing = spark.createDataFrame([], schemas.FACT_TRANSACTIONS).drop(PARTITION_COLUMN)
            nothing.write.mode("overwrite").parquet(os.path.join(path, f"{PARTITION_COLUMN}={year}"))
    if years - earlier:
        write_years(winners.where(~held), path, "append")
    return sorted(years)


def merge_batch(location: str, batch: DataFrame, name: str | None = None) -> list[int]:
    """Merge a batch of raw deliveries into the fact at ``location``; returns the order years that it touched."""
    spark, name = batch.sparkSession, name or uuid.uuid4().hex
    log, merged = os.path.join(location, delivery_log.LOG), os.path.join(location, MERGED)
    record = os.path.join(merged, f"batch={name}")
    done = batches_in(spark, merged)
    if name in done:
        return [r[0] for r in spark.read.schema("year int").parquet(record).collect()]
    logged = batches_in(spark, log)
    delivery_log.append_batch(location, batch, name)
    if done and not logged - done:
        years = update_years(spark, location, name)
    else:
        if logged - {name}:
            write_table(delivery_log.read_fact(spark, location), location, FACT, register=False)
        else:  # the log has one delivery of each order already
            rows = etl.fact_rows(delivery_log.read_batch(spark, location, name))
            write_years(rows, table_path(location, FACT), "overwrite", "static")
        years = [r[0] for r in read_fact(spark, location).select(PARTITION_COLUMN).distinct().collect()]
    spark.createDataFrame([(year,) for year in years], "year int").write.mode("overwrite").parquet(record)
    return years


def read_fact(spark: SparkSession, location: str) -> DataFrame:
    """The stored fact; a filter on its order year prunes the files."""
    if not path_exists(spark, table_path(location, FACT)):
        return spark.createDataFrame([], schemas.FACT_TRANSACTIONS)
    return read_table(spark, location, FACT)
