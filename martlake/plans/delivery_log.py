"""Delivery batches kept as a log, from which the fact can be built at any time.

Merging a batch appends it, reduced to its latest delivery per order, as one new
folder; nothing stored before is read or rewritten, however late its rows are. The
fact is resolved on reading: the latest delivery of each order wins, exact copies
count once, and an incomplete latest delivery removes the order. The result is
therefore the same for any split into batches and any order of arrival.

A batch is published by one write. A job stopped before or during it repeats the
batch under the same name, which replaces only that folder, so every order is
stored and counted once. ``compact`` copies the log, reduced to one delivery per
order, to a new location when it has grown long.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl
from martlake.plans.warehouse import path_exists

LOG = "deliveries"


def append_batch(location: str, batch: DataFrame, name: str | None = None) -> None:
    """Merge a batch of raw deliveries; a batch repeated under its name replaces itself."""
    latest = etl.latest_deliveries(batch.select(etl.RAW_TX_COLUMNS))
    latest.write.mode("overwrite").parquet(os.path.join(location, LOG, f"batch={name or uuid.uuid4().hex}"))


def stored_deliveries(spark: SparkSession, location: str, other_than: str | None = None) -> DataFrame:
    """All rows of the log, or of its other batches: the latest delivery of each order in every batch."""
    path = os.path.join(location, LOG)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.RAW_TRANSACTIONS)
    rows = spark.read.schema(f"{schemas.RAW_TRANSACTIONS.toDDL()}, batch string").parquet(path)
    if other_than is not None:
        rows = rows.where(F.col("batch") != other_than)
    return rows.select(etl.RAW_TX_COLUMNS)


def read_batch(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The rows of one batch."""
    return spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(os.path.join(location, LOG, f"batch={name}"))


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """The latest stored delivery of every order, incomplete ones included."""
    return etl.latest_deliveries(stored_deliveries(spark, location))


def read_fact(spark: SparkSession, location: str) -> DataFrame:
    """The merged fact: equal to ``build_fact_transactions`` over all deliveries appended so far."""
    return etl.fact_rows(read_deliveries(spark, location))


def compact(spark: SparkSession, location: str, target: str) -> None:
    """Write the log's latest deliveries as the first batch of a new log at ``target``."""
    append_batch(target, read_deliveries(spark, location), "compacted")
