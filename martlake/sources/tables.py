"""Readers for the raw tables held as Parquet in one folder.

A folder holds ``retail_customers``, ``retail_products``,
``retail_transactions`` and ``transaction_csv_lines``, each as
``<name>.parquet`` (a file or a directory of part files). Every reader
selects the declared columns by name, in declared order, and casts them to
the declared types; a missing column raises ``MissingColumnsError``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import schemas

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the warehouse is built from."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns by name, in order, cast to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    schema = schema or {**schemas.RAW_TABLES, "transaction_csv_lines": schemas.CSV_LINES}[name]
    return conform(spark.read.parquet(table_path(folder, name)), schema, name)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_customers")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_products")


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_transactions")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transaction_csv_lines")


def read_raw(spark: SparkSession, folder: str, log_counts: bool = False) -> dict[str, DataFrame]:
    """The three raw tables of a warehouse load; optionally log their row counts."""
    tables = {name: read_table(spark, folder, name) for name in schemas.RAW_TABLES}
    if log_counts:
        for name, df in tables.items():
            log.info("read %s: %d rows", name, df.count())
    return tables
