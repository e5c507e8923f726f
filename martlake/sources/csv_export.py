"""Headered CSV folders for the raw tables: export and read back.

Writing keeps values exactly: leading and trailing spaces are not trimmed,
NULL is an empty field, an empty string is ``""``, fields with commas, quotes
or line breaks are quoted with inner quotes doubled, dates are
``yyyy-MM-dd``, timestamps carry microseconds and decimals are plain. Reading
binds columns by header name and casts to the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import schemas
from martlake.sources.tables import conform

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

ROWS_IN_FILE = 500_000

# A quoted empty field ("") reads as this marker and is turned back into ''; an
# unquoted empty field is NULL. Spark would otherwise read both as NULL.
EMPTY_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_folder(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``'s rows.

    A file whose fields may hold line breaks is read by one task, so files have a bounded number of rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_IN_FILE).csv(path)


def write_raw_csv(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export each table to ``folder/<name>`` as headered CSV, replacing earlier
    exports; returns one row per table with the rows written."""
    counts = None
    for name, df in tables.items():
        write_csv(df, csv_folder(folder, name))
        spark = df.sparkSession
        written = spark.read.options(**READ_OPTIONS).csv(csv_folder(folder, name)).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        one = written.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str = "input", null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """Read a headered CSV folder as text, bind columns by header name and cast to ``schema``.

    Empty fields are NULL. ``null_tokens`` (for example ``("NA", "null")``) lists
    further texts to read as NULL in files from other tools; the default keeps
    every text, so an export reads back unchanged. A value that does not fit
    its declared type fails the read.
    """
    text = spark.read.options(**READ_OPTIONS).csv(path)
    cols = []
    for c in text.columns:
        v = F.when(F.col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(c))
        if null_tokens:
            v = F.when(v.isin(*null_tokens), F.lit(None).cast("string")).otherwise(v)
        cols.append(v.alias(c))
    return conform(text.select(cols), schema, name)


def read_raw_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: read_csv_table(spark, csv_folder(folder, name), schema, name) for name, schema in schemas.RAW_TABLES.items()
    }
