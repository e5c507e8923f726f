"""The star-schema warehouse: create, load and query.

A warehouse is a folder holding one Parquet table per star-schema table
(``dim_customers``, ``dim_products``, ``dim_dates``, ``fact_transactions``),
the fact partitioned by ``order_year`` so year filters prune files. Tables are
also registered in the session catalog under their names.

Replacing a table is a Spark overwrite of its folder (static partition mode),
so a reload never appends and a smaller load leaves no stale partition. The
overwrite is not atomic on plain Parquet: a reader during a load may see a
partial table, as with any non-transactional file format.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl, generate
from martlake.sources import csv_export, tables

log = logging.getLogger(__name__)

FACT = "fact_transactions"
PARTITION_COLUMN = "order_year"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Texts that stand for a missing value in raw CSV files.
NULL_TOKENS = ("NA", "N/A", "null")

# Columns each raw table must carry for its star-schema table to be built.
REQUIRED_RAW_COLUMNS = {
    "retail_customers": schemas.column_names(schemas.RAW_CUSTOMERS),
    "retail_products": schemas.column_names(schemas.RAW_PRODUCTS),
    "retail_transactions": schemas.column_names(schemas.RAW_TRANSACTIONS),
}


def table_path(location: str, name: str) -> str:
    return os.path.join(location, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def check_raw_columns(raw_columns: dict[str, list[str]]) -> None:
    """Fail, before anything is written, if a raw table lacks a needed column."""
    problems = []
    for name, needed in REQUIRED_RAW_COLUMNS.items():
        have = set(raw_columns.get(name, []))
        missing = [c for c in needed if c not in have]
        if missing:
            problems.append(f"{name} lacks {', '.join(missing)}")
    if problems:
        raise tables.MissingColumnsError("; ".join(problems))


def catalog_name(spark: SparkSession, name: str) -> str:
    """The table's name with its database, which no temporary view can stand in for."""
    return f"`{spark.catalog.currentDatabase()}`.{name}"


@contextmanager
def a_file_open_for_each_year(spark: SparkSession) -> Iterator[None]:
    """Write fact rows by order year as they come, neither moved nor sorted by year."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "16")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_table(df: DataFrame, location: str, name: str, register: bool = True) -> None:
    """Replace table ``name`` under ``location`` with ``df`` (the fact partitioned by year)."""
    path = table_path(location, name)
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
    if PARTITION_COLUMN in df.columns and name == FACT:
        writer = writer.partitionBy(PARTITION_COLUMN)
    with a_file_open_for_each_year(spark):
        if register:
            spark.sql(f"DROP TABLE IF EXISTS {catalog_name(spark, name)}")
            writer.option("path", path).saveAsTable(catalog_name(spark, name))
        else:
            writer.save(path)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A warehouse table with its declared column order (partitioned reads put the
    partition column last)."""
    schema = schemas.WAREHOUSE_TABLES.get(name)
    if schema is None:
        return spark.read.parquet(table_path(location, name))
    # The declared schema also reads a table that is still empty (no data files).
    df = spark.read.schema(schema).parquet(table_path(location, name))
    return df.select(schemas.column_names(schema))


def read_warehouse(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in schemas.WAREHOUSE_TABLES}


def warehouse_columns() -> list[tuple[str, str, int, str]]:
    return [
        (table, f.name, pos, f.dataType.simpleString())
        for table, schema in schemas.WAREHOUSE_TABLES.items()
        for pos, f in enumerate(schema.fields, start=1)
    ]


def empty_earlier_table(spark: SparkSession, name: str) -> None:
    """Overwrite the registered table ``name``, wherever it lies, with no rows; dropping it would leave its files."""
    table = catalog_name(spark, name)
    if spark.catalog.tableExists(table):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        spark.table(table).limit(0).write.mode("overwrite").parquet(details["Location"])


def create_warehouse(spark: SparkSession, raw: dict[str, DataFrame], location: str) -> DataFrame:
    """Check the raw tables' columns, then (re)create the four tables empty.

    Only the raw tables' column names are read. Earlier tables of the same
    names are dropped and their folders overwritten. Returns one row per
    table and column with its 1-based position and Spark type name, read back
    from the created tables.
    """
    check_raw_columns({name: df.columns for name, df in raw.items()})
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        empty_earlier_table(spark, name)
        write_table(spark.createDataFrame([], schema), location, name)
    listing = None
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        created = spark.table(catalog_name(spark, name))
        if {f.name: f.dataType for f in created.schema.fields} != {f.name: f.dataType for f in schema.fields}:
            raise RuntimeError(f"{name} was not created with its declared columns")
        cols = created.select(schemas.column_names(schema)).schema.fields
        rows = spark.createDataFrame(
            [(name, f.name, pos, f.dataType.simpleString()) for pos, f in enumerate(cols, start=1)],
            "table_name string, column_name string, ordinal int, data_type string",
        )
        listing = rows if listing is None else listing.unionByName(rows)
    return listing


def raw_tables_present(spark: SparkSession, raw_folder: str) -> dict[str, str]:
    """Which raw tables exist in ``raw_folder`` and in which format ('parquet' or 'csv')."""
    found = {}
    for name in schemas.RAW_TABLES:
        if path_exists(spark, tables.table_path(raw_folder, name)):
            found[name] = "parquet"
        elif path_exists(spark, csv_export.csv_folder(raw_folder, name)):
            found[name] = "csv"
    return found


def generate_raw_tables(
    spark: SparkSession,
    raw_folder: str,
    customers: int = 5_000,
    products: int = 500,
    transactions: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Generate the three raw tables and export them as headered CSV folders."""
    cust = generate.generate_customers(spark, customers, seed)
    prod = generate.generate_products(spark, products, seed)
    tx = generate.generate_transactions(cust, prod, transactions, seed)
    return csv_export.write_raw_csv(
        {"retail_customers": cust, "retail_products": prod, "retail_transactions": tx}, raw_folder
    )


def read_raw_input(
    spark: SparkSession,
    raw_folder: str,
    generate_if_missing: bool = True,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> dict[str, DataFrame]:
    """The three raw tables with declared schemas; generated when none exist, an
    error when only some exist. CSV fields equal to one of ``null_tokens`` are NULL."""
    found = raw_tables_present(spark, raw_folder)
    if not found and generate_if_missing:
        log.info("no raw tables in %s: generating stand-in tables", raw_folder)
        generate_raw_tables(spark, raw_folder)
        found = raw_tables_present(spark, raw_folder)
    missing = [n for n in schemas.RAW_TABLES if n not in found]
    if missing:
        raise FileNotFoundError(f"partial raw input in {raw_folder}: missing {', '.join(missing)}")
    raw = {}
    for name, fmt in found.items():
        if fmt == "parquet":
            raw[name] = tables.read_table(spark, raw_folder, name)
        else:
            path = csv_export.csv_folder(raw_folder, name)
            header = spark.read.options(**csv_export.READ_OPTIONS).csv(path).columns
            if name == "retail_transactions" and "ingested_at" not in header:
                # Generated order lines carry no delivery time: each is taken as
                # delivered at the start of its order day.
                lines = csv_export.read_csv_table(spark, path, schemas.ORDER_LINE, name, null_tokens)
                raw[name] = lines.withColumn("ingested_at", F.col("order_date").cast("timestamp_ntz"))
            else:
                raw[name] = csv_export.read_csv_table(spark, path, schemas.RAW_TABLES[name], name, null_tokens)
    return raw


def build_warehouse_tables(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tx = raw["retail_transactions"]
    return {
        "dim_customers": etl.build_dim_customers(raw["retail_customers"]),
        "dim_products": etl.build_dim_products(raw["retail_products"]),
        "dim_dates": etl.date_dimension(spark, tx),
        FACT: etl.build_fact_transactions(tx),
    }


def table_counts(spark: SparkSession, location: str, names) -> DataFrame:
    out = None
    for name in names:
        one = read_table(spark, location, name).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def refresh_warehouse(
    spark: SparkSession, raw_folder: str, location: str, generate_if_missing: bool = True
) -> DataFrame:
    """The whole load: read (or first generate) the raw tables, replace the four
    star-schema tables, and return each table's row count after the load."""
    raw = read_raw_input(spark, raw_folder, generate_if_missing)
    check_raw_columns({name: df.columns for name, df in raw.items()})
    for name, df in raw.items():
        log.info("raw %s: %d rows", name, df.count())
    for name, df in build_warehouse_tables(spark, raw).items():
        write_table(df, location, name)
    return table_counts(spark, location, schemas.WAREHOUSE_TABLES)


def query_warehouse(spark: SparkSession, location: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL over the warehouse tables, exposed under their names while the text is resolved.
    Values belong in ``args`` (named parameters), never spliced into the text."""
    warehouse = read_warehouse(spark, location)
    for name, df in warehouse.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args or {})
    finally:
        for name in warehouse:
            spark.catalog.dropTempView(name)
