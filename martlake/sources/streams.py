"""Streaming readers for raw tables landed as Parquet files.

A table may be one Parquet file inside a shared folder (read with a file-name
filter on that folder) or a folder of part files. New files that land later
are picked up by the running stream; ``max_files_per_trigger`` bounds each
micro-batch, so a long backlog is worked off in several.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlake.sources.tables import table_path

FILES_PER_BATCH = 500


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or one file)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    return stream_parquet(spark, table_path(folder, name), schema, max_files_per_trigger)
