"""Continuously parse newly landed transaction CSV files, each line once.

The stream delivers landed lines ``(file_name, line_no, line)``. Each micro-batch drops
lines that an earlier one has stored, parses the rest exactly as
``csv_lines.parse_transaction_lines`` does, and writes four tables keyed by batch id:

* ``landed``      - accepted, typed order lines;
* ``quarantine``  - rejected lines with the raw text and a reason;
* ``processed``   - accepted and rejected counts per file;
* ``headers``     - the header line of each file.

A file's lines may thus be spread over several batches, if its first line comes first; lines
that come before it are quarantined. A batch replayed after a failure rewrites its own
partitions, so nothing is applied twice, and the stream checkpoint resumes after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.plans.warehouse import path_exists
from martlake.sources import csv_lines
from martlake.sources.csv_lines import PARSED_COLUMNS, judge_lines, sort_lines
from martlake.streaming.fact_stream import _start


NO_HEADER = "line before its file's header"


def _earlier(spark: SparkSession, location: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """What other batches have written to a table."""
    path = os.path.join(location, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return written.where(F.col("batch_id") != F.lit(int(batch_id))).drop("batch_id")


def apply_batch(spark: SparkSession, location: str, batch: DataFrame, batch_id: int) -> None:
    place = "file_name string, line_no bigint"
    lines = batch.select("file_name", "line_no", "line")
    files = lines.select("file_name").distinct()
    for name in ("landed", "quarantine"):
        done = _earlier(spark, location, name, batch_id, place).join(files, "file_name", "left_semi")
        lines = lines.join(done, ["file_name", "line_no"], "left_anti")
    known = _earlier(spark, location, "headers", batch_id, f"{place}, line string").join(files, "file_name", "left_semi")
    lines = lines.join(known, ["file_name", "line_no"], "left_anti").unionByName(known)
    begun = lines.groupBy("file_name").agg(F.min("line_no").alias("first")).join(known.select("file_name", F.lit(1).alias("known")), "file_name", "left")
    begun = begun.where("first = 1 or known = 1").select("file_name")
    judged = judge_lines(lines.join(begun, "file_name", "left_semi")).persist()  # parsed once for three tables
    parsed = sort_lines(judged)
    part = f"batch_id={batch_id}"
    early = lines.join(begun, "file_name", "left_anti").withColumn("reason", F.lit(NO_HEADER))
    counts = parsed.file_counts.unionByName(
        early.groupBy("file_name").agg(F.lit(0).cast("long").alias("accepted"), F.count(F.lit(1)).alias("rejected"))
    )
    headers = (
        lines.join(begun, "file_name", "left_semi").where(csv_lines.clean_line("line") != "")
        .groupBy("file_name").agg(F.min("line_no").alias("line_no"), F.min_by("line", "line_no").alias("line"))
        .join(known, "file_name", "left_anti")
    )
    parsed.accepted.write.mode("overwrite").parquet(os.path.join(location, "landed", part))
    parsed.rejected.unionByName(early).write.mode("overwrite").parquet(os.path.join(location, "quarantine", part))
    headers.write.mode("overwrite").parquet(os.path.join(location, "headers", part))
    counts.write.mode("overwrite").parquet(os.path.join(location, "processed", part))
    judged.unpersist()


def start_csv_landing(
    source: DataFrame, location: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, location, batch, batch_id)

    return _start(source, handle, checkpoint, available_now, processing_time)


def read_landed(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(os.path.join(location, "landed")).select(PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(os.path.join(location, "quarantine")).select("file_name", "line_no", "line", "reason")


def read_processed(spark: SparkSession, location: str) -> DataFrame:
    counts = spark.read.parquet(os.path.join(location, "processed"))
    return counts.groupBy("file_name").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
