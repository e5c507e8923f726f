"""Parse landed transaction CSV files held one text line per row.

Input rows are ``(file_name, line_no, line)``. Each file starts with a header
naming the twelve order-line columns, in an order that may differ per file.
Parsing is pure Column expressions: a file's header is found with one
aggregate per file and joined back on ``file_name`` (one row per file), and
every data line is split, unquoted, bound by header name, validated and typed
on its own, so the lines of one file spread over many tasks.

Rules:

* a leading byte-order mark and trailing carriage returns are removed;
  empty lines are skipped;
* the first remaining line of a file is its header; later lines equal to it are skipped;
* fields split on commas outside double quotes and are trimmed of spaces; a
  quoted field loses its quotes and doubled quotes become one;
* empty fields and the tokens ``NA``, ``null``, ``N/A`` are NULL;
* a line is rejected when a quote is left open, its field count differs
  from the header's, ``order_date`` is not a real ``yyyy-MM-dd`` date,
  ``quantity`` is not an optionally signed integer, or an amount is not an
  optionally signed plain decimal.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake import schemas

NULL_TOKENS = ("", "NA", "null", "N/A")
#: A code point that is never a character, put in place of the commas that separate fields.
FIELD_END = "\uffff"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ORDER_LINE_COLUMNS = schemas.column_names(schemas.ORDER_LINE)
ORDER_LINE_TYPES = {f.name: f.dataType for f in schemas.ORDER_LINE.fields}
AMOUNT_COLUMNS = ("unit_price", "discount", "revenue", "cost", "profit")
PARSED_COLUMNS = ["file_name", "line_no", *ORDER_LINE_COLUMNS]
HEADER = "header"  # marks header lines, which are skipped rather than rejected


@dataclass
class ParsedLines:
    """Accepted order lines, quarantined lines with a reason, and per-file counts."""

    accepted: DataFrame
    rejected: DataFrame
    file_counts: DataFrame


def clean_line(line) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r+$", "")


def _field_value(x: Column) -> Column:
    t = F.trim(x)
    quoted = t.rlike('(?s)^".*"$')
    inner = F.regexp_replace(F.regexp_extract(t, '(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(t)


def fields_of(text: Column) -> Column:
    """Field values of a cleaned line: split outside quotes, trimmed, unquoted."""
    # Between quotes, every second piece lies outside them; one pass whatever the number of quotes.
    pieces = F.transform(
        F.split(text, '"', -1), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit(FIELD_END))).otherwise(s)
    )
    return F.transform(F.split(F.array_join(pieces, '"'), FIELD_END, -1), _field_value)


def _as_null(v: Column) -> Column:
    return F.when(v.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def _check(col: str, text: Column) -> Column:
    """True when a non-NULL field text is invalid for its column."""
    if col == "order_date":
        ok = text.rlike(DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    elif col == "quantity":
        ok = text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()
    elif col in AMOUNT_COLUMNS:
        ok = text.rlike(DECIMAL_TEXT) & text.try_cast(ORDER_LINE_TYPES[col]).isNotNull()
    else:
        raise ValueError(f"{col} is not a typed column")
    return text.isNotNull() & ~ok


def _typed(col: str, text: Column) -> Column:
    if col == "order_date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if col == "quantity" or col in AMOUNT_COLUMNS:
        return text.try_cast(ORDER_LINE_TYPES[col])
    return text


def parse_transaction_lines(lines: DataFrame) -> ParsedLines:
    """Split landed CSV lines into typed accepted order lines and quarantined lines."""
    return sort_lines(judge_lines(lines))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers and empty ones: typed columns, the raw ``line``, ``accepted`` and a ``reason`` if not."""
    cleaned = lines.select("file_name", "line_no", "line", clean_line("line").alias("text")).where(
        F.col("text") != ""
    )
    headers = cleaned.groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("header_text"),
        F.min("line_no").alias("header_line_no"),
        # Joining on a copy of the key gives both sides an exchange of their own, which
        # lets adaptive execution split the lines of a very large file.
        F.max("file_name").alias("_file"),
    ).drop("file_name")
    # Each side is split once, before the join. Every line's file has a header, so
    # a left join keeps the same rows; unlike an inner join it keeps the validity
    # filter below above the join instead of inside its per-row condition.
    headers = headers.withColumn("_header", fields_of(F.col("header_text")))
    lines_split = cleaned.withColumns({"_fields": fields_of(F.col("text")), "_quotes": _quote_count(F.col("text"))})
    body = lines_split.join(headers, F.col("file_name") == F.col("_file"), "left")
    is_header = (F.col("line_no") == F.col("header_line_no")) | (F.col("text") == F.col("header_text"))
    bound = {}
    for c in ORDER_LINE_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(c)).cast("int")
        bound[c] = _as_null(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))
    body = body.withColumns({f"_t_{c}": v for c, v in bound.items()})

    checks = [
        (is_header, HEADER),
        (F.col("_quotes") % 2 == 1, "open quote"),
        (F.size("_fields") != F.size("_header"), "field count"),
    ] + [(_check(c, F.col(f"_t_{c}")), f"invalid {c}") for c in ("order_date", "quantity", *AMOUNT_COLUMNS)]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        reason = reason.when(cond, F.lit(text))
    body = body.withColumn("reason", reason)

    accepted = F.col("reason").isNull()
    typed = [F.when(accepted, _typed(c, F.col(f"_t_{c}"))).alias(c) for c in ORDER_LINE_COLUMNS]
    return body.where(F.coalesce("reason", F.lit("")) != HEADER).select(
        "file_name", "line_no", *typed, "line", "reason", accepted.alias("accepted")
    )


def sort_lines(judged: DataFrame) -> ParsedLines:
    """The accepted and rejected lines among judged ones, and both counts per file."""
    counts = judged.groupBy("file_name").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    rejected = judged.where(~F.col("accepted")).select("file_name", "line_no", "line", "reason")
    return ParsedLines(judged.where("accepted").select(PARSED_COLUMNS), rejected, counts)


def load_csv_lines(lines: DataFrame, location: str) -> DataFrame:
    """Parse landed lines once and write them under ``location``: ``parsed`` (all of them, typed if
    accepted), ``quarantine`` (rejected, with a reason) and ``processed`` (counts per file).
    Returns the accepted lines as written."""
    spark = lines.sparkSession
    parsed_path = os.path.join(location, "parsed")
    judge_lines(lines).write.mode("overwrite").parquet(parsed_path)
    parsed = sort_lines(spark.read.parquet(parsed_path))
    parsed.rejected.write.mode("overwrite").parquet(os.path.join(location, "quarantine"))
    parsed.file_counts.write.mode("overwrite").parquet(os.path.join(location, "processed"))
    return parsed.accepted
