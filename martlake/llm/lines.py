"""Remove lines that many documents share, such as menus, notices and boilerplate.

Every line becomes a 128-bit hash with its document and position. The hashes are
partitioned by range and sorted by document and position, so that equal lines form
one run, read as a stream: only the rows of fewer than ``min_documents`` documents
are ever held. The ranges also cover the document, so a line that stands in a third
of all documents spreads over many tasks; the runs cut by a range's end are settled
from one summary for each of them. Texts don't take part: the result is a compressed
bitmap of the kept lines for each document, applied where the text is read anyway.

A document is a pair of id and text, so a row delivered twice counts once. Null and
empty texts are one empty line, rows without an id are kept apart by their texts, and
an empty table gives an empty result. Lines differ only if their keys do: a key is the
line without white space at its ends, with A-Z lowered.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import arrow_schema, cut_lineage, map_rows, rewrite_texts, table, unused_name

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLANKS = b" \t\n\x0b\x0c\r"
LINE = ["key", "doc_id", "digest", "position"]
#: A dropped line, or a line of a run that goes on in other partitions: then with its ``key``, and on the
#: first line of the run with the number of its documents.
VERDICT = "doc_id long, digest long, position long, key binary, partition long, documents long"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line with a key of at least ``min_chars`` characters: its hash, document and position."""

    def start():
        def one(doc_id, text, digest):
            for position, line in enumerate((text or b"").split(b"\n")):
                key = line.strip(BLANKS).translate(LOWER)
                if len(key.decode()) >= min_chars:
                    yield xxhash.xxh3_128_digest(key), doc_id, digest, position

        return one

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("digest"))
    return map_rows(rows, "key binary, doc_id long, digest long, position long", start)


def judge_runs(rows: Iterable[tuple], partition: int, min_documents: int, keep_first: bool) -> Iterator[tuple]:
    """Rows of ``VERDICT`` from the sorted lines of one partition."""
    run, last, documents, first, held = None, None, 0, None, []
    opening = True  # the partition's first run may have begun in an earlier one

    def close(at_edge: bool) -> Iterator[tuple]:
        if at_edge:
            yield (*first, run, partition, documents)
            yield from ((*line, run, partition, 0) for line in held)
        elif documents >= min_documents and not keep_first:
            yield (*first, None, partition, 0)

    for key, doc_id, digest, position in rows:
        line = (doc_id, digest, position)
        if key != run:
            if run is not None:
                yield from close(opening)
                opening = False
            run, last, documents, first, held = key, line, 1, line, []
            continue
        if line == last:  # of a row that was delivered twice
            continue
        documents += line[:2] != last[:2]
        last = line
        if documents < min_documents:
            held.append(line)
        else:
            yield from ((*other, None, partition, 0) for other in (*held, line))
            held = []
    if run is not None:
        yield from close(True)


def repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``digest`` (of the text) and ``position`` of every line found in ``min_documents`` documents or more.

    With ``keep_first``, the first of equal lines, by document id and position, is left out.
    """
    kinds = arrow_schema(VERDICT)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = judge_runs(rows, TaskContext.get().partitionId(), min_documents, keep_first)
        while block := [row for row, _ in zip(found, range(50_000))]:
            columns = [pa.array(c, k.type) for c, k in zip(zip(*block), kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    ordered = line_keys(docs, min_chars).repartitionByRange("key", "doc_id", "digest").sortWithinPartitions(*LINE)
    verdicts = cut_lineage(ordered.mapInArrow(judge, VERDICT))
    cut_runs = verdicts.where(F.col("key").isNotNull())
    totals = cut_runs.groupBy(F.col("key").alias("run")).agg(
        F.sum("documents").alias("total"), F.min("partition").alias("begins")
    )
    settled = cut_runs.join(totals, F.col("key") == F.col("run")).where(F.col("total") >= min_documents)
    if keep_first:
        settled = settled.where((F.col("documents") == 0) | (F.col("partition") > F.col("begins")))
    where = ["doc_id", "digest", "position"]
    return verdicts.where(F.col("key").isNull()).select(where).union(settled.select(where))


@lru_cache(1000)
def pack(n_lines: int, dropped: tuple[int, ...]) -> bytes:
    """A compressed bitmap with a one for every line that stays."""
    keep = np.ones(n_lines, bool)
    keep[list(dropped)] = False
    return zlib.compress(np.packbits(keep).tobytes())


def unpack(bitmap: bytes, n_lines: int) -> np.ndarray:
    """The bitmap as a boolean for every line."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines).astype(bool)


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (xxhash64 of the text), ``n_lines`` and ``keep``, its bitmap.

    For the other arguments see ``repeated_lines``.
    """
    text = F.coalesce("text", F.lit(""))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    none = F.lit(None).cast("long")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("digest"), none.alias("position"), (breaks + 1).cast("long").alias("n_lines"))
    dropped = repeated_lines(docs, min_documents, min_chars, keep_first).withColumn("n_lines", none)
    # Groups are single documents; collect_list leaves out the null that stands for the size.
    grouped = sizes.union(dropped).groupBy("doc_id", "digest").agg(
        F.max("n_lines").alias("n_lines"), F.collect_list("position").alias("dropped")
    )

    def start():
        return lambda doc_id, digest, n_lines, dropped: [(doc_id, digest, n_lines, pack(n_lines, tuple(dropped)))]

    return map_rows(grouped, "doc_id long, digest long, n_lines long, keep binary", start)


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str) -> DataFrame:
    """The documents with their bitmaps in a column ``name``."""
    right = bitmaps.select(
        F.col("doc_id").alias(f"{name}_id"), F.col("digest").alias(f"{name}_digest"), F.col("keep").alias(name)
    )
    same = F.col("doc_id").eqNullSafe(F.col(f"{name}_id")) & (F.xxhash64("text") == F.col(f"{name}_digest"))
    return docs.join(right, same).drop(f"{name}_id", f"{name}_digest")


def kept_lines(text: bytes | None, bitmap: bytes) -> tuple[int, list[bytes]]:
    """The number of lines of a text, and those that its bitmap keeps."""
    lines = (text or b"").split(b"\n")
    return len(lines), [line for line, keep in zip(lines, unpack(bitmap, len(lines)).tolist()) if keep]


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """The documents, in all their columns, without the lines that ``repeated_lines`` finds. Null texts stay null."""
    name = unused_name(docs, "keep")

    def start():
        return lambda text, bitmap: (True, text and b"\n".join(kept_lines(text, bitmap)[1]))

    return rewrite_texts(with_bitmaps(docs, line_bitmaps(docs, min_documents, min_chars, keep_first), name), start, name)


def line_report(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Per document the number of its lines, of those dropped, and a digest of the text that is left."""
    docs = docs.select("doc_id", "text")

    def start():
        def one(doc_id, text, bitmap):
            n_lines, kept = kept_lines(text, bitmap)
            yield doc_id, n_lines, n_lines - len(kept), hashlib.sha256(b"\n".join(kept)).hexdigest()

        return one

    joined = with_bitmaps(docs, line_bitmaps(docs, min_documents), "keep")
    rows = joined.select("doc_id", F.col("text").cast("binary"), "keep")
    return map_rows(rows, "doc_id long, n_lines long, n_dropped long, kept_sha256 string", start)


def corpus_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten of them or more share."""
    return line_report(table(spark, folder, "documents"))
