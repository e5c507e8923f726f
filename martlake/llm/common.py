"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import checkpoint_root

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<binary>": pa.list_(pa.binary()),
    "array<double>": pa.list_(pa.float64()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


#: Lowers A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a text as runs of letters and digits, with A-Z lowered."""
    return (text or b"").translate(WORD_TABLE).split()


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a flat DDL string such as ``"doc_id long, text string"``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])


def parts_of(batch: pa.RecordBatch, most_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about this size, which bounds what a task holds as Python values."""
    rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, most_bytes))
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def map_rows(rows: DataFrame, schema: str, start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Turn each row into any number of rows of ``schema``, in Python, without a shuffle.

    ``start`` runs once per task and returns the function applied to the values
    of each row, so models and tables are prepared once and not per row.
    """
    kinds = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in (part for whole in batches for part in parts_of(whole)):
            made = [row for values in zip(*(c.to_pylist() for c in batch.columns)) for row in function(*values)]
            if made:
                columns = zip(*made)
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)

    return rows.mapInArrow(run, schema)


def text_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the UTF-8 bytes of the text: all that the text scans read from a table."""
    return docs.select(F.col(key), F.col(text).cast("binary").alias(text))


def rewrite_texts(docs: DataFrame, start: Callable[[], Callable[..., tuple[bool, bytes | None]]], beside: str | None = None) -> DataFrame:
    """The documents, in all their own columns, that a function of the text keeps, with the text it returns.

    ``start`` runs once per task and returns the function. ``n_chars`` follows a
    changed text, if the documents have that column. The function also gets the value of
    the column ``beside``, if one is named; that column is left out of the result.
    """
    kept = [c for c in docs.columns if c != beside]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in (part for whole in batches for part in parts_of(whole)):
            more = [batch.column(beside).to_pylist()] if beside else []
            batch = batch.select(kept)
            at = batch.schema.get_field_index("text")
            old = batch.column(at).cast(pa.binary()).to_pylist()
            new = [function(*values) for values in zip(old, *more)]
            texts = [text for _, text in new]
            if texts != old:
                column = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
                batch = batch.set_column(at, batch.schema.field(at), column)
                size = batch.schema.get_field_index("n_chars")
                if size >= 0:
                    field = batch.schema.field(size)
                    sizes = [
                        n if text == before else len(text.decode())
                        for n, text, before in zip(batch.column(size).to_pylist(), texts, old)
                    ]
                    batch = batch.set_column(size, field, pa.array(sizes, field.type))
            yield batch.filter(pa.array([keep for keep, _ in new], pa.bool_()))

    return docs.mapInArrow(run, docs.select(kept).schema)


def unused_name(rows: DataFrame, name: str) -> str:
    """A name that begins no column of ``rows``, for a column added on the way."""
    while any(c.lower().startswith(name.lower()) for c in rows.columns):
        name = f"_{name}"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` (bytes) and ``label`` (0 or 1) of up to ``rows`` labelled documents, half of them of either label.

    The choice depends only on the ids, so a model trained on it is the same in every run.
    """
    chosen = None
    for value in (0, 1):
        half = (
            labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("long").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows // 2)
        )
        chosen = half if chosen is None else chosen.union(half)
    chosen = chosen.dropDuplicates(["doc_id"])
    return text_bytes(docs).join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids and labels


def cut_lineage(rows: DataFrame) -> DataFrame:
    """The rows as written to the session's shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
