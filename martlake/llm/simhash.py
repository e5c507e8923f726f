"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Each text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near-duplicates. To find such pairs without comparing all of them,
fingerprints are cut into four quarters. If at most three bits differ, one
quarter is equal, and of the two 23-bit segments in the remaining bits one
differs in at most one bit. The binary Golay code sorts all 23-bit words into
4,096 balls; the balls of a segment and of its one-bit neighbours (one to six in
number) are its codeword indices, and segments one bit apart always share one.
A key is an equal quarter with a shared codeword index, so every linked pair
meets under at least one key; the exact bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import arrow_schema, cut_lineage, map_rows, table, text_bytes, unused_name
from martlake.llm.components import connected_components, star_links

#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the 23-bit binary Golay code.
GOLAY = 0b110001110101
SEGMENT_BITS = 23
#: Keys with more fingerprints than this are compared in blocks of about this size, each pair of blocks on its own.
BLOCK_ROWS = 2048


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*columns)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i : i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _remainders(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words, read as polynomials, by the generator."""
    words = words.copy()
    for bit in range(SEGMENT_BITS - 1, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


class GolayIndex:
    """Finds the codeword indices near 23-bit segments."""

    def __init__(self) -> None:
        errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(SEGMENT_BITS), n)]
        self.error = np.zeros(2048, np.int64)
        self.error[_remainders(np.array(errors, np.int64))] = errors
        self.low = _remainders(np.arange(1 << 12, dtype=np.int64))
        self.high = _remainders(np.arange(1 << 11, dtype=np.int64) << 12)

    def decode(self, words: np.ndarray) -> np.ndarray:
        """The 12-bit index of the only codeword within three bits of each word."""
        return (words ^ self.error[self.low[words & 0xFFF] ^ self.high[words >> 12]]) >> 11

    def near(self, words: np.ndarray) -> np.ndarray:
        """For each word a row of the indices of the word and its one-bit neighbours; repeats are -1."""
        flips = np.array([0, *(1 << b for b in range(SEGMENT_BITS))], np.int64)
        found = np.sort(self.decode(words[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        return found


def fingerprint_keys(prints: np.ndarray, golay: GolayIndex) -> tuple[np.ndarray, np.ndarray]:
    """All keys of 64-bit fingerprints, with the place of the fingerprint that each belongs to."""
    quarters = [(prints >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    keys, places = [], []
    for i in range(4):
        a, b, c = (quarters[j] for j in range(4) if j != i)
        rest = a | b << 16 | c << 32
        for half in range(2):
            near = golay.near((rest >> (24 * half)) & ((1 << SEGMENT_BITS) - 1))
            row, column = np.nonzero(near >= 0)
            keys.append((2 * i + half) << 28 | quarters[i][row] << 12 | near[row, column])
            places.append(row)
    return np.concatenate(keys), np.concatenate(places)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayIndex()
    for batch in batches:
        node, bits = (np.asarray(c) for c in batch.columns)
        keys, places = fingerprint_keys(bits.view(np.uint64), golay)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, node[places], bits[places])], ["key", "node", "bits"])


def _linked(keys: np.ndarray, nodes: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key within the bit distance, as stars; rows are sorted by key."""
    a = b = np.zeros(0, np.int64)
    found, waiting = [], 0
    at, step = np.arange(len(keys)), 0
    while at.size:
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        found.append((nodes[near], nodes[near + step]))
        waiting += near.size
        if waiting > 1_000_000 or not at.size:
            a, b = star_links(*(np.concatenate([x, *y]) for x, y in zip((a, b), zip(*found))))
            found, waiting = [], 0
    return a, b


def _link_sorted(distance: int, fields: int):
    """Reads rows sorted by ``fields`` key columns, then node and bits, some whole keys at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def out(rows: list[np.ndarray]) -> pa.RecordBatch:
            change = np.any([x[1:] != x[:-1] for x in rows[:fields]], axis=0)
            group = np.concatenate([[0], np.cumsum(change)])
            a, b = _linked(group, rows[-2], rows[-1].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=arrow_schema("a long, b long"))

        for batch in batches:
            rows = [np.asarray(c) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            if len(held[0]) > 100_000:
                last = np.all([x == x[-1] for x in held[:fields]], axis=0)
                cut = int(np.argmax(last))
                if cut:
                    yield out([x[:cut] for x in held])
                    held = [x[cut:] for x in held]
        if held and len(held[0]):
            yield out(held)

    return run


def fingerprint_links(prints: DataFrame, distance: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` (three at most) bits.

    ``prints`` has ``node`` and ``bits``, one row per distinct fingerprint. Within a
    key only enough links to connect its near fingerprints are returned, not all
    pairs. Keys with more than ``block_rows`` fingerprints are dealt out as pairs of
    blocks to separate groups, so that no key has to fit in one task.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints that differ in 0 to 3 bits")
    keys = prints.select("node", "bits").mapInArrow(_emit_keys, "key long, node long, bits long")
    keys = keys.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    common = keys.where(F.col("size") <= block_rows).select("key", "node", "bits").sortWithinPartitions("key")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    large = (
        keys.where(F.col("size") > block_rows)
        .withColumn("blocks", blocks)
        .withColumn("own", F.expr("cast(pmod(xxhash64(bits), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "bits")
        .repartition("key", "x", "y")
        .sortWithinPartitions("key", "x", "y")
    )
    return common.mapInArrow(_link_sorted(distance, 1), "a long, b long").union(
        large.mapInArrow(_link_sorted(distance, 3), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Letters A-Z count as
    lower case, words are separated by ASCII white space. Null texts and texts
    without words have fingerprint zero and are linked like any other; a text
    shorter than a shingle is one shingle. Rows without a ``doc_id`` keep a null
    ``component_id`` unless they share a group with others. Equal texts are one
    node of the graph, so thousands of copies cost no more than one.
    """

    def start():
        def one(doc_id, text):
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (value >> 63 << 64)

        return one

    prints = cut_lineage(map_rows(text_bytes(docs), "doc_id long, bits long", start))
    nodes = cut_lineage(
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("bits"))
    )
    groups = connected_components(fingerprint_links(nodes, distance))
    placed = nodes.join(groups, "node", "left").select("bits", "least", F.coalesce("component", "node").alias("component"))
    # Joining on a copy of the key lets adaptive execution split a very large component.
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.max("component").alias("of"))
    named = placed.join(names.select("of", "component_id"), F.col("component") == F.col("of")).select("bits", "component_id")
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document: they stay or go together, and go
    only if each of them has a near-duplicate under a smaller id. Rows without a
    ``doc_id`` cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle_words, distance).where("doc_id is not null")
    name = unused_name(docs, "copy")
    copies = found.groupBy(F.col("doc_id").alias(name)).agg(F.bool_and(F.expr("doc_id <> component_id")).alias("extra"))
    return docs.join(copies.where("extra").select(name), F.col("doc_id") == F.col(name), "left_anti")


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
