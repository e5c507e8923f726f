"""Mine collocations: phrases whose words stand together more often than their parts suggest.

Texts are parsed into chunks that begin wherever a word's hash says so, whatever stands
around it, and reach a few words into the next chunk. Repeated passages thus give the same
chunks, which are kept once with their frequency. Phrases are counted inside the distinct
chunks, weighted by it; of two chunks that overlap, the one in which a phrase begins counts it.

Phrases are counted by length. A longer one is only counted where both phrases inside it
that are one word shorter are frequent enough: a bitmap of fixed size tells, which may let
others through but loses none. Counts are therefore exact, whatever the corpus holds.

Null and empty texts have no words, a missing language counts as ``und``, rows delivered
twice count twice, and a table without frequent phrases gives an empty result. Texts of any
length are parsed whole, chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import arrow_schema, cut_lineage, map_rows, table

LONGEST = 5
#: In long pieces a chunk begins at about one word in so many, and after so many words at the latest.
CHUNK_EVERY, CHUNK_MOST = 16, 64
#: Lowers A-Z, and turns tabs into spaces and everything that ends a piece into a line feed.
PIECES = bytes(
    10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
COUNTS = "lang string, phrase string, times long"
FILTER_BITS, BLOCK_BITS = 27, 16
#: Copies of the counts of single words, which are parts of very many phrases.
WORD_COPIES = 16


def chunks(words: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """The chunks of a piece, each with the number of words that belong to no later chunk.

    A piece that would hardly have two is one chunk: its own ends are found again wherever it is repeated.
    """
    if len(words) <= 2 * CHUNK_EVERY:
        if words:
            yield b" ".join(words), len(words)
        return
    begin = 0
    for i in range(1, len(words) + 1):
        if i == len(words) or i - begin == CHUNK_MOST or crc32(words[i]) % CHUNK_EVERY == 0:
            yield b" ".join(words[begin : i + LONGEST - 1]), i - begin
            begin = i


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of each language: ``lang``, ``chunk``, ``own`` words and how many ``times`` it occurs."""

    def start():
        def one(lang, text):
            for piece in (text or b"").translate(PIECES).split(b"\n"):
                for chunk, own in chunks(piece.split()):
                    yield lang, chunk, own

        return one

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    rows = map_rows(texts, "lang string, chunk binary, own long", start)
    return rows.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


def filter_places(langs: pa.Array, vocabulary: pa.Array, lang_ids: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The bit that stands for each phrase; ``grams`` holds one row of word ids for each."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary.to_pylist()], np.uint64)
    mixed = np.array([xxhash.xxh64_intdigest(w) for w in langs.to_pylist()], np.uint64)[lang_ids]
    for column in grams.T:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[column]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For space-joined words: where each text begins, the ids of all words, and the word of each id."""
    split = pc.split_pattern(texts.cast(pa.string()), " ")
    words = split.flatten().dictionary_encode()
    return split.offsets.to_numpy(), words.indices.to_numpy().astype(np.int64), words.dictionary


def gathered(batches: Iterator[pa.RecordBatch], most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Batches joined up to about this size, in which more phrases are equal."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= most_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def count_in_chunks(batch: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """How often each phrase of ``size`` words begins in the own words of the batch's chunks.

    Phrases are left out if one of those inside them, a word shorter, isn't in the bitmap ``frequent``.
    """
    lang = batch.column("lang").dictionary_encode()
    begins, ids, vocabulary = words_of(batch.column("chunk"))
    lengths = np.diff(begins)
    chunk = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(ids)) - begins[:-1][chunk]
    own = batch.column("own").to_numpy()
    firsts = np.flatnonzero((at < own[chunk]) & (at + size <= lengths[chunk]))
    langs = lang.indices.to_numpy().astype(np.int64)
    if frequent is not None and len(firsts):
        # Windows that reach into the next chunk are looked up too; no phrase in ``firsts`` uses them.
        inner = np.lib.stride_tricks.sliding_window_view(ids, size - 1)
        places = filter_places(lang.dictionary, vocabulary, langs[chunk[: len(inner)]], inner)
        known = (frequent[places >> 3] >> (7 - (places & 7))) & 1 == 1
        firsts = firsts[known[firsts] & known[firsts + 1]]
    if not len(firsts):
        return pa.RecordBatch.from_pylist([], schema=arrow_schema(COUNTS))
    # Each phrase becomes one integer, word by word; where it would get too large, the phrases so far are numbered anew.
    same, most = langs[chunk[firsts]], len(lang.dictionary)
    for offset in range(size):
        if most * len(vocabulary) >= 2**62:
            same, most = np.unique(same, return_inverse=True)[1], len(firsts)
        same, most = same * len(vocabulary) + ids[firsts + offset], most * len(vocabulary)
    _, one, same = np.unique(same, return_index=True, return_inverse=True)
    times = np.zeros(len(one), np.int64)
    np.add.at(times, same, batch.column("times").to_numpy()[chunk[firsts]])
    examples = firsts[one]
    words = [vocabulary.take(pa.array(ids[examples + offset])) for offset in range(size)]
    phrases = pc.binary_join_element_wise(*words, " ")
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(langs[chunk[examples]])), phrases, pa.array(times)], schema=arrow_schema(COUNTS)
    )


def phrase_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of 2**27 bits (16 MB) in which the bit of every given phrase of ``size`` words is set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            _, ids, vocabulary = words_of(batch.column("phrase"))
            place = filter_places(lang.dictionary, vocabulary, lang.indices.to_numpy(), ids.reshape(-1, size))
            yield pa.RecordBatch.from_arrays([pa.array(place >> BLOCK_BITS), pa.array(place % 2**BLOCK_BITS)], ["block", "bit"])

    def pack():
        def one(block, bits):
            marks = np.zeros(2**BLOCK_BITS, bool)
            marks[bits] = True
            yield block, np.packbits(marks).tobytes()

        return one

    bits = phrases.select("lang", "phrase").mapInArrow(places, "block long, bit long")
    blocks = map_rows(bits.groupBy("block").agg(F.collect_set("bit").alias("bits")), "block long, marks binary", pack)
    bitmap = np.zeros((2 ** (FILTER_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
    for block, marks in blocks.collect():  # never more than the bitmap
        bitmap[block] = np.frombuffer(marks, np.uint8)
    return bitmap.reshape(-1)


def frequent_phrases(dictionary: DataFrame, min_count: int) -> list[DataFrame]:
    """For each length from one word on, the phrases that occur at least ``min_count`` times, with their counts."""
    context, found, frequent = dictionary.sparkSession.sparkContext, [], None
    for size in range(1, LONGEST + 1):

        def count(batches: Iterator[pa.RecordBatch], size=size, frequent=frequent) -> Iterator[pa.RecordBatch]:
            for batch in gathered(batches):
                yield count_in_chunks(batch, size, frequent and frequent.value)

        counted = dictionary.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
        found.append(cut_lineage(counted.where(F.col("times") >= min_count)))
        if size < LONGEST:
            frequent = context.broadcast(phrase_filter(found[-1], size))
    return found


def best_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases with ``l``, ``r``, ``n`` and ``score`` of the cut that scores lowest.

    A cut after k words scores floor(1000 * a * n / (l * r)), where ``l`` and ``r`` count its two parts.
    """
    copy = F.pmod(F.hash("phrase"), F.lit(WORD_COPIES))
    parts = (
        phrases.withColumn("words", F.split("phrase", " "))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumn("side", F.explode(F.array(F.lit("l"), F.lit("r"))))
        .withColumn("cut", F.when(F.col("side") == "l", F.expr("slice(words, 1, k)")).otherwise(F.expr("slice(words, k + 1, size(words))")))
        .select("lang", "phrase", "a", "k", "side", F.array_join("cut", " ").alias("part"), F.when(F.size("cut") == 1, copy).otherwise(0).alias("copy"))
    )
    copies = F.when(F.instr("phrase", " ") == 0, F.sequence(F.lit(0), F.lit(WORD_COPIES - 1))).otherwise(F.array(F.lit(0)))
    known = counts.select("lang", F.col("phrase").alias("part"), "times", F.explode(copies).alias("copy"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "anlr"}
    return (
        parts.join(known, ["lang", "part", "copy"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(*(F.max(F.when(F.col("side") == side, F.col("times"))).alias(side) for side in "lr"))
        .join(F.broadcast(totals), "lang")  # one row per language
        .withColumn("score", F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"]))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )


def collocations(docs: DataFrame, min_count: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words in each language, ranked from 1 by score, count and text.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the number
    ``n`` of words in the language, and ``score``. A phrase that never occurs outside a longer one is left out.
    """
    dictionary = cut_lineage(chunk_dictionary(docs))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    by_size = frequent_phrases(dictionary, min_count)
    phrases = reduce(DataFrame.union, by_size[1:]).withColumnRenamed("times", "a")
    # A longer phrase that is as frequent implies one that is longer by a single word.
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    inside = (
        reduce(DataFrame.union, by_size[2:])
        .select("lang", F.explode(inner).alias("inner"), "times")
        .groupBy("lang", F.array_join("inner", " ").alias("phrase"))
        .agg(F.max("times").alias("longer"))
    )
    free = phrases.join(inside, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer")
    scored = best_cuts(free, reduce(DataFrame.union, by_size), totals)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of several shares, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of every language in all documents."""
    return collocations(table(spark, folder, "documents"))
