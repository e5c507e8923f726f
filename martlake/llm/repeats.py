"""Remove passages that repeat earlier text, with suffix trees partitioned by prefix.

A passage repeats if a window of consecutive words also starts earlier in the
corpus. Suffixes that share a window share its words, so they can be grouped by
any few of these words, and each group builds its own small tree. Only chosen
places are looked at: in every window the five words with the smallest hash, the
*anchor*. Equal windows have equal anchors, and about one word in eight starts one.

1. Anchors are grouped by their words, the short prefix. One that stands alone
   repeats nothing. One whose surroundings (all windows over it) equal earlier
   ones repeats whole; no words have to be moved for that.
2. For the rest, where copies differ nearby, the surrounding words are fetched and
   each group builds the suffix tree of its surroundings. An inner node at least as
   deep as a window is a maximal repeat: every suffix below it but the earliest
   repeats as many words as the node is deep.
3. Prefixes with more suffixes than fit in memory are lengthened to whole windows.
   The tree of such a prefix is a single node, so an aggregation finds its earliest
   suffix and a join the others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import arrow_schema, cut_lineage, map_rows, table, text_bytes

WINDOW_WORDS = 20
PREFIX_WORDS = 5
#: Prefixes with more different surroundings than this are lengthened to whole windows.
GROUP_ROWS = 20_000
#: Prefixes with over 1/1000 of the anchors are dealt out over this many slices; there can be a thousand at most.
SLICES = 64
#: Documents looked at to find these prefixes, one in this many; it decides only where rows go.
LOOK_AT = 64
MULTIPLIER = 0x9E3779B97F4A7C15


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def anchors(words: list[bytes], window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """The anchors of a text: hash of the prefix, hash of the surroundings, and these as a start and an end in words."""
    size = len(words)
    short = min(PREFIX_WORDS, window)
    if size < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = _word_hashes(words)
    prefix = np.zeros(size - short + 1, np.uint64)
    for i in range(short):
        prefix = prefix * np.uint64(MULTIPLIER) + hashes[i : i + len(prefix)]
    prefix = _mixed(prefix)
    span = window - short + 1
    least = _slide(prefix, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), span, np.maximum) == prefix)
    start, end = np.maximum(at - (span - 1), 0), np.minimum(at + window, size)
    around = np.zeros(len(at), np.uint64)
    for i in range(2 * window - short):
        inside = start + i < end
        around = np.where(inside, around * np.uint64(MULTIPLIER) + hashes[np.minimum(start + i, size - 1)], around)
    around += (end - start).astype(np.uint64)
    if size < 2 * window - short:
        # Anchors of a very short text can share all their surroundings; counting them keeps each apart from itself.
        seen: dict[tuple, int] = {}
        for i, place in enumerate(zip(prefix[at].tolist(), start.tolist(), end.tolist())):
            seen[place] = seen.get(place, -1) + 1
            around[i] += np.uint64(seen[place] << 32)
    around = _mixed(around)
    return prefix[at].view(np.int64), around.view(np.int64), start, end


def _anchor_rows(docs: DataFrame, window: int, common: list[int]) -> DataFrame:
    """``prefix``, ``slice``, ``around``, ``doc_id`` and ``span``: the start times 256 plus the length, in words."""
    schema = "prefix long, slice long, around long, doc_id long, span long"
    spread = np.array(sorted(common), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if doc_id is None or not text:
                    continue
                prefix, around, start, end = anchors(text.split(), window)
                own = np.full(len(prefix), doc_id, np.int64)
                piece = np.where(np.isin(prefix, spread), 1 + doc_id % SLICES, 0)
                parts.append((prefix, piece, around, own, start * 256 + end - start))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema(schema))

    return text_bytes(docs).mapInArrow(run, schema)


def _common_prefixes(docs: DataFrame, window: int) -> list[int]:
    """Prefixes with over a thousandth of the anchors, as seen in some of the documents."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(LOOK_AT)) == 0)
    counts = _anchor_rows(some, window, []).groupBy("prefix").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[0] for r in counts.where(F.col("count") > max(50, total / 1000)).collect()]


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads anchors sorted by all columns; yields ``same`` (repeats whole) or not (to be compared), ``prefix``, ``doc_id``, ``span``.

    The first row of each surroundings is held back until the next group or
    surroundings shows whether its prefix occurs with others.
    """
    held = None  # the last first row so far: prefix, slice, around, doc_id, span, and whether it has been yielded

    for batch in batches:
        rows = [np.asarray(c) for c in batch.columns]
        if held is not None:
            rows = [np.append(h, r) for h, r in zip(held, rows)]
        prefix, piece, around, doc_id, span = rows[:5]
        done = np.zeros(len(prefix), bool)
        if held is not None:
            done[0] = held[5]
        group = np.append(True, (prefix[1:] != prefix[:-1]) | (piece[1:] != piece[:-1]))
        first = group | np.append(True, around[1:] != around[:-1])
        place = np.flatnonzero(first)
        # Among first rows, those next to one of the same group have company.
        company = np.zeros(len(place), bool)
        mates = ~group[place[1:]]
        company[1:] |= mates
        company[:-1] |= mates
        company |= piece[place] > 0
        chosen = place[company & ~done[place]]
        # A row that was delivered twice is no repeat of itself.
        earliest = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        repeated = np.flatnonzero((doc_id != doc_id[earliest]) | (span != span[earliest]))
        take = np.concatenate([repeated, chosen])
        if take.size:
            same = np.arange(take.size) < repeated.size
            yield pa.RecordBatch.from_arrays([pa.array(same), *(pa.array(c[take]) for c in (prefix, doc_id, span))], ["same", "prefix", "doc_id", "span"])
        last = place[-1]
        held = [c[last] for c in rows[:5]] + [bool(done[last] or company[-1])]
    # A first row still held back at the end stood alone.


def _suffixes(words: list[bytes], span: int, window: int) -> Iterator[tuple[int, list[bytes]]]:
    start, size = divmod(span, 256)
    for at in range(start, start + size - window + 1):
        yield at, words[at : at + window]


def suffix_leaves(text: bytes, doc_id: int, start: int, window: int) -> Iterator[tuple[bytes, int, int, int]]:
    """The suffixes of some words that hold a whole window: their bytes, ``doc_id``, place, and length of the window in bytes.

    Every word ends with a space, so that suffixes with the same first words stand together when sorted.
    """
    text += b" "
    edges = [0, *(m.end() for m in re.finditer(b" ", text))]
    for i, (first, last) in enumerate(zip(edges, edges[window:])):
        yield text[first:], doc_id, start + i, last - first


def _shared_words(one: tuple, other: tuple, window: int) -> int:
    """How many first words two suffixes share, or 0 if these are no whole window."""
    (a, _, _, size), b = one, other[0]
    if not b.startswith(a[:size]):
        return 0
    pairs = zip(a[size:].split(), b[size:].split())
    return window + sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], pairs))


def tree_repeats(leaves: list[tuple[bytes, int, int, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of what repeats an earlier suffix, by the deep inner nodes of the leaves' suffix tree.

    Sorted leaves and the words that neighbours share give the tree from the bottom up.
    Each finished node hands its earliest leaf to the node above. Every other leaf is
    named once, at the deepest node that also holds an earlier one.
    """
    leaves.sort()
    unfinished: list[tuple[int, tuple[int, int]]] = []  # depth of a node and the earliest leaf in it so far
    for leaf, following in zip(leaves, [*leaves[1:], None]):
        earliest = leaf[1:3]
        depth = _shared_words(leaf, following, window) if following else 0
        while unfinished and unfinished[-1][0] >= depth:
            words, other = unfinished.pop()
            if other != earliest:
                doc_id, start = max(other, earliest)
                yield doc_id, start, start + words
            earliest = min(other, earliest)
        if depth:
            unfinished.append((depth, earliest))


def _build_trees(window: int):
    """Reads suffixes sorted by prefix and builds one tree after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []

        def out(found) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        for batch in batches:
            found = []
            for prefix, doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if prefix != key:
                    found += tree_repeats(group, window)
                    key, group = prefix, []
                group += suffix_leaves(text, doc_id, start, window)
            yield out(found)
        yield out(tree_repeats(group, window))

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (in words, ends exclusive) of stretches covered by repeats of earlier windows."""
    if not PREFIX_WORDS <= window < 128:
        raise ValueError(f"a window has {PREFIX_WORDS} to 127 words")
    columns = ("prefix", "slice", "around", "doc_id", "span")
    rows = _anchor_rows(docs, window, _common_prefixes(docs, window)).repartition("prefix", "slice").sortWithinPartitions(*columns)
    found = cut_lineage(rows.mapInArrow(_compare_surroundings, "same boolean, prefix long, doc_id long, span long"))
    start, size = F.expr("span div 256"), F.expr("span % 256")
    whole = found.where("same").select("doc_id", start.alias("start"), (start + size).alias("end"))

    open_ends = found.where("not same")
    # Joins use a copy of the key, which gives both sides an exchange that adaptive execution can split.
    crowded = open_ends.groupBy("prefix").agg(F.max("prefix").alias("of"), F.count("*").alias("n"))
    crowded = crowded.where(F.col("n") > group_rows).select("of", F.lit(True).alias("deep"))
    wanted = open_ends.join(crowded, F.col("prefix") == F.col("of"), "left").groupBy("doc_id").agg(
        F.collect_list("prefix").alias("prefixes"),
        F.collect_list("span").alias("spans"),
        F.collect_list(F.coalesce("deep", F.lit(False)).cast("long")).alias("deep"),
    )

    def start_fetching():
        def one(text, doc_id, prefixes, spans, deep):
            if not prefixes:
                return
            words = text.split()
            for prefix, span, is_deep in zip(prefixes, spans, deep):
                if is_deep:
                    for at, suffix in _suffixes(words, span, window):
                        digest = hashlib.blake2b(b" ".join(suffix), digest_size=16).digest()
                        yield None, doc_id, at, digest
                else:
                    first, size = divmod(span, 256)
                    yield prefix, doc_id, first, b" ".join(words[first : first + size])

        return one

    texts = text_bytes(docs)
    fetched = texts.join(wanted, "doc_id", "left").select("text", "doc_id", "prefixes", "spans", "deep")
    suffixes = cut_lineage(map_rows(fetched, "prefix long, doc_id long, start long, words binary", start_fetching))
    trees = suffixes.where("prefix is not null").repartition("prefix").sortWithinPartitions("prefix")
    shallow = trees.mapInArrow(_build_trees(window), "doc_id long, start long, end long")
    deep = suffixes.where("prefix is null").select("words", "doc_id", "start").distinct()
    earliest = deep.groupBy("words").agg(
        F.max("words").alias("of"), F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")
    )
    earliest = earliest.where("n > 1").select("of", "first")
    later = deep.join(earliest, F.col("words") == F.col("of")).where(F.struct("doc_id", "start") > F.col("first"))
    return whole.union(shallow).union(later.select("doc_id", "start", (F.col("start") + window).alias("end")))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove every word inside a window that also starts earlier: in a smaller ``doc_id``, or before in the same text.

    Returns per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by single spaces. Windows are judged on the input, not on what
    is left. Words are separated by ASCII white space. Null texts have no words; rows
    without a ``doc_id`` have no place in the order and are left whole. Ids should be
    unique: rows that share one are taken for the same document.
    """
    spans = repeated_spans(docs, window, group_rows).groupBy("doc_id").agg(
        F.array_distinct(F.collect_list(F.expr("start * 4294967296 + end"))).alias("spans")
    )

    def start():
        def one(doc_id, text, spans):
            words = (text or b"").split()
            cover = np.zeros(len(words) + 1, np.int64)
            for span in spans or ():
                cover[span >> 32] += 1
                cover[span & 0xFFFFFFFF] -= 1
            keep = np.cumsum(cover)[:-1] == 0
            kept = [w for w, k in zip(words, keep.tolist()) if k] if spans else words
            yield doc_id, len(words), len(words) - len(kept), b" ".join(kept)

        return one

    joined = text_bytes(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return map_rows(joined, "doc_id long, n_words long, n_removed long, kept binary", start)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated words in all documents, with a digest of the words left."""
    cleaned = remove_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
