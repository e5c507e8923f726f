"""Remove benchmark passages from training documents with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton, whose
states stand for every passage that occurs in an item. Document words are fed to
it one by one while it tracks the longest passage that ends at each word. Where
that reaches a window of an item, the window's words are hit. Passages are cut
from the text; documents that consist mostly of them are dropped.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import cut_lineage, map_rows, plain_words, rewrite_texts, table, text_bytes, unused_name

WINDOW_WORDS = 10
#: Bytes of benchmark text in one automaton, which takes about 20 times as much memory in each Python worker.
#: A larger benchmark is searched part by part, and documents are read once for each.
PART_BYTES = 8_000_000
#: A document with more than this share of its words in benchmark passages is dropped, not cut.
MOST_HIT = 0.5
#: Copies of each text's passages when they are joined back, so that equal texts meet in several tasks.
COPIES = 16


class PassageAutomaton:
    """Generalised suffix automaton over the words of items, with the windows that end in each state.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. States are
    numbers into compact arrays; most have one outgoing word, which needs no table of its own.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.names = [name for name, _ in items]
        self.words: dict[bytes, int] = {}
        self.word, self.next = array("i", [-1]), array("i", [0])  # the first outgoing word and where it leads
        self.more: dict[int, dict[int, int]] = {0: {}}  # further outgoing words
        self.link, self.longest = array("i", [-1]), array("i", [0])
        texts = [[self.words.setdefault(word, len(self.words)) for word in plain_words(text)] for _, text in items]
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.item = array("i", [-1]) * len(self.link)  # an item with a full window that ends here
        self.others: dict[int, set[tuple[int, int]]] = {}  # more of them, and shorter windows: size and item
        self.least = array("i", [window + 1]) * len(self.link)
        for number, words in enumerate(texts):
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self._step(state, word), length + 1
                while self.longest[self.link[state]] >= size:
                    state = self.link[state]
                    length = self.longest[state]
                if length >= size:
                    self.least[state] = min(self.least[state], size)
                    if size == window and self.item[state] in (-1, number):
                        self.item[state] = number
                    else:
                        self.others.setdefault(state, set()).add((size, number))
        # The shortest window that ends a state's passages, its own or one of its suffixes'.
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.least[state] = min(self.least[state], self.least[self.link[state]])

    def _step(self, state: int, word: int) -> int:
        """Where a word leads from a state, or -1."""
        if self.word[state] == word:
            return self.next[state]
        more = self.more.get(state)
        return more.get(word, -1) if more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word) and state:
            self.word[state], self.next[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _add(self, longest: int, link: int, like: int | None = None) -> int:
        new = len(self.link)
        self.longest.append(longest)
        self.link.append(link)
        self.word.append(-1 if like is None else self.word[like])
        self.next.append(0 if like is None else self.next[like])
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the passages of ``state`` followed by ``word``."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._add(self.longest[state] + 1, self.link[target], target)
        self.link[target] = copy
        while state >= 0 and self._step(state, word) == target:
            self._lead(state, word, copy)
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self._step(last, word)
        if target >= 0:
            return self._split(last, word, target)
        new = self._add(self.longest[last] + 1, 0)
        while last >= 0 and (target := self._step(last, word)) < 0:
            self._lead(last, word, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, target)
        return new

    def windows(self, state: int) -> Iterator[tuple[int, int]]:
        """The size and item of all windows that end the passages of a state."""
        while state > 0:
            if self.item[state] >= 0:
                yield self.window, self.item[state]
            yield from self.others.get(state, ())
            state = self.link[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """The stretches of words inside windows, as (start, end), and the names of the windows' items."""
        stretches: list[tuple[int, int]] = []
        found: set[int] = set()
        numbers, link, longest, least = self.words, self.link, self.longest, self.least
        first, after, more = self.word, self.next, self.more
        state = length = 0
        for at, word in enumerate(words):
            number = numbers.get(word)
            if number is None:
                state = length = 0
                continue
            while True:
                if first[state] == number:
                    state = after[state]
                    break
                if state in more and (to := more[state].get(number)) is not None:
                    state = to
                    break
                state = link[state]  # ends at the root, which every known word leaves
                length = longest[state]
            length += 1
            if length < least[state]:
                continue
            size = 0
            for window, item in self.windows(state):
                if window <= length:
                    size = max(size, window)
                    found.add(item)
            if size:
                start = at + 1 - size
                while stretches and stretches[-1][1] >= start:
                    start = min(start, stretches.pop()[0])
                stretches.append((start, at + 1))
        return stretches, {self.names[item] for item in found}


def benchmark_parts(benchmark: DataFrame, part_bytes: int) -> tuple[int, Callable[[int], list[tuple[str | None, bytes]]]]:
    """The number of parts of about ``part_bytes`` in the benchmark, and a function that reads the items of one."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    items = items.where("length(text) > 0")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return parts, lambda number: [(r[0], bytes(r[1])) for r in items.where(part == number).collect()]


def merge_stretches(found: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, those that touch or overlap as one."""
    stretches: list[tuple[int, int]] = []
    for first, last in sorted(found):
        if stretches and first <= stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(stretches[-1][1], last)
        else:
            stretches.append((first, last))
    return stretches


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int, name: str) -> DataFrame:
    """The documents with the passages found by a search part by part, in columns that begin with ``name``.

    Only one part of the benchmark is held at a time, by the driver and by the workers. Its hits are written, once
    for each different text, and joined back by two hashes of the text, whatever the ids and other columns are.
    """
    context = docs.sparkSession.sparkContext
    hashes = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    texts = docs.select(*(h.alias(c) for h, c in zip(hashes, "ab")), F.col("text").cast("binary").alias("text"))
    lists = ["starts", "ends", "items"]
    schema = "a long, b long, starts array<long>, ends array<long>, items array<string>"
    parts, read = benchmark_parts(benchmark, part_bytes)
    found = []
    for number in range(parts):
        shared = context.broadcast(PassageAutomaton(read(number), window))

        def start(shared=shared):
            automaton = shared.value

            def one(a, b, text):
                stretches, names = automaton.scan(plain_words(text))
                if stretches:
                    yield a, b, [s for s, _ in stretches], [e for _, e in stretches], sorted(names - {None})

            return one

        hits = map_rows(texts, schema, start).groupBy("a", "b").agg(*(F.first(c).alias(c) for c in lists))
        found.append(cut_lineage(hits))
        shared.destroy()
    merged = reduce(DataFrame.union, found).groupBy("a", "b").agg(*(F.flatten(F.collect_list(c)).alias(f"{name}_{c}") for c in lists))
    copies = F.transform(F.sequence(F.lit(0), F.lit(COPIES - 1)), lambda i: F.struct("a", "b", i.alias("copy")))
    merged = merged.select(F.explode(copies).alias(f"{name}_of"), *(f"{name}_{c}" for c in lists))
    own = F.struct(*(h.alias(c) for h, c in zip(hashes, "ab")), (F.spark_partition_id() % COPIES).alias("copy"))
    keyed = docs.withColumn(f"{name}_key", own)
    return keyed.join(merged, F.col(f"{name}_key") == F.col(f"{name}_of"), "left").drop(f"{name}_key", f"{name}_of")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document its word count and the benchmark passages in it.

    Returns ``doc_id``, ``n_words``, the arrays ``starts`` and ``ends`` of hit
    stretches of words (ends exclusive) and ``items``, the distinct ids of items
    with a window in the text. Null texts have no words. Items without words are
    ignored; hits of items without an id count, but nothing is named. Every row has
    its own result, whatever its id and however many parts the benchmark has.
    """
    schema = "doc_id long, n_words long, starts array<long>, ends array<long>, items array<string>"
    parts, read = benchmark_parts(benchmark, part_bytes)
    if parts == 1:
        shared = docs.sparkSession.sparkContext.broadcast(PassageAutomaton(read(0), window))

        def start():
            automaton = shared.value

            def one(doc_id, text):
                words = plain_words(text)
                stretches, names = automaton.scan(words)
                yield doc_id, len(words), [s for s, _ in stretches], [e for _, e in stretches], sorted(names - {None})

            return one

        return map_rows(text_bytes(docs), schema, start)

    def merged():
        def one(doc_id, text, starts, ends, items):
            stretches = merge_stretches(zip(starts or (), ends or ()))
            yield doc_id, len(plain_words(text)), [s for s, _ in stretches], [e for _, e in stretches], sorted({*(items or ())})

        return one

    return map_rows(with_passages(text_bytes(docs), benchmark, window, part_bytes, "found"), schema, merged)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: words, words inside benchmark windows, items with such windows and a digest of their ids."""
    hit = F.expr("aggregate(zip_with(ends, starts, (e, s) -> e - s), 0L, (a, b) -> a + b)")
    return find_passages(docs, benchmark, window, part_bytes).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def cut_words(text: bytes, stretches: list[tuple[int, int]]) -> bytes:
    """The text without these stretches of words; what stands between and around the words left is kept."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in stretches:
        kept.append(text[at : places[start][0]])
        at = places[end][0] if end < len(places) else len(text)
    return b"".join([*kept, text[at:]])


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, most_hit: float = MOST_HIT, part_bytes: int = PART_BYTES
) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Hit stretches are cut from the text and ``n_chars`` follows, if there is such a
    column; documents with more than the share ``most_hit`` of their words hit are
    dropped. Documents without a hit, null and empty texts included, are returned as
    they are. A large benchmark is searched in parts, each in the original texts, and
    what all parts have found is judged and cut at once.
    """

    def cut(text: bytes | None, n_words: int, stretches: list[tuple[int, int]]) -> tuple[bool, bytes | None]:
        if not stretches:
            return True, text
        return sum(end - start for start, end in stretches) <= most_hit * n_words, cut_words(text, stretches)

    parts, read = benchmark_parts(benchmark, part_bytes)
    if parts == 1:
        shared = docs.sparkSession.sparkContext.broadcast(PassageAutomaton(read(0), window))

        def start():
            automaton = shared.value

            def one(text):
                words = plain_words(text)
                return cut(text, len(words), automaton.scan(words)[0])

            return one

        return rewrite_texts(docs, start)

    name = unused_name(docs, "passages")
    found = with_passages(docs, benchmark, window, part_bytes, name)
    found = found.withColumn(name, F.arrays_zip(f"{name}_starts", f"{name}_ends")).select(*(docs[c] for c in docs.columns), name)

    def join():
        def one(text, passages):
            return cut(text, len(plain_words(text)), merge_stretches(tuple(p.values()) for p in passages or ()))

        return one

    return rewrite_texts(found, join, name)


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
