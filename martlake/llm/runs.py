"""Find and collapse periodic runs: stretches of text that repeat the same words again and again.

A run's words equal those one period earlier, and no neighbouring word continues that. Runs
come from the maximal pairs of a document's words: two places with the same words ahead and
different words before and after. The sorted suffixes and their common prefixes give a tree
of intervals; from the deepest up, each interval joins the sorted places of its children,
smaller lists into the largest. A pair that lies closer than its common prefix allows, comes
from different children and has different words on its left is a run, of the length that the
prefix gives. In any interval only neighbouring places can be such a pair: a wider one would
span a multiple of the true period. No other pairs are formed, so a text of one repeated
word costs no more than others.

Suffixes that share too few words with any other can't hold a run and never enter the tree.
Null and empty texts have no words and no runs. Texts are taken whole, one at a time; rows
that are delivered twice, or without an id, have results of their own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from martlake.llm.common import map_rows, rewrite_texts, text_bytes

Run = tuple[int, int, int]  # start, length and period, in words


def shared_suffixes(ids: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sorted suffixes whose first words occur again, a number for each group of such, and how many words it shares.

    Ranks by 1, 2, 4, ... words: each round sorts only the suffixes that are not yet told apart.
    """
    rank, tied, width = np.zeros(len(ids), np.int64), np.arange(len(ids)), 0
    shared, groups, common = tied[:0], tied[:0], 0
    while len(tied):
        if width == 0:
            following = ids
        else:
            after = tied + width
            following = np.where(after < len(ids), rank[np.minimum(after, len(ids) - 1)], -1)
        order = np.lexsort((following, rank[tied]))
        tied, following, old = tied[order], following[order], rank[tied[order]]
        starts = np.flatnonzero(np.r_[True, (old[1:] != old[:-1]) | (following[1:] != following[:-1])])
        sizes = np.diff(np.r_[starts, len(tied)])
        rank[tied] = old + np.repeat(starts, sizes) - np.searchsorted(old, old)
        tied = tied[np.repeat(sizes > 1, sizes)]
        width = 2 * width or 1
        if width <= depth:
            shared, groups, common = tied, rank[tied], width
    order = np.argsort(rank[shared])
    return shared[order], groups[order], common


def common_prefixes(words: list[int], suffixes: list[int], groups: list[int], common: int) -> list[int]:
    """How many words each suffix shares with the one before it; 0 at the start of a group."""
    before = {b: (a if g == h else -1) for a, b, g, h in zip([-1, *suffixes], suffixes, [-1, *groups], groups)}
    found, size, last = {}, 0, -2
    for here in sorted(suffixes):
        other = before[here]
        if other < 0:
            found[here] = size = 0
        else:
            # The suffix that begins a word later shares at most one word less.
            size = max(common, size - 1 if here == last + 1 else 0)
            end = len(words) - max(here, other)
            while size < end and words[here + size] == words[other + size]:
                size += 1
            found[here] = size
        last = here
    return [found[suffix] for suffix in suffixes]


def intervals(suffixes: list[int], prefixes: list[int]) -> Iterator[tuple[int, list[int], dict[int, int]]]:
    """Each interval of the tree from the bottom up: its common prefix, its sorted places, and the child of each place
    that did not come from the largest child."""

    def join(children: list[list[int]]) -> tuple[list[int], dict[int, int]]:
        largest = max(range(len(children)), key=lambda c: len(children[c]))
        places, moved = children[largest], {}
        for child, others in enumerate(children):
            if child != largest:
                for place in others:
                    insort(places, place)
                    moved[place] = child
        return places, moved

    stack: list[tuple[int, list[list[int]]]] = []
    last: list[int] = []
    for suffix, prefix in zip([*suffixes, -1], [*prefixes, 0]):
        while stack and stack[-1][0] > prefix:
            depth, children = stack.pop()
            last, moved = join([*children, last])
            yield depth, last, moved
        if prefix:
            if stack and stack[-1][0] == prefix:
                stack[-1][1].append(last)
            else:
                stack.append((prefix, [last]))
        last = [suffix]


def word_runs(words: list[bytes], min_words: int = 24, min_repeats: int = 3) -> list[Run]:
    """All runs of at least ``min_words`` words and ``min_repeats`` (3 or more) periods, by start, then period."""
    if len(words) < min_words:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    depth = min(max(min_words - period, (min_repeats - 1) * period) for period in range(1, min_words + 1))
    suffixes, groups, common = shared_suffixes(np.array(ids), depth)
    if not len(suffixes):
        return []
    suffixes = suffixes.tolist()
    found = []
    for shared, places, moved in intervals(suffixes, common_prefixes(ids, suffixes, groups.tolist(), common)):
        for place in moved:
            at = bisect_left(places, place)
            for start, later in zip(places[max(at - 1, 0) : at + 1], places[max(at, 1) : at + 2]):
                period = later - start
                if (
                    period + shared >= max(min_words, min_repeats * period)
                    and moved.get(start) != moved.get(later)
                    and (start == 0 or ids[start - 1] != ids[later - 1])
                ):
                    found.append((start, period + shared, period))
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def first_periods(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that stand in no run after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [word for word, stays in zip(words, keep.tolist()) if stays]


def find_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and the arrays ``starts``, ``lengths`` and ``periods`` of its runs, in words."""

    def start():
        def one(doc_id, text):
            runs = word_runs((text or b"").split(), min_words, min_repeats)
            yield doc_id, *([run[part] for run in runs] for part in range(3))

        return one

    return map_rows(text_bytes(docs), "doc_id long, starts array<long>, lengths array<long>, periods array<long>", start)


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """The documents, in all their columns, with only the first period of each run.

    Texts with runs get one space between words; the others stay as they are.
    """

    def start():
        def one(text):
            words = (text or b"").split()
            runs = word_runs(words, min_words, min_repeats)
            return True, b" ".join(first_periods(words, runs)) if runs else text

        return one

    return rewrite_texts(docs, start)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most periods, and digests of all runs and of the collapsed text."""

    def start():
        def one(doc_id, text):
            words = (text or b"").split()
            runs = word_runs(words)
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            top = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
            digests = [hashlib.sha256(data).hexdigest() for data in (listed.encode(), b" ".join(first_periods(words, runs)))]
            yield doc_id, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2], *digests

        return one

    schema = (
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string"
    )
    return map_rows(text_bytes(docs), schema, start)
