"""Periodic runs against a search of every period, on small rows made up for these tests."""

import hashlib
import random
from fractions import Fraction

import pytest

from martlake.llm import runs


def plain(words, min_words, min_repeats):
    """Every stretch of every period that can't be extended, if it has no smaller period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_repeats * period) and (start == 0 or words[start - 1] != words[start + period - 1]):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = []
    while len(words) < rng.randrange(1, 160):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += (part * rng.randrange(1, 9))[: rng.randrange(1, 90)]
    return words


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (3, 3), (10, 4), (1, 3)])
def test_equals_a_search_of_every_period(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(700):
        words = [w.encode() for w in made_up(rng)]
        assert runs.word_runs(words, min_words, min_repeats) == plain(words, min_words, min_repeats), words


def test_long_texts():
    assert runs.word_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    rng = random.Random(1)
    boilerplate = [b"%d" % i for i in range(40)]
    words = [w for _ in range(2000) for w in (*boilerplate, b"%d" % rng.randrange(10**9))]
    assert runs.word_runs(words) == []
    cycle = [b"%d" % rng.randrange(10**9) for _ in range(30_000)]
    assert runs.word_runs([b"x", *cycle * 4]) == [(1, 120_000, 30_000)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(made_up(rng)) for _ in range(60)]
    texts += [None, "", " \n", "one", "no run\nhere", "again\tand\n" * 20 + "end", texts[0], "漢 字 " * 30]
    return [*enumerate(texts), (5, "same id " * 20), (None, "x " * 30), (5, "same id " * 20)]


def test_report_and_collapsed_texts(spark, rows):
    docs = spark.createDataFrame([(i, t, len(t or ""), "s") for i, t in rows], "doc_id long, text string, n_chars int, start string")
    expected, texts = [], []
    for doc_id, text in rows:
        words = (text or "").split()
        found = plain(words, 24, 3)
        gone = {i for s, n, p in found for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in found)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept))
        expected.append((doc_id, len(found), *top, *digests))
        texts.append((doc_id, kept if found else text))
    assert sorted(map(tuple, runs.run_report(docs).collect()), key=repr) == sorted(expected, key=repr)
    collapsed = runs.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in collapsed.collect()), key=repr) == sorted(texts, key=repr)
    found = {r.doc_id: r for r in runs.find_runs(docs.where("doc_id = 65")).collect()}
    assert found[65].asDict() == {"doc_id": 65, "starts": [0], "lengths": [40], "periods": [2]}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert runs.run_report(nothing).count() == runs.collapse_runs(nothing).count() == 0
