"""Collocations against a plain count, on small rows made up for these tests."""

import random
import re
from collections import Counter

import pytest

from martlake.llm import phrases

SCHEMA = "lang string, text string, phrase string, times int, doc_id long"


def plain(rows, min_count, most):
    """All phrases counted one by one, and scored with whole numbers."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if a >= min_count and " " in p}
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and b >= a for other, b in candidates.items() if other != phrase):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, phrase.encode(), lang, phrase, a, left, right, total[lang], score))
        for rank, row in enumerate(sorted(found)[:most], 1):
            result.append((row[3], rank, *row[4:]))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "the The of new york city green house tea tree día 漢字 x y a- b\t re\x1f do".split(" ")
    rows = []
    for _ in range(400):
        text = " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(1, 60)))
        rows.append((rng.choice(["en", "es", None, "und", ""]), re.sub(" tea ", rng.choice([", ", ". ", "\n", " tea "]), text)))
    passage = "New York City is a green house by the tea tree and so on for ever more"
    rows += [("en", passage)] * 30 + [("en", None), (None, ""), ("fr", " \t "), ("de", "a " * 40_000), ("de", "one, two")]
    return rows


@pytest.mark.parametrize(("min_count", "most"), [(1, 100_000), (5, 2000), (20, 7)])
def test_equals_a_plain_count(spark, rows, min_count, most):
    docs = spark.createDataFrame([(lang, text, "x", 1, 1) for lang, text in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, min_count, most).collect())) == plain(rows, min_count, most)


def test_chunks_own_every_word_once():
    words = [str(i * i % 97).encode() for i in range(1000)]
    made = list(phrases.chunks(words))
    own = [word for chunk, size in made for word in chunk.split()[:size]]
    assert own == words and len(made) > 15
    # What stands before a passage changes no chunk but the first.
    assert set(made[4:]) <= set(phrases.chunks([b"other"] * 30 + words))


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b", "", 1, 1)], SCHEMA)).count() == 0
