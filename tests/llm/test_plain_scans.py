"""Credential and quality scans against plain searches of random texts made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from martlake.llm import quality, secrets

SCHEMA = "doc_id long, text string, kinds string"


@pytest.fixture(scope="module")
def credential_texts():
    # These credentials are made up for the test.
    rng = random.Random(11)
    pieces = [
        "password", "PassWd", "secret", "token", "api_key", "APIkey", "apikey", '"', "'", " ", "  ", ":", "=", " = ", "\n", "é", "İ",
        "AKIA", "akia", "AKIAIOSF", "ABCD1234EFGH56", "0123456789abcdef", "deadbeef", "abc/+_.=-", "x" * 12, "ghp_", "eyJ", "漢",
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)]
    return dict(enumerate([*texts, None, "", "".join(rng.choice(pieces) for _ in range(60_000)), "a" * 300_000, texts[0]]))


def test_pattern_based_secrets_equal_a_plain_search(spark, credential_texts):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for i, text in credential_texts.items():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "", re.ASCII) if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        count = Counter(kind for _, kind, _ in spans)
        expected[i] = (count[0], count[1], count[2], hashlib.sha256(listed.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, "x") for i, t in credential_texts.items()], SCHEMA)
    found = secrets.secret_report(docs).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found} == expected
    assert all(sum(row[k] for row in expected.values()) > 20 for k in range(3))


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(12)
    pieces = ["a", "b", "tree", "über", "漢字", "#", "*x*", "$5", "<b>", "|", "&", "%", "\x01", "\xa0", " "]
    gaps = [" ", " ", "  ", "\n", "\n", "\n\n", "\t", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(150))) for _ in range(200)]
    texts += ["".join(f"{rng.choice(pieces)}{rng.randrange(40)} " for _ in range(n)) for n in (49, 50, 51, 80, 50_000)]
    texts += [None, "", "\n \n", "a b c", "a a a a", texts[0]]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected[i] = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words),
        )
    width = len(quality.line_features(b"a")[0][0])
    every_line = quality.LineField(np.eye(width)[0], np.zeros((2, 2)))
    found = quality.judge_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), every_line).collect()
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[m] for m in measures) for r in found} == expected
    assert all(r.kept != r.base_failed for r in found) and {r.base_failed for r in found} == {True, False}
