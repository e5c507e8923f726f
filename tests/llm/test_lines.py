"""Removal of shared lines against a plain version, on small rows made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from martlake.llm import lines

SCHEMA = "doc_id long, text string, keep string, digest int, n_chars int"


def plain(rows, min_documents, keep_first=False):
    """The kept lines of every row, counted one by one."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    where = defaultdict(list)
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for position, line in enumerate((text or "").split("\n")):
            where[key(line)].append((doc_id, text, position))
    gone = set()
    for line, places in where.items():
        if line and len({p[:2] for p in places}) >= min_documents:
            gone.update(places[keep_first:])
    return [
        [line for i, line in enumerate((text or "").split("\n")) if (doc_id, text, i) not in gone] for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    pool = [f"line {i}" for i in range(40)] + ["Menu", " MENU\t", "menu\r", "", "  ", "É", "é", "a b", "漢"]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(150)]
    odd = [None, "", "\n", "\n\n", "menu", "one line " * 30_000, "\n".join(["menu"] * 5000 + ["end"])]
    rows = list(enumerate(texts + odd))
    return rows + rows[:5] + [(3, "another text\nmenu"), (None, "menu\nwithout id"), (None, None), (None, "menu\nwithout id")]


def table_of(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, len(t or "")) for i, t in rows], SCHEMA).repartition(7)


@pytest.mark.parametrize("min_documents", [1, 2, 10, 60])
def test_report_equals_a_plain_count(spark, rows, min_documents):
    found = lines.line_report(table_of(spark, rows), min_documents)
    expected = [
        (i, (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        for (i, t), kept in zip(rows, plain(rows, min_documents))
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_first_occurrence_can_stay_and_columns_are_kept(spark, rows):
    rows = [r for r in rows if r[0] is not None and r != (3, "another text\nmenu")]  # a first line needs an order
    docs = table_of(spark, rows)
    found = lines.drop_repeated_lines(docs, 2, keep_first=True)
    assert found.columns == docs.columns
    expected = [(i, None if t is None else "\n".join(kept)) for (i, t), kept in zip(rows, plain(rows, 2, True))]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    assert all(r.n_chars == len(r.text or "") for r in found.collect())


def test_runs_cut_by_partitions_are_settled_together(spark):
    """One line in all documents spreads over all partitions, fewer than the limit in each."""
    rows = [(i, f"shared\nown {i}") for i in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = lines.line_report(table_of(spark, rows), 10).collect()
        few = lines.line_report(table_of(spark, rows), 41).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.n_dropped for r in found} == {1} and {r.n_dropped for r in few} == {0}


def test_streamed_runs_hold_few_rows():
    """A run of any length leaves at most the rows of ``min_documents`` documents open."""
    made = [(b"a", i, 0, 0) for i in range(1000)]
    found = list(lines.judge_runs(iter(made), 3, 10, False))
    assert [r for r in found if r[3] is not None] == [(0, 0, 0, b"a", 3, 1000)]
    assert len(found) == 1000


def test_no_documents(spark):
    assert lines.line_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
