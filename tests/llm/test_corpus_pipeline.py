"""The stages in a row over a small corpus with planted cases, all made up for these tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from martlake.llm import bpe

SCHEMA = "doc_id long, text string, n_chars long, digest string, _copy long, _passages string"
CLEAN, LABELLED_TOXIC, OTHER_TOXIC = range(60), range(100, 140), range(200, 210)
COPIES, NEAR_COPIES, CITING, PERSONAL, ODD = (300, 301, 302), (310, 311), 320, 330, (340, 341)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def passage():
    return prose(random.Random(1), 30)


@pytest.fixture(scope="module")
def texts(passage):
    rng = random.Random(2)
    found = {i: prose(rng, 80) for i in CLEAN}
    for i in [*LABELLED_TOXIC, *OTHER_TOXIC]:
        words = prose(rng, 80).split()
        for _ in range(8):  # invented insults
            words.insert(rng.randrange(80), rng.choice(["zwickox", "zwickoxen", "vrekhaz", "vrekhazzed"]))
        found[i] = " ".join(words)
    found |= dict.fromkeys(COPIES, prose(rng, 200))
    long = prose(rng, 6000)
    found |= {310: long, 311: long + " end"}
    found[CITING] = f"{prose(rng, 100)} {passage} {prose(rng, 100)}"
    found[PERSONAL] = f"{prose(rng, 60)} card 4111 1111 1111 1111 {prose(rng, 60)}"
    return found | {340: None, 341: ""}


def write(spark, folder, texts, passage):
    docs = [(i, t, len(t or ""), "x", 1, None) for i, t in texts.items()]
    labels = [(i, 1, int(i in LABELLED_TOXIC)) for i in texts if i in LABELLED_TOXIC or i in CLEAN[::2]]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_planted_cases_are_caught_and_clean_documents_stay_whole(spark, tmp_path, texts, passage):
    write(spark, tmp_path, texts, passage)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    with open(bpe.default_rank_file(), "rb") as file:
        token = {rank: token for token, rank in bpe.read_ranks(file.read()).items()}
    kept = {r.doc_id: b"".join(token[i] for i in np.frombuffer(r.ids, "<u4").tolist()).decode() for r in rows}
    assert len(kept) == len(rows)
    assert {i: kept.get(i) for i in CLEAN} == {i: texts[i] for i in CLEAN}
    assert not kept.keys() & {*LABELLED_TOXIC, *OTHER_TOXIC}
    assert [len(kept.keys() & {*group}) for group in (COPIES, NEAR_COPIES, ODD)] == [1, 1, 1]
    start, end = texts[CITING].split(passage)
    assert kept[CITING].startswith(start.strip()) and kept[CITING].endswith(end.strip())
    assert len(kept[CITING].split()) == 200
    assert "4111 1111" not in kept[PERSONAL] and len(kept[PERSONAL]) == len(texts[PERSONAL])


def test_no_documents(spark, tmp_path, passage):
    write(spark, tmp_path, {}, passage)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
