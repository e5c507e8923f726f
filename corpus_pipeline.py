"""Prepare a document table for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables, and returns documents in the same columns; the last
one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.llm import bpe, decontaminate, pseudonyms, simhash, toxicity
from martlake.llm.common import cut_lineage, table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones grades as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_severity(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontaminate.remove_passages(docs, table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as token ids and check them by decoding: ``doc_id``, ``n_tokens``, ``ids`` and digests."""
    return bpe.token_table(docs, bpe.default_rank_file())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; between stages the documents are written to the checkpoint folder."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = cut_lineage(docs)
    return docs
