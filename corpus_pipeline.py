"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, and is written before the next one
reads it, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import bpe, exact_dedup, near_dup, packing, privacy, toxicity
from clickscope.llm.common import read_table, settle
from clickscope.llm.jobs import surrogate_key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(docs, model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each exact text."""
    return exact_dedup.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return near_dup.keep_one(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return privacy.with_surrogates(docs, surrogate_key(spark)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack_texts(docs, bpe.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
