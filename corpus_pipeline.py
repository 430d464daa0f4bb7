"""Prepare the documents table for training: identify, deduplicate, mix and tokenize.

Each stage takes what the one before kept, stored as Parquet in between.  All
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import bpe, exact_dedup, language_id, mixing, simhash
from ridelens.llm.common import saved
from ridelens.sources.parquet import read_table


def identify(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognizable language."""
    return language_id.keep_identified(documents)


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(documents)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that no source, language or topic outweighs the others."""
    return mixing.sample_mixture(documents)


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER), encoding="utf-8") as file:
        return bpe.encode_documents(documents, file.read())


STAGES = [
    ("language identification", identify),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
