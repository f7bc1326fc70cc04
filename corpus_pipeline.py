"""Preparation of a text corpus for training, stage by stage.

Every stage reads what the one before wrote, so a run can be resumed, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadspark.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from leadspark.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language_id.drop_unknown_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of all with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat and thin out the sources' passages to their target weights."""
    return mixing.mixed_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of all passages, placed in training sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder. Each result is
    written to a new folder below the shared checkpoint folder."""
    docs = spark.read.parquet(os.path.join(table_dir, "documents.parquet"))
    root = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(root, f"{number}-{name}")
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
