"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept; its result is written
as Parquet and read back, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import language, minhash, packing, quality, repeats
from keelson.llm.scratch import stored
from keelson.sources.tables import table

#: Repeated passages are cut from this length on, so that none of over fifty words stays:
#: the shortest runs of 51 words in good prose have 230 bytes.
PASSAGE_BYTES = 230


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return minhash.keep_first(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur in several places."""
    return repeats.without_repeats(docs, PASSAGE_BYTES)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents' tokens in as few training sequences as possible."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("repeated-passage removal", unrepeated_text),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
