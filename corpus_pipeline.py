"""Turn raw documents into packed training sequences.

Five stages, each working on what the one before kept: junk is dropped, one
document of each group of near copies stays, personal data is removed, sources
are mixed to their target weights, and the result is tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from filingscope.llm import mixing, nearcopies, packing, privacy, quality
from filingscope.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return nearcopies.drop_near_copies(spark, docs)


def remove_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and words that reveal it."""
    return privacy.sanitize(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that each source reaches its target weight."""
    return mixing.mix_sources(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near_copies", drop_near_copies), ("private_data", remove_private),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is stored for the next stage."""
    folder = scratch_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
