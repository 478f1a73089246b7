"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseframe.llm import bpe, exact_dedup, jaccard, mixing, quality
from pulseframe.llm.shared import Intermediates, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(model, "text") >= quality.PRODUCTION_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the target mixture; those in two epochs stand twice."""
    return mixing.mix_sources(docs).drop("mix_epoch")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_documents(docs, vocabulary, with_ids=True).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    tables, docs = Intermediates(spark, "pipeline"), read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = tables.table(stage(spark, docs, tables_dir), f"stage-{i}")
        if i:
            tables.drop(f"stage-{i - 1}")
    return docs
