"""The corpus pipeline: from raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on every row the stage before
it kept, and returns the documents that stay with all their columns; the last
one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import exact, langid, packing, quality, simhash
from adpulse.llm.queries import table, word_tokenizer
from adpulse.runtime import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be determined."""
    return langid.keep_known_languages(docs, langid.train_text_model(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labels of the folder."""
    labels = table(spark, folder, "labels")
    return quality.keep_good(docs, quality.train_quality(docs, labels, labels["doc_id"].isNotNull()))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each exact text."""
    return exact.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, budget=4)


def packed_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into windows of 4,096."""
    return packing.pack(docs, word_tokenizer(), capacity=4096, end_id=2)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("packing", packed_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each result is written to the shared folder and read again."""
    docs = table(spark, folder, "documents")
    target = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
