"""One function per corpus job: ``(spark, folder)`` to a DataFrame, over the tables in the folder.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``,
``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adpulse.llm import bpe, exact, hnsw, langid, merkle, packing, phrases, quality, records, simhash, toxicity, urlfilter, warc
from adpulse.runtime import scratch_path

#: Which addresses to allow or block whatever their words say.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_tokenizer() -> str:
    """The tokenizer file ``byte_bpe_50k.json`` of the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def word_tokenizer() -> str:
    """The tokenizer file ``word_bpe_49k.json`` of the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, dealt by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds)) == fold


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labels, ``held_out``, is never learnt from."""
    docs, held_out = table(spark, folder, "documents"), in_fold(3, 1)
    weights = quality.train_quality(docs, table(spark, folder, "labels"), ~held_out)
    return _scored(docs, held_out, quality.quality_score(F.col("text"), weights))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels, ``held_out``, is never learnt from."""
    docs, held_out = table(spark, folder, "documents"), in_fold(5, 0)
    models = toxicity.train_toxicity(docs, table(spark, folder, "labels"), ~held_out)
    return _scored(docs, held_out, toxicity.toxicity_score(F.col("text"), *models))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles are at most four bits apart."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, budget=4)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Name the document that stays among those with equal texts."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the address of every web page."""
    return urlfilter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents' tokens into training windows of 4,096."""
    return packing.pack(table(spark, folder, "documents"), word_tokenizer(), capacity=4096, end_id=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to WARC archives, read them back and describe the records."""
    return warc.archive_pages(table(spark, folder, "pages"), least_bytes=0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more."""
    return hnsw.near_vectors(table(spark, folder, "embeddings"), least=0.9)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every web page, with a text model learnt from the documents' language column."""
    return langid.identify_pages(table(spark, folder, "pages"), langid.train_text_model(table(spark, folder, "documents")))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and digest both results."""
    return bpe.fingerprints(table(spark, folder, "documents"), word_tokenizer())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """List each language's phrases whose words stand together far more often than apart."""
    return phrases.collocations(table(spark, folder, "documents"), least=100, top=2000)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to binary record files, read them back and describe the records."""
    target = scratch_path(spark, "records")
    files = records.write_records(table(spark, folder, "documents"), byte_tokenizer(), target, end_id=2)
    return records.record_checksums(files, target)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus manifest and verify each document; a fifth arrive with their capitals A to Z made small."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    small = F.when(in_fold(5, 0), F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return merkle.manifest(table(spark, folder, "documents"), received={"text": small})
