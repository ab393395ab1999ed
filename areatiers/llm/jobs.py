"""The corpus operators applied to a folder of tables, each with its production settings.

Every job takes (spark, tables_dir) and reads whole tables.  Classifiers learn from a
bounded sample of labelled rows, chosen by a hash of their ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.llm import (bpe, exact_duplicates, language_id, language_model, line_quality, merkle, near_duplicates,
                           packing, quality_rules, simhash, warc, whitening)
from areatiers.llm.tables import fold_of, labelled_sample
from areatiers.sources.landed import read_table
from areatiers.sources.stored import fresh_dir

# At most this many labelled rows of each class, and characters in each, fit a classifier.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 20_000
VOCABULARY = "byte_bpe_50k.json"
# Bytes that a task sends to its Python worker at a time: both hold a whole batch, and so many
# texts as Spark allows by default fill much of a small executor.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, with this package made importable for Python workers on this machine.

    From then on the session sends small batches to Python, unless it was started with a limit
    of its own.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return read_table(spark, tables_dir, name)


def vocabulary(path: str | None = None) -> str:
    """A tokenizer file's text; by default that of the folder in TOKENIZER_DIR."""
    return bpe.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document quality by the line classifier; a fifth of the ids is never learned from."""
    docs = corpus_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, corpus_table(spark, tables_dir, "labels"), "quality", SAMPLE_PER_CLASS, SAMPLE_CHARS,
                             fold_of("doc_id", 5) != 0)
    scored = line_quality.line_quality(docs, line_quality.fit(*sample))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "good_share")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a fifth of the ids is never learned from."""
    docs = corpus_table(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, fold_of("doc_id", 5) != 1)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, and list the records read back from them."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(corpus_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def quality_model(spark: SparkSession, tables_dir: str) -> quality_rules.QualityModel:
    """The n-gram quality classifier, fitted on the labelled documents of ``tables_dir``."""
    docs, labels = (corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_rules.fit(*labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_CHARS))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the counting rules and the n-gram classifier."""
    return quality_rules.quality_verdicts(corpus_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(corpus_table(spark, tables_dir, "documents"), vocabulary())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return packing.pack(corpus_table(spark, tables_dir, "documents"), vocabulary())


def language_model_of(docs: DataFrame) -> language_id.LanguageModel:
    """The language classifier; a third of the ids is never learned from."""
    return language_id.fit(*language_id.language_sample(docs, fold_of("doc_id", 3) != 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = language_id.predict_language(docs, language_model_of(docs))
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(corpus_table(spark, tables_dir, "documents"), words=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical documents."""
    return exact_duplicates.exact_duplicates(corpus_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four directions in which embeddings vary most."""
    return whitening.whiten(corpus_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.similar_fingerprints(corpus_table(spark, tables_dir, "documents"))


def manifest_of_documents(spark: SparkSession, tables_dir: str, shown: dict[str, Column] | None = None) -> DataFrame:
    """The Merkle manifest of all documents, which verifies them as they are ``shown``."""
    return merkle.verify(corpus_table(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], shown)
