"""From raw documents to packed training sequences, one stored table after another.

Each stage is a function of (spark, docs, tables_dir).  It works on all documents that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.llm import exact_duplicates, jobs, language_id, near_duplicates, packing, quality_rules
from areatiers.llm.tables import stored, without

ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that the numbers last."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without_copies(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """``rows`` with one row of each group: the one that ``best`` picks by its id.

    ``groups`` has the row numbers and the ``group`` of each.  Rows are told apart by number,
    since ids may be missing, repeated, or shared by different texts.
    """
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    stay = members.groupBy("group").agg(best.alias("best")).select(f"best.{ROW}")
    return without(rows, members.join(stay, ROW, "left_anti"), ROW).drop(ROW)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_low_quality(docs, jobs.quality_model(spark, tables_dir))


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with."""
    model = jobs.language_model_of(jobs.corpus_table(spark, tables_dir, "documents"))
    return language_id.drop_unknown_languages(docs, model)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group with identical texts: the one with the greatest id."""
    rows = numbered(docs)
    found = exact_duplicates.exact_duplicates(rows, ROW).where("group_size > 1")
    return without_copies(rows, found.select(ROW, F.col("text_sha256").alias("group")),
                          F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", ROW)))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles: the one with the least id."""
    rows = numbered(docs)
    found = near_duplicates.near_duplicates(rows, ROW)
    return without_copies(rows, found.select(ROW, F.col("component_id").alias("group")),
                          F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return packing.pack(docs, jobs.vocabulary())


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``, each written and read again."""
    docs = jobs.corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
