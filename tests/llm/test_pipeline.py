"""The corpus pipeline stage by stage on odd rows, and whole on a folder of tables."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from areatiers.llm import jobs
from tests.conftest import tables_dir
from tests.llm.conftest import PROSE


def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables_dir("sf0.001"))
            assert kept.columns == docs.columns and kept.count() <= docs.count()


def test_run_packs_what_the_stages_keep(spark):
    packed = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    documents = spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet")
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * documents.count() < kept < documents.count()
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` != `max(doc_tokens)`").isEmpty()


def test_one_row_of_each_group_of_copies_stays(spark):
    """Repeated rows, missing ids, and an id with two texts of which one is a copy."""
    other = "an otter sleeps on its back in the kelp and holds a stone that it will need for the next shell"
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (2, other), (None, PROSE), (None, PROSE), (None, "short"), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, stays in ((corpus_pipeline.exact_copies, 2), (corpus_pipeline.near_copies, 1)):
        kept = sorted(map(tuple, stage(spark, docs, "").collect()), key=str)
        assert kept == sorted([(stays, PROSE), (2, other), (None, "short")], key=str)


def test_texts_go_to_python_in_small_batches(spark, scratch):
    """Invented texts of 4,000 bytes, 12 MB in one partition."""
    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "size"])

    found = jobs.corpus_table(spark, scratch, "documents").coalesce(1).mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["size"] for r in found) < 1.1 * jobs.BATCH_BYTES
