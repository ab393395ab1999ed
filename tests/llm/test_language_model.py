"""The language model against brute-force counts, exact normalisation and held-out gain."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from areatiers.llm import jobs, language_model
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_counts_of_odd_rows(odd_docs, odd_rows, no_docs):
    learn = F.col("doc_id") % 2 == 1
    got = {r["doc_id"]: r for r in language_model.score_texts(odd_docs, learn).collect()}
    count = Counter()
    for i, text in odd_rows:
        if i is not None and i % 2 == 1:
            count.update([*words_of(text), None])
    n, distinct = sum(count.values()), len(count)
    for i, text in odd_rows:
        tokens = [*words_of(text), None]
        if i is None:
            continue
        base = sum(math.log10((count[t] + 0.5) / (n + 0.5 * (distinct + 1))) for t in tokens)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(count[t] > 0 for t in tokens), n)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert language_model.score_texts(no_docs, learn).count() == 0


def test_class_probabilities_sum_to_one():
    parameters = np.random.default_rng(0).normal(0, 0.3, 3 * language_model.CLASSES * language_model.DIMENSIONS + language_model.CLASSES)
    parameters = parameters.astype(np.float32)
    output, first, second, bias = language_model.unpack_parameters(parameters)
    normaliser = language_model.log_normalisers(parameters)
    for before, earlier in ((0, 0), (3, 500), (640, 12)):
        log_share = first[before] @ output.T + second[earlier] @ output.T + bias - normaliser[before, earlier]
        assert math.isclose(np.exp(log_share).sum(), 1, rel_tol=1e-4)


def test_held_out_texts_are_likelier_than_by_counts(spark):
    got = jobs.language_model_scores(spark, tables_dir("sf0.01")).where("held_out").toPandas()
    assert (got["score"] > got["base_score"]).mean() > 0.9


def test_scores_are_finite_however_texts_are_dealt(spark):
    docs = jobs.corpus_table(spark, tables_dir("sf0.1"), "documents")
    for parts in (1, 16):
        learn = jobs.fold_of("doc_id", 5) != 1
        got = language_model.score_texts(docs.repartition(parts), learn).join(docs.where(~learn).select("doc_id"), "doc_id").toPandas()
        assert np.isfinite(got["score"]).all() and (got["score"] > got["base_score"]).mean() > 0.95
