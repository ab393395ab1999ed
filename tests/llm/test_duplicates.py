"""Exact and near duplicates against brute force on rows built here."""

import hashlib
import itertools
import random
import re

import duckdb
import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from areatiers.llm import jobs
from areatiers.llm.components import components
from areatiers.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates, golomb_decode, golomb_encode
from areatiers.llm.near_duplicates import band_rows, near_duplicates
from areatiers.llm.tables import without
from tests.conftest import assert_same_rows, tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.sets(st.integers(0, (1 << 48) - 1)))
def test_golomb_codes_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_exact_groups_equal_brute_force(spark, odd_docs, odd_rows, no_docs):
    groups = {}
    for i, t in odd_rows:
        groups.setdefault(t or "", []).append(i)
    expected = []
    for i, t in odd_rows:
        keep = max((x for x in groups[t or ""] if x is not None), default=None)
        expected.append((i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert exact_duplicates(no_docs).count() == 0


def test_exact_groups_equal_reference_sql(spark):
    tables = tables_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert_same_rows(jobs.exact_duplicate_documents(spark, tables), connection, EXACT_DUPLICATES_SQL)


def shingles(text, k):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_components(rows, k, percent):
    sets = {i: shingles(t, k) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_groups_equal_brute_force(spark):
    """Chains of edits, a large group around one text, and texts that share one passage."""
    dice = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, text = [], dice.choices(vocabulary, k=120)
    for i in range(40):
        text = list(text)
        text[dice.randrange(120)] = dice.choice(vocabulary)
        rows.append((i, " ".join(text)))
    base = dice.choices(vocabulary, k=100)
    for i in range(100, 180):
        text = list(base)
        for _ in range(dice.randrange(4)):
            text[dice.randrange(100)] = dice.choice(vocabulary)
        rows.append((i, " ".join(text)))
    passage = dice.choices(vocabulary, k=60)
    rows += [(i, " ".join(passage + dice.choices(vocabulary, k=dice.randrange(5, 60)))) for i in range(200, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 85), (5, 80)):
        expected = brute_components(rows, words, percent)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words=words, percent=percent).collect()}
        assert got == expected


def test_near_groups_of_odd_rows(odd_docs, odd_rows, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    assert {by_id[i]["component_id"] for i in (1, 2, 3, 4)} == {1}
    assert by_id[9]["component_id"] == by_id[10]["component_id"] == 9
    assert all(by_id[i]["n_shingles"] == 0 and by_id[i]["kept"] for i in (6, 7, 8))
    assert near_duplicates(no_docs).count() == 0


def test_pairs_at_the_threshold_share_a_band():
    for threshold in (0.8, 0.85, 0.95):
        rows = band_rows(threshold)
        assert (1 - threshold ** rows) ** (128 // rows) <= 1e-4


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 50)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 51)} | {i: 100 for i in range(100, 150)}


def test_dropped_rows_leave_every_column(odd_docs):
    left = without(odd_docs, odd_docs.where("doc_id <= 5"), "doc_id")
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 5
