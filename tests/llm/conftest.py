"""Rows that every corpus operator must take: invented texts, some of them odd on purpose."""

import os

import pytest

# Python workers import the library too, so it must be on their path before Spark starts.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.environ.get("PYTHONPATH"), ROOT]))

PROSE = ("the quick brown fox jumps over the lazy dog while a patient heron watches from the reeds and "
         "waits for the river to settle before it steps into the cold water again")
SCHEMA = "doc_id long, text string, lang string, score double, kept string, id string, label string"


@pytest.fixture(scope="session")
def odd_rows():
    words = PROSE.split()
    return [
        (1, PROSE), (2, PROSE), (3, PROSE), (4, " ".join(words[:-1])), (5, " ".join(words[:15] + ["otter"] + words[16:])),
        (6, None), (7, ""), (8, " \n\t\n "), (9, "one two"), (10, "ONE two"), (11, "Ünïcode  ätext  with 　spaces 日本語 🙂"),
        (12, "x" * 200_000), (13, " ".join(f"w{i}" for i in range(60_000))), (14, "a\n" * 5000), (14, "a\n" * 5000), (None, PROSE),
        (None, None), (15, "1234 !!! ???"), (16, "ends in a line break\n"), (17, "<|endoftext|> it's  don't\r\n\r\n x"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    rows = [(i, t, None, 0.5, "no", "clash", "clash") for i, t in odd_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
