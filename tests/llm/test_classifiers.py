"""Quality and language classifiers: rules against brute force, models on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from areatiers.llm import jobs, language_id, line_quality, quality_rules
from areatiers.llm.tables import labelled_sample
from areatiers.llm.text import Texts
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text):
    words, seen, again = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_counts_equal_brute_force(odd_rows):
    dice = random.Random(2)
    made = ["".join(dice.choices("ab #|\n\té", [5, 5, 8, 1, 1, 2, 1, 1], k=dice.randrange(400))) for _ in range(300)]
    texts = [t for _, t in odd_rows] + made
    got = quality_rules.counts(Texts(pa.array(texts, pa.string())))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        assert tuple(int(got[n][i]) for n in names) == brute_counts(text), text[:50]


@pytest.fixture(scope="module")
def truth(spark):
    labels = spark.read.parquet(tables_dir("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(tables_dir("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    return docs.join(labels, "doc_id", "left").toPandas().set_index("doc_id")


def test_line_quality_of_held_out_documents(spark, truth):
    got = jobs.quality_of_lines(spark, tables_dir("sf0.1")).toPandas().set_index("doc_id").join(truth)
    held = got[got["held_out"] & got["quality"].notna()]
    assert len(got) == len(truth) and (held["predicted"] == held["quality"]).mean() > 0.97
    assert held.loc[held["quality"] == 1, "predicted"].mean() > 0.98


def test_quality_rules_keep_good_documents(spark, truth):
    got = jobs.quality_rule_verdicts(spark, tables_dir("sf0.1")).toPandas().set_index("doc_id").join(truth)
    rated = got[~got["base_failed"] & got["quality"].notna()]
    assert rated.loc[rated["quality"] == 1, "kept"].mean() > 0.99
    assert rated.loc[rated["quality"] == 0, "kept"].mean() < 0.1
    assert not got.loc[got["base_failed"], "kept"].any()


def test_languages_of_held_out_documents(spark, truth):
    got = jobs.document_languages(spark, tables_dir("sf0.1")).toPandas().set_index("doc_id").join(truth)
    held = got[got["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97 and got["score"].between(0, 1).all()


def test_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs):
    texts = ["clean prose about rivers and herons.\nmore of it follows here.", "### $$$ &&&\n*** %%% |||"] * 20
    label = np.array([1, 0] * 20)
    lines, rules = line_quality.fit(texts, label), quality_rules.fit(texts, label)
    tongues = language_id.fit(["the river and the heron", "der Fluss und der Reiher"] * 5, ["en", "de"] * 5)
    for docs, n in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        assert line_quality.line_quality(docs, lines).where("score BETWEEN 0 AND 1").count() == n
        assert quality_rules.quality_verdicts(docs, rules).count() == n
        assert language_id.predict_language(docs, tongues).count() == n
        kept = quality_rules.drop_low_quality(docs, rules)
        assert kept.schema == docs.schema and kept.count() <= n
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(odd_docs, tongues).collect()}
    assert found[1] == "en" and found[6] == found[7] == found[15] == "und"
    assert language_id.drop_unknown_languages(odd_docs, tongues).where("doc_id IN (6, 7, 8, 15)").count() == 0


def test_models_without_labelled_rows():
    texts = Texts(pa.array(["some text", None]))
    none = np.zeros(0)
    assert quality_rules.fit([], none).probability(texts).tolist() == [0.5, 0.5]
    assert line_quality.fit([], none).score(texts)[1] <= 0.5
    assert language_id.fit([], []).languages == []


def test_scores_do_not_depend_on_the_balance_of_the_sample(spark):
    """Invented texts that say nothing of their label: a score is the share of good ones."""
    dice = np.random.default_rng(4)
    rows = [(i, " ".join(dice.choice(["river", "heron", "reed", "stone", "cloud"], 30)), int(i % 10 > 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    sample = labelled_sample(docs.drop("quality"), docs.drop("text"), "quality", 100, 1000)
    texts = Texts(pa.array([text for _, text, _ in rows]))
    assert len(sample[0]) == 200
    assert abs(quality_rules.fit(*sample).probability(texts).mean() - 0.9) < 0.05
    assert abs(line_quality.fit(*sample).score(texts).mean() - 0.9) < 0.05


def test_repeated_texts_and_many_languages(spark):
    """Invented languages: each has its own few letters."""
    dice = random.Random(6)

    def text(k):
        letters = [chr(0x4E00 + 3 * k + i) for i in range(3)]
        return " ".join("".join(dice.choices(letters, k=4)) for _ in range(8))

    rows = [(text(k), f"l{k}") for k in range(300) for _ in range(3)]
    rows += [("the river and the heron", "en")] * 5000 + [(None, "en"), ("text", None), ("", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    texts, languages = language_id.language_sample(docs, docs["text"].isNotNull(), per_language=2)
    assert len(texts) == 601 and languages.count("en") == 1
    model = language_id.fit(texts, languages)
    odd = [(text(k), f"l{k}") for k in range(300)] + [("\u03c0", None), ("x", None), ("1 2 !", None), (None, None)]
    got = language_id.predict_language(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(odd)], "doc_id long, text string"), model)
    found = [r["lang_pred"] for r in got.orderBy("doc_id").collect()]
    assert np.mean([a == b for a, (_, b) in zip(found[:300], odd)]) > 0.9
    assert found[300] in model.languages and found[301] in model.languages and found[302:] == ["und", "und"]


def test_quality_fit_holds_features_of_few_texts(monkeypatch):
    """Invented texts; the model is the same as with all texts held at once."""
    texts = [" ".join(f"word{(i * k) % 37}" for k in range(1, 30 + i % 11)) for i in range(900)] + ["", "a"]
    label = np.arange(len(texts)) % 2
    sizes, features = [], quality_rules.features
    monkeypatch.setattr(quality_rules, "features", lambda batch: sizes.append(len(batch)) or features(batch))
    few = quality_rules.fit(texts, label, epochs=3)
    assert max(sizes) <= 200
    monkeypatch.setattr(quality_rules, "FIT_TEXTS", len(texts))
    whole = quality_rules.fit(texts, label, epochs=3)
    assert np.array_equal(few.weights, whole.weights) and (few.slope, few.offset) == (whole.slope, whole.offset)
