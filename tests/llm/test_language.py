import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sprintlake.llm import language
from sprintlake.llm.language import (
    WINDOW, ByteNetwork, _gradients, _probabilities, fit_language, language_of, text_probabilities,
)
from sprintlake.llm.sampling import hashed_sample_by

# Syllables of three made-up languages.
SYLLABLES = {"aa": ["tha", "ing", "er", "ou"], "bb": ["sch", "ung", "ei", "ü"], "cc": ["ción", "os", "lla", "ñ"]}


def speech(lang, seed, words=40):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def net(spark):
    rows = [(i, speech(lang, i), lang) for i in range(250) for lang in SYLLABLES]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "text", None)]
    return fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, net):
    rows = [(lang, speech(lang, 5000 + i, 3 + i)) for i in range(60) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "truth string, text string")
    found = docs.select("truth", language_of("text", net).alias("found")).select("truth", "found.*").collect()
    assert np.mean([r["truth"] == r["lang"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_a_rare_language_is_learned_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGE_DOCS", 150)
    langs = ["cc" if i % 100 == 7 else "aa" if i % 3 else "bb" for i in range(15_000)]
    rows = [(i, speech(lang, i), lang) for i, lang in enumerate(langs)]
    net = fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 600)
    assert net.languages == ["aa", "bb", "cc"]
    shares = text_probabilities(pa.array([speech("cc", 9000 + i) for i in range(40)]), net)
    assert np.mean(shares.argmax(axis=1) == 2) > 0.9


def test_samples_are_shared_by_size_with_a_least_number(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "CASE WHEN id < 5 THEN 'few' WHEN id < 2000 THEN 'some' ELSE 'most' END AS lang")
    taken = {r[0]: r[1] for r in hashed_sample_by(rows, "lang", 1000, 150).groupBy("lang").count().collect()}
    assert taken == {"few": 5, "some": 150, "most": 900}
    assert hashed_sample_by(rows.limit(0), "lang", 1000, 150).count() == 0


def test_texts_without_letters_are_undetermined(make_docs, odd_rows, net):
    docs = make_docs([*odd_rows, (9, "12 34 !?"), (10, "ü")])
    found = {r[0]: r[1]["lang"] for r in docs.select("doc_id", language_of("text", net)).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {1, 2, 3, 9}
    assert docs.limit(0).select(language_of("text", net)).count() == 0


def test_nothing_learned(spark, make_docs):
    docs = make_docs({1: "abc"})
    assert fit_language(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert tuple(docs.select(language_of("text", None)).first()[0]) == ("und", 0.0)


def test_a_text_has_the_same_result_in_any_company(net):
    texts = [speech("aa", 1, 900), None, "", speech("bb", 2, 1), speech("cc", 3, 50)]
    together = text_probabilities(pa.array(texts), net)
    for text, row in zip(texts, together, strict=True):
        np.testing.assert_allclose(text_probabilities(pa.array([text], pa.string()), net)[0], row, atol=1e-5)
        assert abs(row.sum() - bool(text)) < 1e-5


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    net = ByteNetwork.fresh(["a", "b", "c"], units=3)
    for name in ("inputs", "states", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    windows = draw.integers(1, 5, (7, 6))
    windows[4:, 2] = 0
    labels, real = draw.integers(0, 3, 6), windows != 0

    def loss():
        chosen = _probabilities(net.position_scores(windows).astype(np.float64))[:, np.arange(6), labels]
        return -(np.log(chosen) * real).sum() / real.sum()

    for weights, slope in zip((net.inputs, net.states, net.output, net.bias), _gradients(net, windows, labels, real), strict=True):
        for place in draw.permutation(np.flatnonzero(slope))[:12]:
            before = weights.flat[place]
            weights.flat[place] = before + 1e-3
            above = loss()
            weights.flat[place] = before - 1e-3
            below = loss()
            weights.flat[place] = before
            assert abs((above - below) / 2e-3 - slope.flat[place]) < 2e-3
    assert WINDOW > 1
