"""Insults and junk in these tests are made up."""

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from sprintlake.llm.quality import (
    drop_poor, fit_ordinal, label_grades, quality_score, text_features, train_quality,
)
from tests.llm.conftest import prose


def graded(first, count):
    texts = {}
    for i in range(first, first + count):
        text = prose(i, 40 + i % 90)
        texts[i] = (text, text.replace(" ", " dunderhead ", 2), text.upper().replace(" ", "!! "))[i % 3]
    return texts


@pytest.fixture(scope="module")
def model(spark, make_docs):
    ratings = spark.createDataFrame([(i, (2, 0, 1)[i % 3]) for i in range(1800)] + [(9000, None), (None, 1)],
                                    "doc_id long, grade int")
    return train_quality(make_docs(graded(0, 1800)), ratings)


def test_held_out_grades(make_docs, model):
    docs = make_docs(graded(3000, 300))
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    score = scored["score"]
    rows = scored.select(
        "doc_id", model.at_least(score, 1).alias("fair"), model.at_least(score, 2).alias("good"),
        model.expected_grade(score).alias("grade"),
    ).collect()
    assert all(r["good"] <= r["fair"] and abs(r["fair"] + r["good"] - r["grade"]) < 1e-9 for r in rows)
    assert np.mean([(r["good"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in rows]) > 0.95
    kept = drop_poor(docs, model)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) > 85 and np.mean([i % 3 == 0 for i in ids]) > 0.95


def test_odd_rows(make_docs, odd_rows, model):
    docs = make_docs(odd_rows)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score("text", model)).collect()}
    assert scores[1] == scores[2] == 0.0
    assert {r["doc_id"] for r in drop_poor(docs, model).collect()}.isdisjoint({1, 2})
    assert drop_poor(docs.limit(0), model).count() == 0


def test_without_ratings_all_grades_are_equally_likely(spark, make_docs):
    model = train_quality(make_docs({1: "a"}), spark.createDataFrame([], "doc_id long, grade int"))
    row = spark.range(1).select(*(model.at_least(F.lit(0.0), k) for k in (1, 2))).first()
    assert [round(p, 6) for p in row] == [round(2 / 3, 6), round(1 / 3, 6)]


def test_grades_from_labels(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, 0, None), (6, 1, None), (7, None, 0)]
    rows = label_grades(spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert dict(map(tuple, rows)) == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1, 6: None, 7: None}


def test_features_depend_on_words_not_on_their_number():
    once, twice, none, blank = text_features(pa.array(["ab cd", "cd ab ab. Cd", None, "  "]))
    assert set(once) <= set(twice) and not len(none) and not len(blank)


def test_thresholds_stay_ordered():
    features = [np.array([i % 4]) for i in range(400)]
    model = fit_ordinal(features, np.array([i % 4 for i in range(400)]), 4)
    assert np.all(np.diff(model.thresholds) >= 0)
    assert np.all(np.diff([model.score(f) for f in features[:4]]) > 0)


def test_without_labels_every_text_stays(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert drop_poor(docs, train_quality(docs, none)).count() == docs.where("text <> ''").count()
