"""Quality classifier: ordinal regression of graded ratings on hashed text.

One set of weights over hashed features scores a text, and ordered thresholds cut the score into grades
(the cumulative-link model): P(grade >= k) = 1 / (1 + exp(threshold_k - score)). The thresholds give the
expected grade for ranking and the probability of a grade or better for selection. Features are the
words a text uses, each counted once, and its make-up: how much of it is capitals, digits, each kind of
symbol, or words said twice in a row.

The model is fitted in numpy on a bounded sample of rated texts, whose features the tasks compute; every
text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.sampling import hashed_sample
from sprintlake.llm.shingles import ALPHANUMERIC, mix, text_buffers, word_hashes

FEATURE_BITS = 18
SAMPLE_ROWS = 20_000
EPOCHS, LEAST_STEPS = 6, 1000
LEAST_PROBABILITY = 0.6
GRADES = ("toxic", "poor", "good")

_SYMBOLS = b"!#$%&*|<>{}=@_~^"
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[list(_SYMBOLS)] = np.arange(3, 3 + len(_SYMBOLS))
_SHARES = np.array([0.01, 0.03, 0.1, 0.3, 0.6])


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct feature numbers below 2^FEATURE_BITS; none for null and empty texts."""
    data, offsets = text_buffers(texts)
    words, starts = word_hashes(data, offsets, ALPHANUMERIC)
    shift = np.uint64(64 - FEATURE_BITS)
    for row in range(len(texts)):
        raw, own = data[offsets[row] : offsets[row + 1]], words[starts[row] : starts[row + 1]]
        if not len(raw):
            yield np.empty(0, dtype=np.int32)
            continue
        repeats = np.count_nonzero(own[1:] == own[:-1]) / max(1, len(own))
        shares = np.append(np.bincount(_KINDS[raw], minlength=3 + len(_SYMBOLS))[1:] / len(raw), repeats)
        levels = np.searchsorted(_SHARES, shares, side="right")
        # A share that reaches a level also carries the marks of the levels below it.
        makeup = np.concatenate([np.flatnonzero(levels > k) * len(_SHARES) + k for k in range(len(_SHARES))])
        hashes = np.concatenate([own, mix(makeup.astype(np.uint64) + np.uint64(1_000_003))])
        yield np.unique((hashes >> shift).astype(np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Weights by feature number and one threshold between each two neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    trained: bool = True

    def score(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum())

    def at_least(self, score: Column, grade: int) -> Column:
        """Probability of `grade` or better."""
        return 1 / (1 + F.exp(F.lit(float(self.thresholds[grade - 1])) - score))

    def accepts(self, score: Column, least: float) -> Column:
        """Whether the best grade has a probability of at least `least`; a model that learned nothing accepts all."""
        return self.at_least(score, len(self.thresholds)) >= least if self.trained else F.lit(True)

    def expected_grade(self, score: Column) -> Column:
        total = self.at_least(score, 1)
        for grade in range(2, len(self.thresholds) + 1):
            total = total + self.at_least(score, grade)
        return total


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, levels: int, least_steps: int = LEAST_STEPS,
                rate: float = 0.3, sparsity: float = 4.0, batch: int = 64, seed: int = 7) -> OrdinalModel:
    """Fit by follow-the-regularised-leader steps, which keep the weights of uninformative words at zero.

    The rows are gone through EPOCHS times, and more often if they are too few for `least_steps` steps.
    """
    shares = np.bincount(grades, minlength=levels).cumsum()[:-1] / max(1, len(grades))
    shares = np.clip(shares, 0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(levels - 1))
    sums, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    weights = np.zeros(1 << FEATURE_BITS)
    order = np.random.default_rng(seed)
    epochs = max(EPOCHS, min(40, -(-least_steps * batch // max(1, len(features)))))
    for _ in range(epochs):
        rows = order.permutation(len(features))
        for at in range(0, len(rows), batch):
            part = [features[i] for i in rows[at : at + batch]]
            used = np.concatenate(part)
            owner = np.repeat(np.arange(len(part)), [len(f) for f in part])
            scores = np.bincount(owner, weights[used], minlength=len(part))
            grade = grades[rows[at : at + batch]]
            edges = np.concatenate([[-1e9], thresholds, [1e9]])
            above, below = _sigmoid(edges[grade + 1] - scores), _sigmoid(edges[grade] - scores)
            slope = 1 - above - below
            touched, place = np.unique(used, return_inverse=True)
            gradient = np.bincount(place, slope[owner])
            grown = squares[touched] + gradient**2
            sums[touched] += gradient - (np.sqrt(grown) - np.sqrt(squares[touched])) / rate * weights[touched]
            squares[touched] = grown
            z = sums[touched]
            weights[touched] = -np.sign(z) * np.maximum(np.abs(z) - sparsity, 0) / ((1 + np.sqrt(grown)) / rate)
            held = np.maximum(above - below, 1e-6)
            push = np.zeros(levels + 1)
            np.add.at(push, grade + 1, above * (1 - above) / held)
            np.add.at(push, grade, -below * (1 - below) / held)
            thresholds = np.maximum.accumulate(thresholds + 0.05 / len(part) * push[1:-1])
    return OrdinalModel(weights.astype(np.float32), thresholds)


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("grade"), features], names=["grade", "features"])


def train_quality(docs: DataFrame, ratings: DataFrame, levels: int = len(GRADES),
                  sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on `ratings` (doc_id, grade from 0 to levels - 1) of texts in `docs`.

    At most `sample_rows` ratings are used, drawn by a hash of their doc_id; ratings with a null column
    are left out, and a rating that is repeated counts once. Without any rated text every score is 0, all grades
    are equally likely, and nothing is rejected.
    """
    known = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
    rated = known.select("doc_id", F.col("grade").cast("int")).distinct()
    sample = hashed_sample(rated, sample_rows)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")
        .mapInArrow(_feature_rows, "grade int, features array<int>").toArrow()
    )
    if not rows.num_rows:
        even = np.arange(1, levels) / levels
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), np.log(even / (1 - even)), trained=False)
    column = rows.column("features").combine_chunks()
    ends, values = column.offsets.to_numpy(), column.flatten().to_numpy()
    features = [values[a:b] for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)]
    return fit_ordinal(features, rows.column("grade").to_numpy(), levels)


def _scorer(model: OrdinalModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(f) for f in text_features(texts)], pa.float64())

    return score


def quality_score(text: Column | str, model: OrdinalModel) -> Column:
    """Score of a text, the higher the better; 0 for null and empty texts."""
    return F.arrow_udf(_scorer(model), "double").asNondeterministic()(text)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: toxic texts below poor ones, and good ones on top.

    A text with an unknown label has no grade, unless the other one settles it.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2
    )
    return labels.select("doc_id", grade.alias("grade"))


def drop_poor(docs: DataFrame, model: OrdinalModel, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of `docs` whose text has the best grade with a probability of at least `least`.

    Null and empty texts say nothing and go. A model without any rated text keeps all others.
    """
    return docs.where((F.length("text") > 0) & model.accepts(quality_score("text", model), least))


def grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, expected_grade, p_good, kept) for every document, by a model of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality(docs, label_grades(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", F.coalesce(F.length("text") > 0, F.lit(False)).alias("filled"),
                         quality_score("text", model).alias("score"))
    good = model.at_least(F.col("score"), len(model.thresholds))
    return scored.select(
        "doc_id", model.expected_grade(F.col("score")).alias("expected_grade"), good.alias("p_good"),
        (F.col("filled") & model.accepts(F.col("score"), LEAST_PROBABILITY)).alias("kept"),
    )
