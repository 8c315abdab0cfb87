"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text forwards and backwards, gives every byte position a
probability for each language, and pools them into probabilities of the document. Each direction is a
minimal gated unit: one gate decides how much of the state is renewed. Texts are read in windows of a
fixed length, many side by side, so time and memory follow the number of bytes, however they are spread
over documents.

The network is trained here, by backpropagation through time in numpy, on windows drawn from a bounded
sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.sampling import hashed_sample_by
from sprintlake.llm.shingles import text_buffers

WINDOW = 64
UNITS = 8
LANES = 4096
SAMPLE_DOCS = 5000
LANGUAGE_DOCS = 1000
WINDOWS_PER_DOC = 4
EPOCHS = 8
UNDETERMINED = "und"


def _soft(x: np.ndarray) -> np.ndarray:
    """An activation between -1 and 1 that needs no exponentials."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of `_soft` where it has the value y."""
    return (1 - np.abs(y)) ** 2


@dataclass
class ByteNetwork:
    """For each direction input weights by byte (256, 2 units) and state weights, then the output layer."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(languages: list[str], units: int = UNITS, seed: int = 3) -> ByteNetwork:
        draw = np.random.default_rng(seed)

        def matrix(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        return ByteNetwork(
            languages, matrix(2, 256, 2 * units, scale=0.5), matrix(2, units, 2 * units, scale=units**-0.5),
            matrix(2, units, len(languages), scale=units**-0.5), np.zeros(len(languages), dtype=np.float32),
        )

    def step(self, way: int, bytes_now: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        units = state.shape[1]
        given, carried = self.inputs[way][bytes_now], state @ self.states[way]
        half = _soft(given[:, :units] + carried[:, :units])
        gate = half * np.float32(0.5)
        gate += np.float32(0.5)
        fresh = _soft(given[:, units:] + gate * carried[:, units:])
        after = fresh - state
        after *= gate
        after += state
        return after, half, gate, fresh, carried[:, units:]

    def position_scores(self, windows: np.ndarray) -> np.ndarray:
        """Unscaled log-probabilities (position, window, language) of windows given as (position, window)."""
        steps, lanes = windows.shape
        scores = np.empty((steps, lanes, len(self.languages)), dtype=np.float32)
        for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            state = np.zeros((lanes, self.states.shape[1]), dtype=np.float32)
            for at in order:
                state = self.step(way, windows[at], state)[0]
                if way:
                    scores[at] += state @ self.output[way]
                else:
                    np.matmul(state, self.output[way], out=scores[at])
        return scores + self.bias


def _probabilities(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.clip(scores, -40, 40))
    return weights / (weights @ np.ones((weights.shape[-1], 1), dtype=weights.dtype))


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over all real positions, by backpropagation through time."""
    steps, lanes = windows.shape
    units = net.states.shape[1]
    orders = (range(steps), range(steps - 1, -1, -1))
    kept: list[dict[int, tuple]] = [{}, {}]
    scores = np.zeros((steps, lanes, len(net.languages)), dtype=np.float32) + net.bias
    for way, order in enumerate(orders):
        state = np.zeros((lanes, units), dtype=np.float32)
        for at in order:
            after, *parts = net.step(way, windows[at], state)
            kept[way][at] = (state, after, *parts)
            scores[at] += after @ net.output[way]
            state = after
    error = _probabilities(scores)
    error[:, np.arange(lanes), labels] -= 1
    error *= real[:, :, None] / real.sum()
    inputs, states, output = np.zeros_like(net.inputs), np.zeros_like(net.states), np.zeros_like(net.output)
    for way, order in enumerate(orders):
        behind = np.zeros((lanes, units), dtype=np.float32)
        for at in reversed(order):
            before, after, half, gate, fresh, carried = kept[way][at]
            output[way] += after.T @ error[at]
            behind = behind + error[at] @ net.output[way].T
            to_fresh = behind * gate * _slope(fresh)
            to_gate = 0.5 * (behind * (fresh - before) + to_fresh * carried) * _slope(half)
            to_state = np.concatenate([to_gate, to_fresh * gate], axis=1)
            states[way] += before.T @ to_state
            to_input = np.concatenate([to_gate, to_fresh], axis=1)
            order_now = np.argsort(windows[at], kind="stable")
            seen, first = np.unique(windows[at][order_now], return_index=True)
            inputs[way][seen] += np.add.reduceat(to_input[order_now], first, axis=0)
            behind = behind * (1 - gate) + to_state @ net.states[way].T
    return [inputs, states, output, error.sum(axis=(0, 1))]


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS,
                  batch: int = 256, rate: float = 0.02, seed: int = 5) -> ByteNetwork:
    """Fit on windows (window, position), zero bytes being filling, with a language number for each."""
    net = ByteNetwork.fresh(languages)
    weights = [net.inputs, net.states, net.output, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, done = np.random.default_rng(seed), 0
    steps = max(1, epochs * -(-len(windows) // batch))
    for _ in range(epochs):
        rows = draw.permutation(len(windows))
        for at in range(0, len(rows), batch):
            part = np.ascontiguousarray(windows[rows[at : at + batch]].T)
            done += 1
            now = rate * (1 - done / (steps + 1))
            for w, m, s, g in zip(
                weights, means, squares, _gradients(net, part, labels[rows[at : at + batch]], part != 0), strict=True
            ):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.99**done)) + 1e-8)
    return net


def text_probabilities(texts: pa.Array, net: ByteNetwork) -> np.ndarray:
    """Mean over all byte positions of each text's language probabilities; zeros for null and empty texts."""
    data, offsets = text_buffers(texts)
    sizes = np.diff(offsets)
    spans = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), spans)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
    starts = offsets[:-1][owner] + number * WINDOW
    filled = np.minimum(sizes[owner] - number * WINDOW, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
    totals = np.zeros((len(sizes), len(net.languages)))
    positions = np.arange(WINDOW)[:, None]
    for at in range(0, len(owner), LANES):
        lanes = slice(at, at + LANES)
        real = positions < filled[lanes]
        windows = np.where(real, padded[starts[lanes] + positions], 0)
        scores = _probabilities(net.position_scores(windows))
        np.add.at(totals, owner[lanes], (scores * real[:, :, None]).sum(axis=0))
    return totals / np.maximum(sizes, 1)[:, None]


def fit_language(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ByteNetwork | None:
    """Train on `docs` (doc_id, text, lang), null texts and languages left out; None if nothing is left.

    About `sample_docs` texts are used, drawn by a hash of their doc_id, each with a few windows from places
    that the hash picks anywhere in the text. Languages share them by their numbers of texts, but each has
    LANGUAGE_DOCS texts or all of its own, so that rare languages are learned from tables of any size.
    """
    known = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    known = hashed_sample_by(known, "lang", sample_docs, LANGUAGE_DOCS).where("length(text) > 0")
    room = F.greatest(F.length("text") - WINDOW, F.lit(1))
    windows = F.array(*(
        F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(k)), room) + 1).cast("int"), WINDOW)
        for k in range(WINDOWS_PER_DOC)
    ))
    rows = known.select("lang", windows.alias("windows")).toArrow().to_pylist()
    if not rows:
        return None
    languages = sorted({row["lang"] for row in rows})
    cut = [text.encode()[:WINDOW].ljust(WINDOW, b"\0") for row in rows for text in row["windows"]]
    labels = np.repeat([languages.index(row["lang"]) for row in rows], WINDOWS_PER_DOC)
    return train_network(np.frombuffer(b"".join(cut), dtype=np.uint8).reshape(-1, WINDOW), labels, languages)


def _pooler(net: ByteNetwork) -> Callable[[pa.Array], pa.Array]:
    def pool(texts: pa.Array) -> pa.Array:
        values = text_probabilities(texts, net)
        ends = np.arange(len(texts) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), pa.float64()))

    return pool


def language_of(text: Column | str, net: ByteNetwork | None) -> Column:
    """(lang, score) of a text; `und` with score 0 if it is null or has no letter, or nothing was learned."""
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return none
    text = F.col(text) if isinstance(text, str) else text
    shares = F.arrow_udf(_pooler(net), "array<double>")(text)
    named = F.arrays_zip(shares.alias("score"), F.array(*map(F.lit, net.languages)).alias("lang"))
    best = F.array_max(F.transform(named, lambda n: F.struct(n["score"].alias("score"), n["lang"].alias("lang"))))
    found = F.struct(best["lang"].alias("lang"), F.least(best["score"], F.lit(1.0)).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by doc_id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = fit_language(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", net).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
