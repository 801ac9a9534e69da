"""Quality classifier: a linear support-vector model over weighted n-gram indicators.

An indicator says that a document holds an n-gram: four consecutive bytes of
text, or two consecutive word shapes (case, digits, symbols, repetition of
the word before).  Each indicator is scaled by the log ratio of its shares in
the two classes, and a hinge-loss model is fitted to the scaled indicators
by dual coordinate descent.  A logistic curve fitted to rows set aside turns
margins into scores.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.blocks import NOT_SPACE, letter_values, mixed, rolling, span_hashes, text_blocks, word_bounds
from retailbank.llm.labelled import held_out, training_rows

SLOTS = 1 << 18
_SPAN = 4


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct n-gram slots of each document of a block."""
    wide = np.concatenate([data, np.zeros(_SPAN, np.uint8)]).astype(np.uint64)
    grams = sum(wide[k : len(data) + k] << np.uint64(8 * k) for k in range(_SPAN))
    grams = (mixed(grams + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int32)

    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    letters = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90) | (data >= 97) & (data <= 122) | (data > 127))])
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    size = ends - starts
    words = span_hashes(rolling(letter_values()[data]), starts, ends)
    same = np.zeros(len(starts), np.int64)
    same[1:] = words[1:] == words[:-1]
    n_upper, n_letters, n_digits = (x[ends] - x[starts] for x in (upper, letters, digits))
    shape = same + 2 * np.minimum(n_upper, 2) + 6 * np.minimum(n_digits, 2) + 18 * np.minimum(size - n_letters - n_digits, 3) + 72 * (n_letters == 0)
    pairs = shape.copy()
    pairs[:-1] += 144 * (1 + shape[1:])
    pairs = (mixed(pairs.astype(np.uint64) + np.uint64(1 << 40)) % np.uint64(SLOTS)).astype(np.int32)
    out = []
    for i in range(len(offsets) - 1):
        own = grams[offsets[i] : max(offsets[i], offsets[i + 1] - _SPAN + 1)]
        out.append(np.unique(np.concatenate([own, pairs[first[i] : max(first[i], first[i + 1] - 1)]])))
    return out


def log_count_ratios(rows: list[np.ndarray], target: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each n-gram's share among rows of class 1 and of class 0."""
    counts = np.full((2, SLOTS), smoothing)
    for slots, label in zip(rows, target, strict=True):
        counts[label][slots] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, target: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the hinge-loss model over rows of unit length; the rarer class counts as much as the other."""
    signs = np.where(target == 1, 1.0, -1.0)
    bounds = np.concatenate([[0], np.cumsum([len(slots) for slots in rows])])
    flat = np.empty(bounds[-1], np.float32)  # one array for all rows, so that its memory is given back
    scaled = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for slots, own in zip(rows, scaled, strict=True):
        own[:] = ratios[slots]
        own /= max(np.sqrt(own @ own), 1e-12)
    share = np.bincount(target, minlength=2) / max(len(target), 1)
    most = cost * 0.5 / np.maximum(share[target], 1e-3) if len(target) else signs
    weights, alpha, order = np.zeros(SLOTS), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if len(slots := rows[i]):
                new = min(max(alpha[i] + 1 - signs[i] * (weights[slots] @ scaled[i]), 0.0), most[i])
                if new != alpha[i]:
                    weights[slots] += (new - alpha[i]) * signs[i] * scaled[i]
                    alpha[i] = new
    return weights


def logistic_curve(margins: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of the logistic curve from margins to class 1, by Newton's method."""
    wanted = np.where(target == 1, (target.sum() + 1) / (target.sum() + 2), 1 / ((1 - target).sum() + 2))
    inputs, found = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (guess - wanted) + 1e-3 * found
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return max(float(found[0]), 1e-6), float(found[1])


@dataclass
class QualityModel:
    """Log-count ratios, weights and the curve from margins to scores."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        both = self.ratios * self.weights
        return np.array([both[x].sum() / max(np.sqrt((self.ratios[x] ** 2).sum()), 1e-12) for x in rows])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> QualityModel:
    """Fit to ``labels.quality`` of at most ``max_rows`` documents that are not held out.

    A fifth of them only shapes the curve.  Without labels of both classes
    every document scores the share of class 1 (0.5 without any label).
    """

    def gathered(batches):
        for rows, data, offsets in text_blocks(batches):
            found = _ngrams(data, offsets)
            yield pa.RecordBatch.from_pydict({"target": rows["target"], "part": rows["part"], "size": pa.array([len(x) for x in found], pa.int64()), "slots": pa.array([zlib.compress(np.diff(x, prepend=np.int32(0)).tobytes(), 1) for x in found], pa.binary())})

    sample = training_rows(docs, labels, "quality", max_rows).mapInArrow(gathered, "target int, part int, size long, slots binary").toArrow()
    bounds = np.concatenate([[0], np.cumsum(sample["size"].to_numpy())]).astype(np.int64)
    flat = np.empty(bounds[-1], np.int32)  # as above
    rows = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for own, slots in zip(rows, sample["slots"], strict=True):
        np.cumsum(np.frombuffer(zlib.decompress(slots.as_buffer()), np.int32), out=own)
    target, part = sample["target"].to_numpy().astype(int), sample["part"].to_numpy()
    fit = part >= 2
    if not (len(set(target[fit])) == 2 and len(target[~fit])):
        share = (target.sum() + 1) / (len(target) + 2)
        return QualityModel(np.zeros(SLOTS), np.zeros(SLOTS), 1.0, float(np.log(share / (1 - share))))
    learnt = [x for x, keep in zip(rows, fit, strict=True) if keep]
    ratios = log_count_ratios(learnt, target[fit])
    model = QualityModel(ratios, dual_coordinate_descent(learnt, ratios, target[fit]))
    model.slope, model.offset = logistic_curve(model.margins([x for x, keep in zip(rows, fit, strict=True) if not keep]), target[~fit])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for good text; an existing ``score`` is replaced.

    A null text is scored as an empty one.
    """
    others = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two vectors of SLOTS numbers
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in others) + ", score double"

    def scored(batches):
        for rows, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({c: rows[c] for c in others} | {"score": pa.array(shared.value.scores(_ngrams(data, offsets)), pa.float64())})

    return docs.select(*others).mapInArrow(scored, schema)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every row of the ``documents`` table; 0.3 and more counts as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
