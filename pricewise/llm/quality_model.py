"""Text quality by a linear model on n-gram indicators weighted by naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3, 4)


def indicators(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows by buckets: which hashed byte n-grams each text holds."""
    seen = np.zeros((len(at) - 1) * BUCKETS, np.uint8)
    row = np.repeat(np.arange(len(at) - 1, dtype=np.int64) * BUCKETS, np.diff(at))
    gram = np.zeros(len(data), np.uint32)
    for width in range(1, max(WIDTHS) + 1):
        gram = gram[: max(0, len(data) - width + 1)] * np.uint32(256) + data[width - 1 :]
        same = row[: len(gram)] == row[width - 1 :]
        bucket = ((gram + np.uint32(width)) * np.uint32(2654435761)) >> np.uint32(16)
        seen[(row[: len(gram)] + bucket)[same]] = 1
    return seen.reshape(-1, BUCKETS)


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, found: np.ndarray) -> np.ndarray:
        margin = np.array([self.weights[np.flatnonzero(x)].sum() for x in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _descend(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent; each dual variable stays within [0, cost of its class]."""
    values = [scale[r] for r in rows]
    square = np.array([float(v @ v) + 1 for v in values])
    limit = np.where(y > 0, cost * len(y) / max(1, 2 * (y > 0).sum()), cost * len(y) / max(1, 2 * (y < 0).sum()))
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(y))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(y)):
            slope = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - slope / square[i], 0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * y[i] * values[i]
                bias += step * y[i]
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights * scale, bias


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labelled margins, with balanced classes."""
    slope, shift = 1.0, 0.0
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    target = np.where(y > 0, 0.98, 0.02)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        error, curve = weight * (p - target), weight * p * (1 - p)
        h = np.array([[curve @ margin**2 + 1e-4, curve @ margin], [curve @ margin, curve.sum() + 1e-4]])
        a, b = np.linalg.solve(h, [error @ margin + 1e-4 * (slope - 1), error.sum()])
        slope, shift = max(slope - a, 1e-3), shift - b
    return slope, shift


def train(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, rounds: int = 20) -> LinearModel:
    """Fit on the bucket numbers of each text; without both classes the score is the label's share."""
    y = np.where(labels > 0, 1, -1)
    if len(set(y.tolist())) < 2:
        return LinearModel(np.zeros(BUCKETS), 0.0, 1.0, 3.0 if len(y) and y[0] > 0 else -3.0 if len(y) else 0.0)

    def fit(part: np.ndarray) -> tuple[np.ndarray, float]:
        counts = {s: np.ones(BUCKETS) for s in (1, -1)}
        for i in part:
            counts[y[i]][rows[i]] += 1
        ratio = np.log(counts[1] / ((y[part] > 0).sum() + 2)) - np.log(counts[-1] / ((y[part] < 0).sum() + 2))
        return _descend([rows[i] for i in part], ratio, y[part], cost, rounds)

    # Calibrated on texts that the calibrating fit has not seen.
    everything = np.arange(len(y))
    inner, outer = everything[everything % 4 != 0], everything[everything % 4 == 0]
    if len(set(y[inner].tolist())) < 2 or len(set(y[outer].tolist())) < 2:
        inner = outer = everything
    weights, bias = fit(inner)
    slope, shift = _calibrate(np.array([weights[rows[i]].sum() + bias for i in outer]), y[outer])
    return LinearModel(*fit(everything), slope, shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``size`` labelled documents.

    Half of the places are for each label; a hash of the ids decides who gets them.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(column).cast("int").alias("label"))
    first = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for k in (0, 1)]
    # ``size`` rows of two numbers at most.
    return docs.select("doc_id", "text").join(F.broadcast(first[0].unionAll(first[1])), "doc_id").select("doc_id", "text", "label")


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """Probability that each text is good, learned from at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) of the
    documents to learn from.  Only the text enters a score.  Returns
    ``doc_id`` and ``score`` for every row; a null text is scored like an
    empty one.
    """

    def features(batches):
        for batch, data, at in texts.blocks(batches, limit=1 << 19, rows=64):
            found = [np.flatnonzero(x).astype(np.uint16).tobytes() for x in indicators(data, at)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), pa.array(found, pa.binary())], ["doc_id", "label", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = labelled_sample(docs, labels, "quality", sample).mapInArrow(features, f"doc_id {kind}, label int, found binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.found))
    model = docs.sparkSession.sparkContext.broadcast(
        train([np.frombuffer(r.found, np.uint16).astype(np.int64) for r in rows], np.array([r.label for r in rows], np.int64))
    )

    def score(batches):
        for batch, data, at in texts.blocks(batches, limit=1 << 19, rows=64):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.scores(indicators(data, at)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
