"""Toxicity by a small convolutional network over hashed words, with a threshold per language."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import texts
from pricewise.llm.quality_model import labelled_sample

BUCKET_BITS = 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

# Frequent function words; the language with the most of them is the text's.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with are this from by it be have not",
    "fr": "le la les des et en un une du est que qui dans pour par sur pas au aux avec",
    "de": "der die das und den von zu mit ist im nicht ein eine auf dem für des sich",
    "es": "el los las y en un una del que es por con para se al lo como su más",
}


def word_buckets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of each lower-cased word, and the index of each text's first word."""
    starts, ends, first = texts.word_spans(data, at, texts.NOT_ALPHANUMERIC)
    return (texts.span_hashes(texts.LOWER[data], starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


def _function_words() -> np.ndarray:
    marks = np.zeros((1 << BUCKET_BITS, len(FUNCTION_WORDS)), np.float32)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        marks[word_buckets(*texts.buffers(pa.array([words])))[0], k] = 1
    return marks


def languages(words: np.ndarray, first: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Number of each text's language in FUNCTION_WORDS; one past the last if it has none of the words."""
    total = np.concatenate([np.zeros((1, marks.shape[1])), np.cumsum(marks[words], axis=0, dtype=np.float64)])
    counts = total[first[1:]] - total[first[:-1]]
    return np.where(counts.max(axis=1) > 0, counts.argmax(axis=1), marks.shape[1])


@dataclass
class Network:
    """Embeddings, filters per width, their weights, and the logit that each language's threshold lies at."""

    words: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Every filter's largest response in each text, weighted."""
        count = np.diff(first)
        pooled = np.zeros((len(count), len(self.weights)), np.float32)
        for w, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            rows = np.flatnonzero(count >= width)
            if not len(rows):
                continue
            windows = len(words) - width + 1
            response = sum(self.words[words[k : k + windows]] @ filters[k] for k in range(width))
            # Windows that run into the next text do not count.
            for k in range(1, width):
                late = first[1:][count >= k] - k
                response[late[late < windows]] = 0
            pooled[rows, w * FILTERS : (w + 1) * FILTERS] = np.maximum(np.maximum.reduceat(response, first[rows], axis=0), 0)
        return pooled @ self.weights + self.bias


def _word_odds(good: np.ndarray, bad: np.ndarray, n_good: float, n_bad: float) -> np.ndarray:
    """Log odds that a text with the word is toxic, pulled to 0 for rare words."""
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
    return odds * (good + bad) / (good + bad + 3)


def train(docs: list[np.ndarray], labels: np.ndarray, rounds: int = 6, rate: float = 0.02) -> Network:
    """Fit by stochastic gradient descent; gradients flow through each filter's strongest window.

    The first embedding dimension holds the word's log odds and stays fixed.
    While a text is learned from, its own share in them is taken out, so rare
    words do not give its label away.
    """
    random = np.random.default_rng(3)
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size), np.float32)
    for words, y in zip(docs, labels):
        counts[y, np.unique(words)] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()], float)
    embedding = random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = _word_odds(*counts, *totals)
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1 / len(f)
    net = Network(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0)
    balance = len(docs) / 2 / np.maximum(totals, 1)
    for epoch in range(rounds):
        step = rate / (1 + epoch)
        for i in random.permutation(len(docs)):
            words, y = docs[i], int(labels[i])
            if not len(words):
                continue
            inputs = embedding[words]
            own = counts[:, words].copy()
            own[y] -= 1
            rest = totals.copy()
            rest[y] -= 1
            inputs[:, 0] = _word_odds(*own, *rest)
            hidden, places = np.zeros(len(net.weights), np.float32), []
            for w, (width, f) in enumerate(zip(WIDTHS, filters)):
                windows = len(words) - width + 1
                if windows < 1:
                    places.append(None)
                    continue
                response = sum(inputs[k : k + windows] @ f[k] for k in range(width))
                best = response.argmax(axis=0)
                places.append(best)
                hidden[w * FILTERS : (w + 1) * FILTERS] = np.maximum(response[best, np.arange(FILTERS)], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights + net.bias, -30, 30))) - y) * balance[y] * step
            back = error * net.weights * (hidden > 0)
            net.weights -= error * hidden + 1e-4 * step * net.weights
            net.bias -= error
            for w, (width, f) in enumerate(zip(WIDTHS, filters)):
                if places[w] is None:
                    continue
                g = back[w * FILTERS : (w + 1) * FILTERS]
                for k in range(width):
                    at = places[w] + k
                    change = g[:, None] * f[k].T
                    change[:, 0] = 0
                    f[k] -= inputs[at].T * g
                    np.subtract.at(embedding, words[at], change)
    return net


def calibrate(net: Network, docs: list[np.ndarray], labels: np.ndarray, toxic_share: float, least: int = 40) -> None:
    """Set each language's threshold to the logit with the fewest errors at the labels' true shares.

    A language with fewer than ``least`` texts of either label takes the
    threshold of all texts together.
    """
    first = np.cumsum([0, *map(len, docs)])
    words = np.concatenate([*docs, np.zeros(0, np.int32)])
    logits, language = net.logits(words, first), languages(words, first, _function_words())

    def cut(rows: np.ndarray) -> float:
        order = np.argsort(logits[rows])
        x, y = logits[rows][order], labels[rows][order]
        missed = np.append(0, np.cumsum(y)) / max(1, y.sum()) * toxic_share
        wrong = np.append(np.cumsum((1 - y)[::-1])[::-1], 0) / max(1, (1 - y).sum()) * (1 - toxic_share)
        errors = missed + wrong
        best = np.flatnonzero(errors <= errors.min() + 1e-12)
        edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        return float(edges[best[len(best) // 2]])

    if len(set(labels.tolist())) < 2:
        return
    net.thresholds[:] = cut(np.arange(len(labels)))
    for k in range(len(FUNCTION_WORDS)):
        rows = np.flatnonzero(language == k)
        if min((labels[rows] == 0).sum(), (labels[rows] == 1).sum()) >= least:
            net.thresholds[k] = cut(rows)


def fit_scorer(docs: DataFrame, labels: DataFrame, threshold: float, sample: int):
    """Learn from at most ``sample`` labelled documents; returns a function from text buffers to scores."""

    def encode(batches):
        for batch, data, at in texts.blocks(batches):
            words, first = word_buckets(data, at)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), texts.binary_slices(words, first)], ["doc_id", "label", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = labelled_sample(docs, labels, "toxic", sample).mapInArrow(encode, f"doc_id {kind}, label int, words binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.words))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    found, y = [np.frombuffer(r.words, np.int32) for r in rows], np.array([r.label for r in rows], np.int64)
    held = np.arange(len(y)) % 4 == 0
    net = train([w for w, h in zip(found, held) if not h], y[~held])
    calibrate(net, [w for w, h in zip(found, held) if h], y[held], float(share))
    model = docs.sparkSession.sparkContext.broadcast((net, _function_words()))
    middle = np.log(threshold / (1 - threshold))

    def score(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        net, marks = model.value
        words, first = word_buckets(data, at)
        logits = net.logits(words, first) - net.thresholds[languages(words, first, marks)] + middle
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 6000) -> DataFrame:
    """Toxicity score of each text; ``threshold`` separates toxic texts in every language.

    Learns from at most ``sample`` documents of ``labels`` (``doc_id``,
    ``toxic``).  Only the text enters a score, the language too is taken from
    its words.  Returns ``doc_id`` and ``score`` for every row; a null text is
    scored like an empty one.
    """
    score = fit_scorer(docs, labels, threshold, sample)

    def run(batches):
        for batch, data, at in texts.blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(data, at))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 6000) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""
    score = fit_scorer(docs, labels, threshold, sample)

    def run(batches):
        for batch, data, at in texts.blocks(batches):
            yield batch.filter(pa.array(score(data, at) < threshold))

    return docs.mapInArrow(run, docs.schema)
