"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its quantile bins, and so has
each chosen pair of features.  Boosting goes round the features in turn and adds
a small step to one table at a time, a shallow tree fitted to what the model
still gets wrong.  A text's score is the logistic of the sum of its table
entries, so every prediction can be read off as a list of contributions.
"""

from __future__ import annotations

from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table, text_bytes
from bidtrail.llm.language_id import held_out

#: Labelled rows that the model is fitted to at most; their features fit in memory many times over.
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
N_PAIRS = 12
ROUNDS = 150
RATE = 0.1
#: Scores from here on count as good.
THRESHOLD = 0.3

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"-()", "shout": b"!",
            "symbol": b"#*$%&|<>@^~_=+{}[]\\/", "space": b" \t\n\v\f\r", "line": b"\n", "wide": bytes(range(128, 256))}
FEATURES = ("log_words", "word_length", "distinct_words", "repeated_next_word", "repeated_lines", "line_words", *_CLASSES)


def features(text: bytes | None) -> list[float]:
    """Numbers about the form of a text, in the order of ``FEATURES``; all are 0 for a text without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split(b"\n") if line]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [counts[np.frombuffer(members, np.uint8)].sum() / len(text) for members in _CLASSES.values()]
    return [np.log(len(words)), len(text) / len(words), len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words), 1 - len(set(lines)) / len(lines), len(words) / len(lines),
            *shares]


def feature_matrix(texts: list[bytes | None]) -> np.ndarray:
    return np.array([features(text) for text in texts], float).reshape(-1, len(FEATURES))


class Gam(NamedTuple):
    """Bin edges by feature, the table of each feature, and ``(i, j, table)`` of each pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)]


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree with two cuts over the bins: the best cut, then the best cut inside one side."""
    leaves = [(0, gradient.size)]
    for _ in range(2):
        best = (0.0, None, None)
        for leaf in leaves:
            g, h = (np.cumsum(v[slice(*leaf)]) for v in (gradient, weight))
            if g.size < 2:
                continue
            left, right = g[:-1] ** 2 / (h[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
            gain = left + right - g[-1] ** 2 / (h[-1] + 1)
            if gain.max() > best[0]:
                best = (gain.max(), leaf, leaf[0] + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(gradient.size)
    for a, b in leaves:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _pair_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each feature of a pair once."""
    g, h = (np.pad(v, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for v in (gradient, weight))
    quarters = []
    for v in (g, h):
        inner, right, below = v[1:-1, 1:-1], v[1:-1, -1:], v[-1:, 1:-1]
        quarters.append((inner, right - inner, below - inner, v[-1, -1] - right - below + inner))
    values = [a / (b + 1) for a, b in zip(*quarters)]
    gain = sum(value * a for value, a in zip(values, quarters[0]))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty(gradient.shape)
    for value, rows, columns in zip(values, (slice(0, i + 1), slice(0, i + 1), slice(i + 1, None), slice(i + 1, None)),
                                    (slice(0, j + 1), slice(j + 1, None), slice(0, j + 1), slice(j + 1, None))):
        out[rows, columns] = value[i, j]
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> Gam:
    """Fit to feature rows and labels 0 and 1; without rows every score is one half."""
    rate = (y.sum() + 1) / (y.size + 2)
    base = float(np.log(rate / (1 - rate)))
    edges, pair_edges = ([np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) if y.size else np.zeros(0)
                          for column in x.T] for n in (BINS, PAIR_BINS))
    tables = [np.zeros(e.size + 1) for e in edges]
    if not y.size:
        return Gam(base, edges, tables, pair_edges, [])
    total = np.full(y.size, base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    bins = _bins(x, edges)
    for _ in range(ROUNDS):
        for table, own in zip(tables, bins):
            step = RATE * _step(*(np.bincount(own, v, table.size) for v in slopes()))
            table += step
            total += step[own]
    coarse = _bins(x, pair_edges)

    def pair_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (pair_edges[i].size + 1, pair_edges[j].size + 1)
        return tuple(np.bincount(coarse[i] * shape[1] + coarse[j], v, shape[0] * shape[1]).reshape(shape) for v in slopes())

    varied = [i for i, e in enumerate(pair_edges) if e.size]
    ranked = sorted(combinations(varied, 2), key=lambda p: -_pair_step(*pair_sums(*p))[0])
    pairs = [(i, j, np.zeros((pair_edges[i].size + 1, pair_edges[j].size + 1))) for i, j in ranked[:N_PAIRS]]
    for _ in range(ROUNDS):
        for i, j, table in pairs:
            step = RATE * _pair_step(*pair_sums(i, j))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return Gam(base, edges, tables, pair_edges, pairs)


def score(model: Gam, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each feature row: additions of table entries."""
    total = np.full(len(x), model.base)
    for table, own in zip(model.tables, _bins(x, model.edges)):
        total += table[own]
    coarse = _bins(x, model.pair_edges)
    for i, j, table in model.pairs:
        total += table[coarse[i], coarse[j]]
    return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame) -> Gam:
    """Fit to the labelled ``docs``; ``labels (doc_id, quality)`` may be of any size, null labels are left out."""
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").alias("__doc"), "quality").orderBy(F.xxhash64("__doc"), "__doc").limit(TRAINING_ROWS)
    # The sample has at most TRAINING_ROWS rows of two numbers.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("__doc"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(feature_matrix(text_bytes(batch, "text")).tolist(), pa.list_(pa.float64()))]

    rows = append_columns(known, "text", "features array<double>", run).select("doc_id", "quality", "features").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.features))
    return fit(np.array([r.features for r in rows], float).reshape(-1, len(FEATURES)), np.array([r.quality for r in rows], float))


def with_quality(docs: DataFrame, model: Gam) -> DataFrame:
    """``docs`` and ``score`` (0 to 1) and ``predicted`` (1: good); null texts score like empty ones.

    Columns named like the new ones are replaced.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        scores = score(model, feature_matrix(text_bytes(batch, "text")))
        return [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]

    return append_columns(docs, "text", "score double, predicted int", run)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tested = held_out(0, 5)
    model = train(docs, read_table(spark, root, "labels").where(~tested))
    return with_quality(docs, model).select("doc_id", tested.alias("held_out"), "score", "predicted")
