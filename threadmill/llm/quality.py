"""Quality scores from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector made from its own hash. A word vector is the
sum of the index vectors met around the word in a bounded training sample, and a document
is the mean of its word vectors. A two-layer network turns it into a probability, and a
temperature fitted on held-back rows calibrates it.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.learning import fit_temperature, sigmoid, training_texts



AGAIN = "<again>"  # counted where a token equals the one before it
SHAPES = ("<lower>", "<lower, marks>", "<upper>", "<upper, marks>", "<title>", "<title, marks>", "<other>", "<other, marks>")
STOPS = frozenset(".,;:!?)\"'")


class Vocabulary(dict):
    """Numbers of the known tokens; any other token counts as its shape, one of SHAPES."""

    def __missing__(self, token: str) -> int:
        case = 0 if token.islower() else 2 if token.isupper() else 4 if token.istitle() else 6
        last = token[-1]
        return case if last.isalnum() or last in STOPS else case + 1

    def numbers(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def index_vector(token: str, size: int, seeds: int = 8) -> np.ndarray:
    """``seeds`` entries of +1 or -1 at places drawn from the hash of the token."""
    draw = np.random.default_rng(xxhash.xxh3_64_intdigest(token.encode("utf-8", "replace")))
    vector = np.zeros(size, dtype=np.float32)
    vector[draw.choice(size, min(seeds, size), replace=False)] = draw.choice([-1.0, 1.0], min(seeds, size))
    return vector


@dataclass
class QualityModel:
    words: Vocabulary
    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The mean word vector of each text; zeros where there is no token."""
        out = np.zeros((len(texts), self.vectors.shape[1]), dtype=np.float32)
        for row, text in enumerate(texts):
            tokens = text.split()
            if tokens:
                ids, counts = np.unique(self.words.numbers(tokens), return_counts=True)
                again = sum(map(operator.eq, tokens, tokens[1:]))
                out[row] = (counts @ self.vectors[ids] + again * self.vectors[self.words[AGAIN]]) / len(tokens)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, bias, outer, offset = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ inner + bias) @ outer + offset

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.logits(self.pooled(texts)) / self.temperature)


def word_vectors(texts: list[str], size: int, least: int, reach: int) -> tuple[Vocabulary, np.ndarray]:
    """Vectors of the tokens met ``least`` times or more, and of the shapes of the others."""
    counts = Counter()
    for text in texts:
        counts.update(text.split())
    known = sorted(t for t, n in counts.items() if n >= least)
    words = Vocabulary({t: i for i, t in enumerate([*SHAPES, AGAIN, *known])})
    index = np.stack([index_vector(t, size) for t in words])
    vectors = index.copy()
    pairs = Counter()
    for text in texts:
        ids = words.numbers(text.split())
        for step in range(1, reach + 1):
            pairs.update(((ids[:-step] * len(words) + ids[step:]) * reach + step - 1).tolist())
    keys, met = np.fromiter(pairs.keys(), np.int64), np.fromiter(pairs.values(), np.float32)
    met /= keys % reach + 1
    left, right = np.divmod(keys // reach, len(words))
    for near, far in ((left, right), (right, left)):
        for column in range(size):
            vectors[:, column] += np.bincount(near, met * index[far, column], len(words))
    return words, vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def fit(texts: pd.DataFrame, size: int = 64, hidden: int = 16, least: int = 20, reach: int = 2, steps: int = 1500, seed: int = 7) -> QualityModel | None:
    """Fit on texts with labels 0 and 1; None if a class is missing.

    Every fifth text is held back from the network and fits its temperature.
    """
    truth = texts.label.to_numpy(dtype=float)
    if len(np.unique(truth)) < 2:
        return None
    words, vectors = word_vectors(texts.text.tolist(), size, least, reach)
    model = QualityModel(words, vectors, (np.zeros((size, hidden)), np.zeros(hidden), np.zeros(hidden), 0.0), np.zeros(size), np.ones(size), 1.0)
    pooled = model.pooled(texts.text.tolist())
    back = np.arange(len(truth)) % 5 == 4
    if len(np.unique(truth[~back])) < 2 or not back.any():
        back[:] = False
    model.centre, model.scale = pooled[~back].mean(0), pooled[~back].std(0) + 1e-3
    model.layers = _train_network((pooled[~back] - model.centre) / model.scale, truth[~back], hidden, steps, seed)
    if back.any():
        model.temperature = fit_temperature(model.logits(pooled[back]), truth[back])
    return model


def _train_network(x: np.ndarray, y: np.ndarray, hidden: int, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Adam on the log loss with weight decay, in batches of 256 rows."""
    draw = np.random.default_rng(seed)
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(y), 256)
        inner = np.tanh(x[rows] @ weights[0] + weights[1])
        error = (sigmoid(inner @ weights[2] + weights[3]) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - inner**2)
        slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, m, v, g in zip(weights, mean, spread, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000) -> QualityModel | None:
    """Train on at most ``per_class`` labelled texts of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1). The network sees
    both classes in the drawn proportion.
    """
    return fit(training_texts(docs, labels, per_class, max_chars))


def score(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on), replacing such columns.

    Whole texts are pooled. Null and empty texts get the score of the zero vector, and
    without a model every text scores 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.fillna("").tolist()))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
