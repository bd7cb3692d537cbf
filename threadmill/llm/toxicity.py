"""Toxicity scores from compression lengths under two zstandard dictionaries.

One dictionary is built from toxic text, the other from ordinary text. A text is cut into
windows of a few words, each window is compressed with either dictionary, and the bytes
that the toxic dictionary saves show how toxic the window is. A curve fitted on texts that
neither dictionary has seen turns the savings of a document into a probability.

Both dictionaries are loaded as plain content: the entropy tables of a finished dictionary
hide the few bytes by which short windows differ. Windows are coded as UTF-16, so that a
repeated letter saves two bytes, and stay well above the fixed cost of a match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.learning import sigmoid, training_texts

CODE = "utf-16-le"
GRAM = 5  # characters in the strings whose frequencies tell toxic text
STRONG = 8  # saved bytes that mark a window
CACHED = 400_000  # windows whose savings a task remembers


def compressor(content: str):
    """A function that compresses a window against the content, without frame extras."""
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=1,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=5,
        min_match=5,
        target_length=1,
        strategy=zstandard.STRATEGY_LAZY,
        write_checksum=False,
        write_content_size=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content.encode(CODE, "replace").ljust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


@dataclass
class ToxicityModel:
    toxic: str
    ordinary: str
    weights: np.ndarray  # of the features, then the offset
    span: int = 1  # words in a window

    def savings(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the bytes that the toxic dictionary saves on each window, 0 at least."""
        ordinary, toxic = compressor(self.ordinary), compressor(self.toxic)
        framing = len(toxic(b"")) + 1
        known: dict[str, int] = {}
        for text in texts:
            words = text.lower().split()
            if self.span > 1:
                words = [" ".join(words[i : i + self.span]) for i in range(max(min(1, len(words)), len(words) - self.span + 1))]
            for word in set(words).difference(known):
                data = f" {word} ".encode(CODE, "replace")
                size = len(toxic(data))
                # A window that the toxic dictionary cannot shorten saves nothing.
                known[word] = max(0, len(ordinary(data)) - size) if size < len(data) + framing - 1 else 0
            yield np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words))
            if len(known) > CACHED:
                known.clear()

    def features(self, texts: list[str]) -> np.ndarray:
        """The largest saving, the number of strong windows, and that number against the length."""
        out = np.zeros((len(texts), 3))
        for row, saved in enumerate(self.savings(texts)):
            if saved.size:
                strong = np.count_nonzero(saved >= STRONG)
                out[row] = saved.max() / STRONG, np.log1p(strong), strong / saved.size**0.5
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def _grams(word: str) -> list[str]:
    return [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]


def telling_parts(toxic: list[str], ordinary: list[str], least: int = 15, ratio: float = 20.0, at_most: int = 400) -> list[str]:
    """Parts of words that many toxic texts hold and ordinary texts hardly ever do.

    A string of ``GRAM`` characters tells if at least ``least`` toxic texts hold it, at
    ``ratio`` times its rate in ordinary texts. Telling strings that overlap in a word are
    joined. The most frequent parts come first.
    """
    held = []
    for texts in (toxic, ordinary):
        counts: Counter[str] = Counter()
        for text in texts:
            counts.update({g for w in set(text.lower().split()) for g in _grams(f" {w} ")})
        held.append(counts)
    share = len(toxic) / max(1, len(ordinary))
    telling = {g for g, n in held[0].items() if n >= least and n > ratio * held[1][g] * share}
    parts: Counter[str] = Counter()
    for text in toxic:
        for word in {f" {w} " for w in text.lower().split()}:
            end = -1
            start = 0
            for i, gram in enumerate([*_grams(word), ""]):
                if gram in telling:
                    start = i if end < 0 else start
                    end = i + GRAM
                elif end >= 0 and (i >= end or not gram):
                    parts[word[start:end]] += 1
                    end = -1
    return [part for part, n in parts.most_common(at_most) if n >= least * 2 // 3]


def fit(texts: pd.DataFrame, toxic_share: float = 0.5, common_words: int = 1000) -> ToxicityModel | None:
    """Fit on texts with labels 0 and 1; None if a class is missing.

    Two thirds of the texts build the dictionaries, the others fit the curve. The curve is
    set for a share ``toxic_share`` of toxic documents.
    """
    truth = texts.label.to_numpy(dtype=float)
    curve = np.arange(len(truth)) % 3 == 2
    if len(np.unique(truth[~curve])) < 2 or len(np.unique(truth[curve])) < 2:
        return None
    toxic, ordinary = (texts.text[~curve & (truth == label)].tolist() for label in (1, 0))
    words = Counter(w for text in ordinary for w in text.lower().split())
    parts = telling_parts(toxic, ordinary, least=max(3, min(15, len(toxic) // 50)))
    model = ToxicityModel(
        "".join(reversed(parts)),  # the nearest content is the cheapest to point at
        " ".join(["", *reversed([w for w, _ in words.most_common(common_words)]), ""]),
        np.zeros(4),
    )
    rate = truth[curve].mean()
    weight = np.where(truth[curve] == 1, toxic_share / rate, (1 - toxic_share) / (1 - rate))
    model.weights = _logistic(model.features(texts.text[curve].tolist()), truth[curve], weight)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton's steps, the offset last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([decay] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
        w += step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000) -> ToxicityModel | None:
    """Train on at most ``per_class`` labelled texts of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1). The share of toxic
    documents is counted over all labels.
    """
    share = labels.agg(F.avg("label")).first()[0]
    if share is None:
        return None
    return fit(training_texts(docs, labels, per_class, max_chars), float(np.clip(share, 0.01, 0.99)))


def score(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on), replacing such columns.

    Whole texts are scored. Null and empty texts count as texts without a toxic window, and
    without a model every text scores 0.
    """
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.fillna("").tolist()))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
