"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts up to ``order`` bytes long, with the counts of
the bytes that followed them in a bounded sample of labelled texts. A byte is coded in the
longest known context; where it never followed that context, an escape is coded and the
next shorter context is tried, down to a uniform byte. The statistics are frozen after
training, so the code length of a text is exact, and the language with the shortest code
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.learning import KeyIndex, by_size, training_texts

UNKNOWN = "und"
BLOCK_CELLS = 500_000  # positions x languages scored at once
PART_CHARS = 1_000_000  # characters of a batch encoded at once


@dataclass
class ContextTrees:
    """Code lengths in bits, with escapes resolved, for every known context and byte."""

    languages: list[str]
    order: int
    grams: list[KeyIndex]  # by order: context bytes and the byte that follows
    bits: list[np.ndarray]  # rows as in grams, a column for each language
    contexts: list[KeyIndex]
    escapes: list[np.ndarray]

    def text_bits(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        codes = [_padded(text, self.order) for text in texts]
        data = np.frombuffer(b"".join(codes), dtype=np.uint8)
        ends = np.cumsum([len(code) for code in codes])
        starts = ends - [len(code) for code in codes] + self.order
        total = np.zeros((len(texts), len(self.languages)))
        step = max(4096, BLOCK_CELLS // max(1, len(self.languages)))
        for low in range(self.order, len(data), step):
            high = min(len(data), low + step)
            cost = self._byte_bits(data[low - self.order : high])
            first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
            rows = np.arange(first, last)
            rows = rows[np.minimum(ends[rows], high) > np.maximum(starts[rows], low)]
            if rows.size:
                edges = np.stack([np.maximum(starts[rows], low), np.minimum(ends[rows], high)], 1).ravel() - low
                cost = np.vstack([cost, np.zeros((1, cost.shape[1]), cost.dtype)])
                total[rows] += np.add.reduceat(cost, edges, axis=0, dtype=np.float64)[::2]
        return total

    def tell(self, texts: pd.Series) -> pd.DataFrame:
        """Language, its posterior (score) and bits a byte (bits) of each text.

        Texts are encoded a part at a time, so a batch of long ones takes little more memory
        than it has already.
        """
        return pd.concat([self._tell(part) for part in by_size(texts.fillna(""), PART_CHARS)] or [self._tell([])], ignore_index=True)

    def _tell(self, texts: list[str]) -> pd.DataFrame:
        bits = self.text_bits(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        score = 1.0 / np.exp2(np.clip(least[:, None] - bits, -1000, 0)).sum(axis=1)
        sizes = np.maximum(1, [len(_encoded(t)) for t in texts])
        return pd.DataFrame({"lang": np.array(self.languages, dtype=object)[best], "score": score, "bits": least / sizes})

    def _byte_bits(self, data: np.ndarray) -> np.ndarray:
        """Bits for each byte after the first ``order`` ones, by language."""
        keys = _grams(data, self.order)
        at = self.grams[self.order].find(keys)
        cost = self.bits[self.order].take(at, axis=0)  # -1 takes the last row, mended below
        left = np.flatnonzero(at < 0)
        keys, rest = keys[left], np.zeros((len(left), cost.shape[1]), dtype=np.float32)
        cost[left] = 0.0
        for k in range(self.order, -1, -1):
            if k < self.order:
                at = self.grams[k].find(keys)
                known = at >= 0
                cost[left[known]] = rest[known] + self.bits[k].take(at[known], axis=0)
                left, keys, rest = left[~known], keys[~known], rest[~known]
            if not left.size:
                return cost
            context = self.contexts[k].find(keys >> np.uint64(8))
            seen = np.flatnonzero(context >= 0)
            rest[seen] += self.escapes[k].take(context[seen], axis=0)
            keys = keys & _mask(k)
        cost[left] = rest + 8.0
        return cost


def _encoded(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _padded(text: str, order: int) -> bytes:
    return b"\n" * order + _encoded(text)


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << (8 * n_bytes)) - 1)


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte from position ``order`` on, packed behind the ``order`` bytes before it."""
    n = len(data) - order
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(order + 1):
        keys = (keys << np.uint64(8)) | data[k : k + n]
    return keys


def grow_trees(texts: pd.DataFrame, order: int = 4) -> ContextTrees:
    """Context trees of the texts (columns text and label), a tree for each label."""
    if not 0 <= order <= 7:
        raise ValueError("order must be 0 to 7")
    languages = sorted(texts.label.unique())
    counted = []
    for language in languages:
        grams = [_grams(np.frombuffer(_padded(t, order), np.uint8), order) for t in texts.text[texts.label == language]]
        grams = np.concatenate(grams)
        counted.append([np.unique(grams & _mask(k + 1), return_counts=True) for k in range(order + 1)])
    trees = ContextTrees(languages, order, [], [], [], [])
    for k in range(order + 1):
        keys = np.unique(np.concatenate([c[k][0] for c in counted])) if counted else np.zeros(0, np.uint64)
        counts = np.zeros((len(keys), len(languages)))
        for column, own in enumerate(counted):
            counts[np.searchsorted(keys, own[k][0]), column] = own[k][1]
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, distinct = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, counts)
        np.add.at(distinct, of, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
            direct = -np.log2(counts / (total + distinct)[of])
        shorter = trees.bits[k - 1][trees.grams[k - 1].find(keys & _mask(k))] if k else 8.0
        trees.grams.append(KeyIndex(keys))
        trees.bits.append(np.where(counts > 0, direct, escape[of] + shorter).astype(np.float32))
        trees.contexts.append(KeyIndex(contexts))
        trees.escapes.append(escape.astype(np.float32))
    return trees


def train(docs: DataFrame, per_language: int = 400, max_chars: int = 20_000, order: int = 4) -> ContextTrees:
    """Train on at most ``per_language`` texts of each non-null ``lang`` in ``docs``.

    ``docs`` has doc_id, text and lang. Without a labelled text there is no language, and
    every text is then unknown.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return grow_trees(training_texts(docs, labels, per_language, max_chars), order)


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add lang_pred, score and bits_per_byte to ``docs``, replacing columns of these names.

    score is the posterior of the predicted language with equal priors; ties go to the
    first language in alphabetical order. A null text, or one without a letter, is ``und``
    with score 0 and null bits_per_byte. Whole texts are scored, in blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double, bits double")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(shared.value.tell, batches)  # no batch is held while the next is read

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not trees.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})
    answer = "_language_of_text"
    return (
        docs.withColumn(answer, coded("text"))
        .withColumns(
            {
                "lang_pred": F.when(readable, F.col(answer)["lang"]).otherwise(UNKNOWN),
                "score": F.when(readable, F.col(answer)["score"]).otherwise(0.0),
                "bits_per_byte": F.when(readable, F.col(answer)["bits"]),
            }
        )
        .drop(answer)
    )
