"""Folds and bounded training samples shared by the trained operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 256  # parts in which a label's ids are ranked first


def fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number from the id alone: crc32 of its text, modulo ``folds``.

    A null id counts as the empty string, which falls into fold 0.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int, seed: int = 7):
    """At most ``per_class`` whole texts of each label, as a pandas frame (text, label).

    ``docs`` has doc_id and text, ``labels`` doc_id and label. The sample is chosen by a
    hash of the id, so it is the same on every run and in any partitioning. Null and empty
    texts, null labels and texts of more than ``max_chars`` characters are never drawn.
    The ids are ranked on narrow rows; only the chosen texts leave the scan. The bound on
    the result is classes x ``per_class`` x ``max_chars``.
    """
    lengths = docs.select("doc_id", F.length("text").alias("chars")).filter(F.col("chars").between(1, max_chars)).select("doc_id")
    known = labels.select("doc_id", F.col("label")).dropna()
    chosen = known.join(lengths, "doc_id", "left_semi").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    # A label may hold most rows, so the first of each salt are found before they meet.
    for group in (["label", "salt"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_class)
    chosen = chosen.select("doc_id", "label")
    texts = docs.select("doc_id", "text").filter(F.length("text").between(1, max_chars))
    drawn = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed)), "text", "label")
    return drawn.select("text", "label").toPandas()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def fit_temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on held-back rows."""
    grid = np.geomspace(0.25, 8.0, 61)
    losses = [np.mean(np.logaddexp(0.0, np.where(truth == 1, -1.0, 1.0) * logits / t)) for t in grid]
    return float(grid[int(np.argmin(losses))])


class KeyIndex:
    """Positions of distinct 64-bit keys, looked up a whole array at a time."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        bits = max(4, int(2 * len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, dtype=np.int32)
        waiting, at = np.arange(len(keys)), self._home(self.keys)
        while waiting.size:
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            left = self.slots[at] != waiting
            waiting, at = waiting[left], (at[left] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int32)
        at = self._home(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while open_.size:
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.slots[at[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found


def by_size(texts: Iterable[str], limit: int) -> Iterable[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters; a longer text is alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
