"""Vector expressions: hashed trigram embeddings, dot products and cosines."""

from __future__ import annotations

import functools
import hashlib
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


VECTOR_TYPE = T.ArrayType(T.FloatType())


@functools.lru_cache(maxsize=1 << 20)
def trigram_bucket(run: str, dim: int) -> int:
    """Bucket of one 3-code-point run: first 8 bytes of its SHA-256, big-endian, mod dim."""
    return int.from_bytes(hashlib.sha256(run.encode("utf-8")).digest()[:8], "big") % dim


def trigram_vector(text: str | None, dim: int) -> np.ndarray | None:
    """L2-normalized trigram counts of the padded, NFC, lower-cased text (null if none)."""
    if text is None:
        return None
    padded = " " + unicodedata.normalize("NFC", text).lower() + " "
    if len(padded) < 3:
        return None
    counts = np.zeros(dim, dtype=np.float64)
    for i in range(len(padded) - 2):
        counts[trigram_bucket(padded[i : i + 3], dim)] += 1.0
    return (counts / np.sqrt(np.dot(counts, counts))).astype(np.float32)


def embed_text(text: Column, dim: int = 384) -> Column:
    """Unit vector of hashed character trigrams; null for texts with no trigram.

    Arrow-batched: each batch of texts is embedded in the Python worker, where a
    bounded cache keeps the SHA-256 of trigrams already seen.
    """

    @F.pandas_udf(VECTOR_TYPE)
    def embed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_vector(t, dim))

    return embed(text)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, in DOUBLE."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean norm in DOUBLE."""
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity in DOUBLE; null when either vector is zero or null."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)
