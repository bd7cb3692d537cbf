"""Similarity join of texts by the Jaccard index of their word n-grams.

Equal texts are first reduced to one. MinHash signatures are cut into bands, and texts that
agree in a band meet in a bucket. Buckets that share texts form candidate groups, in which
every pair is verified on the full n-gram sets. Texts that are only half alike share a band
now and then, so buckets can chain many of them together. The texts of a group too large for
one task therefore meet again under longer signatures, whose bands such texts hardly share.
What is still large is cut into blocks that are compared pair by pair in different tasks. No
pairs are written out: each block returns, for each text, its number of links and one text it
is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.components import connected_components
from threadmill.llm.learning import by_size
from threadmill.session import bounded_broadcast, cut_lineage

HASHES_AT_MOST = 128
SHARPER_HASHES_AT_MOST = 640  # for the texts of large candidate groups
BLOCK_TEXTS, BLOCK_GRAMS = 1500, 1_000_000  # of a candidate group compared at once
BLOCK_CHARS = 2_000_000  # characters of text hashed at once
COLUMNS = 4096  # n-grams in a dense slice of the comparison


def choose_bands(similarity: float, recall: float, hashes: int = HASHES_AT_MOST) -> tuple[int, int]:
    """Bands and rows that find a pair of this similarity with at least this chance.

    The most selective choice within this number of ``hashes`` is taken.
    """
    for rows in range(HASHES_AT_MOST, 0, -1):
        same = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-same)) if 0 < same < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def ngram_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the word n-grams of each text, one after another, and their numbers.

    Words are lower-cased and split at white space. A text of fewer words, but not none, is
    one n-gram.
    """
    words = [text.lower().split() for text in texts]
    flat = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for row in words for w in row), dtype=np.uint64)
    found, at = [], 0
    for row in words:
        hashes, at = flat[at : at + len(row)], at + len(row)
        span = min(size, len(row))
        grams = np.full(len(row) - span + 1 if row else 0, span, dtype=np.uint64)
        for k in range(span if row else 0):
            grams = (grams ^ hashes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        found.append(np.unique(grams))
    return np.concatenate([*found, np.zeros(0, np.uint64)]), np.array([len(f) for f in found], dtype=np.int64)


def band_hashes(grams: np.ndarray, sizes: np.ndarray, bands: int, rows: int, seed: int = 7) -> np.ndarray:
    """A hash of each band of the MinHash signature, by text; sizes must be over 0."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((len(sizes), bands), dtype=np.uint64)
    for i, factor in enumerate(factors):
        mixed = grams * factor
        mixed ^= mixed >> np.uint64(32)
        band = i // rows
        out[:, band] = (out[:, band] ^ np.minimum.reduceat(mixed, starts)) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band)
    return out


def linked(sets: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets have at least this Jaccard index, as a matrix."""
    grams, sizes = sets
    _, column, met = np.unique(grams, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.flatnonzero(met[column] > 1)
    order = shared[np.argsort(column[shared], kind="stable")]
    column, owner = column[order], owner[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if column.size else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        dense = np.zeros((len(sizes), min(COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
        dense[owner[part], column[part] - low] = 1
        common += dense @ dense.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(near, False)
    return near & (common > 0)


def first_connected(near: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix is connected to."""
    label = np.arange(len(near))
    rows, columns = np.nonzero(near)
    while True:
        least = label.copy()
        np.minimum.at(least, rows, label[columns])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def similar_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Classes and links of similar documents, as (doc_id, class_id, n_links).

    Two documents are linked if the Jaccard index of their word ``size``-grams is at least
    ``similarity``. class_id is the least doc_id among the documents that links connect;
    n_links is the number of other documents linked to this one, copies included. ``recall``
    is the chance that a pair just at ``similarity`` is found; closer ones are found more
    surely, and equal texts always. Null and blank texts are linked to nothing. Each row of
    ``docs`` (doc_id, text) gets a row.
    """
    signature = _signature(size, *choose_bands(similarity, recall))
    text_id, row_id = F.xxhash64("text"), F.xxhash64("doc_id", "text")
    placed = cut_lineage(docs.select("doc_id", text_id.alias("text_id"), row_id.alias("row_id"), signature.alias("s")).select("doc_id", "text_id", "row_id", "s.*"), "signatures")
    texts = placed.filter("grams > 0").groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("row_id").alias("row_id"), F.min("doc_id").alias("least"), F.max("grams").alias("grams"), F.max("bands").alias("bands")
    )
    texts = cut_lineage(texts, "texts")
    sharper = _signature(size, *choose_bands(similarity, recall, SHARPER_HASHES_AT_MOST))
    candidates = _split_large(docs, texts, _candidates(texts), sharper)
    return _classes(placed, texts, _verify(docs, texts, candidates, size, similarity))


def _signature(size: int, bands: int, rows: int) -> Column:
    """The number of distinct n-grams of the column text, and the hash of each band."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for block in by_size(batch.fillna(""), BLOCK_CHARS):
                grams, sizes = ngram_sets(block, size)
                hashes = np.zeros((len(block), bands), dtype=np.uint64)
                if sizes.any():
                    hashes[sizes > 0] = band_hashes(grams, sizes[sizes > 0], bands, rows)
                out += [(int(n), row) for n, row in zip(sizes, hashes.view(np.int64), strict=True)]
            yield pd.DataFrame(out, columns=["grams", "bands"])

    return F.pandas_udf(signed, "grams long, bands array<long>")("text")


def _candidates(texts: DataFrame) -> DataFrame:
    """Texts that may be similar to another, as (text_id, candidate group)."""
    met = texts.select("text_id", F.explode("bands").alias("bucket"))
    hubs = met.groupBy("bucket").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    stars = met.join(hubs, "bucket").select(F.col("text_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(stars).withColumnsRenamed({"node": "text_id", "component": "group"})


def _blocks() -> Column:
    """Into how many blocks a group of texts is cut, so that a task can compare two of them."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int")


def _split_large(docs: DataFrame, texts: DataFrame, candidates: DataFrame, sharper: Column) -> DataFrame:
    """Form the groups of more than one block anew, from the bands of a ``sharper`` signature.

    A group takes its name from one of its texts, so old and new names differ.
    """
    sizes = texts.select("text_id", "row_id", "grams").join(candidates, "text_id")
    large = sizes.groupBy("group").agg(_blocks().alias("blocks")).filter("blocks > 1").select("group")
    chained = cut_lineage(sizes.join(large, "group").select("row_id", "text_id", "group"), "large-groups")
    if chained.isEmpty():
        return candidates
    worded = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text").join(bounded_broadcast(chained.select("row_id", "text_id")), "row_id")
    # Equal rows share a row_id, so a text may come more than once.
    signed = worded.select("text_id", sharper.alias("s")).groupBy("text_id").agg(F.max("s.bands").alias("bands"))
    kept = candidates.join(chained.select("group").distinct(), "group", "left_anti").select("text_id", "group")
    return kept.union(_candidates(cut_lineage(signed, "sharper-signatures")).select("text_id", "group"))


def _verify(docs: DataFrame, texts: DataFrame, candidates: DataFrame, size: int, similarity: float) -> DataFrame:
    """Compare the texts of each candidate group: (text_id, linked_to, n_links), stored."""
    grouped = texts.select("text_id", "row_id", "copies", "grams").join(candidates, "text_id")
    grouped = grouped.join(grouped.groupBy("group").agg(_blocks().alias("blocks")), "group").drop("grams")
    grouped = cut_lineage(grouped.withColumn("block", F.pmod(F.xxhash64("text_id", F.lit(1)), "blocks").cast("int")), "candidates")
    worded = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text").join(bounded_broadcast(grouped), "row_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sent = worded.select("group", "text_id", "copies", "text", "block", other.alias("other"))
    sent = sent.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("text_id").sort_values("text_id")
        near = linked(ngram_sets(rows.text.tolist(), size), similarity)
        block = rows.block.to_numpy()
        if rows.low.iat[0] != rows.high.iat[0]:  # pairs within a block are compared elsewhere
            near &= block[:, None] != block[None, :]
        ids = rows.text_id.to_numpy()
        return pd.DataFrame({"text_id": ids, "linked_to": ids[first_connected(near)], "n_links": near @ rows.copies.to_numpy(np.int64)})

    checked = sent.groupBy("group", "low", "high").applyInPandas(compared, "text_id long, linked_to long, n_links long")
    return cut_lineage(checked.filter("n_links > 0"), "verified")


def _classes(placed: DataFrame, texts: DataFrame, checked: DataFrame) -> DataFrame:
    """Carry links and classes of texts over to all documents that hold them."""
    classes = connected_components(checked.select(F.col("text_id").alias("a"), F.col("linked_to").alias("b")))
    classes = classes.withColumnsRenamed({"node": "text_id", "component": "class"})
    links = checked.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    known = texts.select("text_id", "copies", "least").join(classes, "text_id", "left").join(links, "text_id", "left")
    known = known.withColumn("class", F.coalesce("class", "text_id"))
    first = known.groupBy("class").agg(F.min("least").alias("class_id"))
    known = known.join(first, "class").select("text_id", "class_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    shared = placed.filter("grams > 0").select("doc_id", "text_id").join(known, "text_id").select("doc_id", "class_id", "n_links")
    alone = placed.filter("grams = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return shared.union(alone)
