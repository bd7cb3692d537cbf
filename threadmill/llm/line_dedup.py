"""Drop lines that many documents have in common, such as menus and license notices.

Two Bloom filters over the lines of all documents tell which lines may be repeated: what the
first has seen once already goes into the second. Each task fills its own pair, and where two
tasks meet, lines that both have seen once count as seen twice. Most lines occur in one
document only and never leave their task. The others, and the few that the filter takes for
repeated by mistake, are counted exactly by a 128-bit digest.

The filters grow with the number of lines up to ``MOST_BITS``. Beyond that they fill up and
suspect more lines, which costs a larger shuffle but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from threadmill.llm.blocks import text_blocks, with_columns
from threadmill.session import bounded_broadcast, cut_lineage

DIGEST = np.dtype([("high", "<i8"), ("low", "<i8")])
UNCOUNTED = bytes(DIGEST.itemsize)  # stands for a line that is too short to count
BITS_PER_LINE = 8
MOST_BITS = 2**29  # 64 MB, held by every task that looks for repeats
SEGMENT = 2**20  # bits of a filter that are merged at once


def line_digests(text: str | None, min_chars: int) -> bytes:
    """The digests of all lines of a text, one after the other.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    keys = (line.strip().lower() for line in (text or "").encode("utf-8", "replace").split(b"\n"))
    return b"".join(
        xxhash.xxh3_128_digest(key) if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars else UNCOUNTED
        for key in keys
    )


class LineFilter:
    """A Bloom filter with two bits for each line, taken from the halves of its digest."""

    def __init__(self, bits: int, words: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.words = np.zeros(bits // 64, np.uint64) if words is None else words

    def _places(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for half in ("high", "low"):
            place = digests[half].view(np.uint64) & self.mask
            yield (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))

    def add(self, digests: np.ndarray) -> None:
        for word, bit in self._places(digests):
            np.bitwise_or.at(self.words, word, bit)

    def has(self, digests: np.ndarray) -> np.ndarray:
        first, second = (self.words[word] & bit > 0 for word, bit in self._places(digests))
        return first & second


def _digests(column: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), DIGEST)


def repeat_filter(digests: DataFrame, bits: int) -> LineFilter:
    """The filter of lines seen twice or more, from the column ``digests`` of all documents."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = LineFilter(bits), LineFilter(bits)
        for batch in batches:
            lines = _digests(batch.digests)
            _, first, n = np.unique(lines["high"], return_index=True, return_counts=True)
            lines = lines[first]
            counted = (lines["high"] != 0) | (lines["low"] != 0)
            twice.add(lines[counted & ((n > 1) | once.has(lines))])
            once.add(lines[counted])
        step = SEGMENT // 64
        for at in range(0, len(once.words), step):
            if once.words[at : at + step].any():
                packed = [zlib.compress(f.words[at : at + step].tobytes(), 1) for f in (once, twice)]
                yield pd.DataFrame([(at, *packed)], columns=["at", "once", "twice"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, once, twice = None, None, None
        for batch in batches:
            for row in batch.itertuples():
                seen, again = (np.frombuffer(zlib.decompress(f), np.uint64) for f in (row.once, row.twice))
                if row.at != at:
                    if at is not None:
                        yield pd.DataFrame({"at": [at], "twice": [zlib.compress(twice.tobytes(), 1)]})
                    at, once, twice = row.at, seen.copy(), again.copy()
                else:
                    twice |= again | (once & seen)
                    once |= seen
        if at is not None:
            yield pd.DataFrame({"at": [at], "twice": [zlib.compress(twice.tobytes(), 1)]})

    filled = digests.mapInPandas(fill, "at long, once binary, twice binary")
    merged = filled.repartition("at").sortWithinPartitions("at").mapInPandas(merge, "at long, twice binary")
    found = LineFilter(bits)
    for at, twice in merged.collect():
        segment = np.frombuffer(zlib.decompress(twice), np.uint64)
        found.words[at : at + len(segment)] = segment
    return found


def suspected_lines(digests: DataFrame, repeats: LineFilter) -> DataFrame:
    """Lines that ``repeats`` may have seen: row, line (its number), high, low (the digest)
    and first (whether it is the first such line of its document)."""
    shared = digests.sparkSession.sparkContext.broadcast(repeats)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = _digests(batch.digests)
            sizes = batch.digests.map(len).to_numpy() // DIGEST.itemsize
            row = np.repeat(batch.row.to_numpy(), sizes)
            line = np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = np.flatnonzero(((lines["high"] != 0) | (lines["low"] != 0)) & shared.value.has(lines))
            found = pd.DataFrame({"row": row[chosen], "line": line[chosen], "high": lines["high"][chosen], "low": lines["low"][chosen]})
            yield found.assign(first=~found.duplicated(["row", "high", "low"]))

    return digests.mapInPandas(suspects, "row long, line int, high long, low long, first boolean")


def _without_lines(text: str | None, gone: np.ndarray | None) -> str | None:
    """The text without the lines of those numbers; null where nothing is dropped."""
    if text is None or gone is None:
        return None
    left = np.ones(text.count("\n") + 1, bool)
    left[gone] = False
    return "\n".join([line for line, stays in zip(text.split("\n"), left, strict=True) if stays])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Drop the lines of ``text`` that at least ``min_docs`` documents have.

    Lines are compared as by :func:`line_digests`; those of fewer than ``min_chars``
    characters always stay. With ``keep_first``, the first occurrence of a line in the
    order of the rows stays too. Adds n_lines and n_dropped, replacing such columns, and puts the
    remaining lines into ``text``. A null text counts as empty, which is one empty line.
    Every row is a document of its own, also where rows or ids repeat. An empty table gives
    an empty result.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(kept or [F.lit(0)])).alias("doc"), "text", F.monotonically_increasing_id().alias("row"))
    schema = StructType([*rows.schema.fields, StructField("digests", BinaryType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [line_digests(text, min_chars) for text in block.column("text").to_pylist()]
            yield with_columns(block, digests=pa.array(found, pa.binary()))

    rows = cut_lineage(rows.mapInArrow(digest, schema), "line-digests", "zstd")
    n_lines = (F.octet_length("digests") / DIGEST.itemsize).cast("long")
    total = rows.agg(F.sum(n_lines)).first()[0] or 0
    bits = min(MOST_BITS, max(SEGMENT, 1 << (BITS_PER_LINE * total).bit_length()))
    digests = rows.select("row", "digests")
    suspects = cut_lineage(suspected_lines(digests, repeat_filter(digests.select("digests"), bits)), "suspected-lines")

    first = F.min(F.struct("row", "line")).alias("first_at")
    repeated = suspects.groupBy("high", "low").agg(F.count_if("first").alias("n_docs"), first).filter(F.col("n_docs") >= min_docs)
    repeated = cut_lineage(repeated.select("high", "low", "first_at"), "repeated-lines")
    gone = suspects.join(bounded_broadcast(repeated), ["high", "low"])
    if keep_first:
        gone = gone.filter(F.struct("row", "line") != F.col("first_at"))
    gone = cut_lineage(gone.groupBy("row").agg(F.collect_list("line").alias("gone")), "dropped-lines")

    @F.pandas_udf("string")
    def kept_text(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series(map(_without_lines, texts, gone), dtype=object)

    marked = rows.join(bounded_broadcast(gone), "row", "left")
    changed = kept_text(F.when(F.col("gone").isNotNull(), F.col("text")), "gone")
    return marked.select(
        *[F.col("doc")[c].alias(c) for c in kept],
        F.coalesce(changed, "text", F.lit("")).alias("text"),
        n_lines.alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
