"""Best-fit packing of documents into sequences of several permitted lengths.

Long documents are cut at the largest length. Pieces go, longest first, into the open
sequence they leave the least room in; where none has room, a new sequence is opened. How
large new sequences open is chosen by the total cost of the outcome, and every sequence is
finally cut down to the smallest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.session import cut_lineage

GROUP_PIECES = 50_000  # pieces that one task packs together
PACKED = "doc_id {}, piece long, start long, length long, sequence long, offset long, sequence_length long"


def sequence_cost(length: int, attention: int = 32_768) -> float:
    """The cost of training on a sequence: linear, plus attention, equal at ``attention``."""
    return length + length**2 / attention


def best_fit(pieces: Sequence[int], lengths: Sequence[int], smallest: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``pieces`` are in falling order.

    A new sequence opens with the least of ``lengths`` that holds the piece and is not
    under ``smallest``.
    """
    number, offset = [], []
    rooms: list[int] = []  # distinct rooms of open sequences, rising
    by_room: dict[int, list[tuple[int, int]]] = {}  # room: (sequence, tokens in it)
    opened = 0
    for piece in pieces:
        at = bisect_left(rooms, piece)
        if at < len(rooms):
            room = rooms[at]
            sequence, used = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = next(n for n in lengths if n >= piece and n >= smallest)
            sequence, used = opened, 0
            opened += 1
        number.append(sequence)
        offset.append(used)
        if left := room - piece:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append((sequence, used + piece))
    return number, offset


def pack_pieces(pieces: Sequence[int], lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and sequence length of each piece, at the least cost found."""
    best = None
    for smallest in lengths:
        number, offset = map(np.array, best_fit(pieces, lengths, smallest))
        filled = np.bincount(number, weights=pieces).astype(np.int64)
        final = np.asarray(lengths)[np.searchsorted(lengths, filled)]
        sizes, counts = np.unique(final, return_counts=True)
        cost = sum(n * sequence_cost(int(size)) for size, n in zip(sizes, counts, strict=True))
        if best is None or cost < best[0]:
            best = cost, number, offset, final[number]
    return best[1:]


def pack(docs: DataFrame, lengths: Sequence[int] = (2048, 4096, 8192, 16384), seed: int = 7) -> DataFrame:
    """Pack documents (doc_id, length) into sequences; a row for each piece of a document.

    Returns doc_id, piece (from 0), start and length of the piece in its document, sequence,
    offset in it, and sequence_length. Every token is in exactly one piece. A document whose
    length is null or under 1 is one piece of length 0, which takes no room. Equal rows are
    packed as documents of their own. Pieces are packed in random groups of about
    ``GROUP_PIECES``, stored before they are packed, so a task that runs again packs alike.
    """
    lengths = sorted(lengths)
    most = lengths[-1]
    size = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(size / most) - 1, F.lit(0)).cast("long")
    cut = docs.select("doc_id", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    start = F.col("piece") * most
    pieces = cut.select("doc_id", "piece", start.alias("start"), F.least(F.col("size") - start, F.lit(most)).cast("long").alias("length"), F.rand(seed).alias("draw"))
    pieces = cut_lineage(pieces, "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "draw"], ascending=[False, True], kind="stable")
        number, offset, final = pack_pieces(rows.length.tolist(), lengths)
        return pd.DataFrame(
            {
                "doc_id": rows.doc_id,
                "piece": rows.piece,
                "start": rows.start,
                "length": rows.length,
                "sequence": (int(key[0]) << 32) + number,
                "offset": offset,
                "sequence_length": final,
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.withColumn("group", F.floor(F.col("draw") * groups)).groupBy("group").applyInPandas(packed, PACKED.format(kind))
