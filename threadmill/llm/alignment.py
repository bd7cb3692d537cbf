"""Align the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes. The byte offsets at which a token ends are kept
in a dictionary for each side. Offsets that are in both dictionaries cut the two sequences
into groups, the smallest pieces of text that both spell with whole tokens. Within a group
the tokens whose bytes overlap are linked.

How often two ids are linked in all texts tells which tokens correspond. The counts come from
one pass over the links, and a second pass reads them back for every text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from threadmill.llm.blocks import text_blocks, with_columns
from threadmill.session import cut_lineage, is_small

# How byte-level vocabularies split text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
JOINING = re.compile(r"[\s▁]")  # a space behind one of these may share a token with it
JOINED = re.compile(r"(?:^|[\s▁]) | $")
BLOCK_BYTES = 2_000_000  # of text whose tokens a task holds at once
LINK_BYTES = 16_000_000  # of links that a task looks up at once
PAIRS_AT_MOST = 8_000_000  # id pairs that every task may hold
ALIGNED = [
    *[StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")],
    StructField("groups", StringType()),
    StructField("links", BinaryType()),
]


class ByteTokenizer:
    """A byte-level BPE tokenizer, from the text of its JSON file.

    The vocabulary must number its merges in their order, as such files do. Special tokens
    are never produced: in a text, their names are plain text.
    """

    def __init__(self, file: bytes):
        model = json.loads(file)["model"]
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(0x100) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its merges in their order")
        known = set(merged) | {model["vocab"][letter] for letter in letters}
        ranks = {bytes(map(letters.__getitem__, piece)): number for piece, number in model["vocab"].items() if number in known}
        self.spellings = [b""] * (max(ranks.values()) + 1)
        for piece, number in ranks.items():
            self.spellings[number] = piece
        self.encode = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokenizer:
    """A sentence-piece tokenizer, from the content of its model file."""

    def __init__(self, file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.spellings = [
            bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.encode = model.encode


class Aligner:
    """Aligns texts under a byte-level tokenizer (A) and a piece tokenizer (B).

    Neither tokenizer merges a word with a space behind it. So a text is the row of its words,
    each with the space in front of it, and a word that recurs in a block is aligned once.
    """

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        sides = self.a.spellings, self.b.spellings
        self.sizes = [np.array(list(map(len, side))) for side in sides]
        self.pair = np.uint32 if max(map(len, sides)) <= 2**16 else np.uint64
        # Each id as text with what may follow it: a token, the other side, a group or a word.
        self.names = {mark: np.array([f"{i}{mark}" for i in range(max(map(len, sides)))], object) for mark in ",|;\n"}

    def words(self, text: str) -> list[str]:
        """The words of a text without the space in front of them. Where a space follows on
        white space, tokens may span both, and the words stay together."""
        if not self.b.by_word:
            return [text]
        words = text.split(" ")
        if not JOINED.search(text):
            return words
        parts, held = [], []
        for word in words:
            held.append(word)
            if word and not JOINING.match(word[-1]):
                parts.append(" ".join(held))
                held = []
        if held == [""] and parts:
            parts[-1] += " "
        elif held:
            parts.append(" ".join(held))
        return parts

    def tokens(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of a space and each word under A and B, none where one does not spell just that."""
        a = [self.a.encode(" " + word) for word in words]
        b = self.b.encode(words, num_threads=1)
        whole = " ".join(["", *words]).encode("utf-8", "replace")
        sides = (self.a, a), (self.b, b)
        if any(b"".join(map(side.spellings.__getitem__, chain.from_iterable(ids))) != whole for side, ids in sides):
            for i, word in enumerate(words):
                data = (" " + word).encode("utf-8", "replace")
                if any(b"".join(map(side.spellings.__getitem__, ids[i])) != data for side, ids in sides):
                    a[i] = b[i] = []
        return a, b

    def align_words(self, *tokens: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word n_a, n_b, n_groups and n_links, its groups as text, and all links."""
        n_a, n_b = (np.array(list(map(len, side))) for side in tokens)
        a, b = (np.array(list(chain.from_iterable(side))) for side in tokens)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at_a, at_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (ends_a, ends_b))
        common = sorted(at_a.keys() & at_b.keys())
        cut_a, cut_b = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))

        # In a group, the bytes up to each end of a token belong to one pair of tokens.
        inner = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        inner = inner[np.diff(inner, prepend=0) > 0]
        link_a, link_b = np.searchsorted(ends_a, inner), np.searchsorted(ends_b, inner)
        links = b[link_b].astype(self.pair) << self.pair(4 * self.pair().itemsize) | a[link_a].astype(self.pair)

        size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        spelled = np.empty(len(a) + len(b), object)
        place_a = np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(cut_a, size_b)
        spelled[place_a], spelled[place_b] = self.names[","][a], self.names[","][b]
        last_a, last_b, last = cut_a - 1, cut_b - 1, np.cumsum(n_b) - 1
        for place, ids, ends, mark in ((place_a, a, last_a, "|"), (place_b, b, last_b, ";"), (place_b, b, last, "\n")):
            spelled[place[ends]] = self.names[mark][ids[ends]]

        word_ends = ends_b[last]
        n_groups, n_links = (np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (np.array(common), inner))
        return np.stack([n_a, n_b, n_groups, n_links]), np.array("".join(spelled.tolist()).split("\n"), object), links

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for each text."""
        rows = [self.words(text) if text else [] for text in texts]
        words = list(dict.fromkeys(chain.from_iterable(rows)))
        a, b = self.tokens(words)
        if not all(a):
            unspelled = {word for word, ids in zip(words, a, strict=True) if not ids}
            rows = [[] if unspelled.intersection(row) else row for row in rows]
            words, a, b = [word for word in words if word not in unspelled], list(filter(None, a)), list(filter(None, b))
        if not words:
            return [pa.array([0] * len(rows))] * 4 + [pa.array([""] * len(rows)), pa.array([b""] * len(rows))]
        counts, groups, links = self.align_words(a, b)
        number = dict(zip(words, range(len(words)), strict=True))
        word = np.array([number[w] for row in rows for w in row], np.int64)
        ends = np.cumsum([0, *map(len, rows)])
        totals = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(counts[:, word], axis=1)], axis=1)[:, ends]
        n_links = counts[3][word]
        first = np.cumsum(counts[3]) - counts[3]
        linked = links[np.arange(n_links.sum()) + np.repeat(first[word] - np.cumsum(n_links) + n_links, n_links)]
        spelled = [";".join(groups[word[start:end]].tolist()) for start, end in zip(ends, ends[1:], strict=False)]
        pairs = [linked[start:end].tobytes() for start, end in zip(totals[3], totals[3][1:], strict=False)]
        return [*map(pa.array, np.diff(totals, axis=1)), pa.array(spelled, pa.string()), pa.array(pairs, pa.binary())]


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align every text of ``docs`` under the tokenizers in two files, read on the driver.

    ``byte_path`` names the JSON file of a byte-level BPE tokenizer (A), ``piece_path`` a
    sentence-piece model (B). Adds n_a, n_b (tokens), n_groups, n_links, groups (decimal ids as
    ``a1,a2|b1;a3|b2,b3``) and links (B's id of each linked pair in the upper
    half of a number, A's in the lower), replacing such columns. Null
    and empty texts, and texts that a tokenizer does not spell byte for byte after a space,
    have no tokens.
    """
    with open(byte_path, "rb") as byte_file, open(piece_path, "rb") as piece_file:
        files = docs.sparkSession.sparkContext.broadcast((byte_file.read(), piece_file.read()))
    own = docs.drop(*[field.name for field in ALIGNED])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            columns = aligner.align(block.column("text").to_pylist())
            yield with_columns(block, **{field.name: column for field, column in zip(ALIGNED, columns, strict=True)})

    return own.mapInArrow(aligned, StructType([*own.schema.fields, *ALIGNED]))


def _links(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a block as one array, and how many each row has."""
    sizes = block.column("n_links").to_numpy()
    width = np.uint64 if sum(map(len, block.column("links").to_pylist())) > 4 * sizes.sum() else np.uint32
    return np.frombuffer(b"".join(block.column("links").to_pylist()), width), sizes


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts each id pair has: pair, n, and best, which is true for the
    pairs that no other pair of the same B id exceeds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "links", LINK_BYTES):
            links, _ = _links(block)
            pair, n = np.unique(links, return_counts=True)
            b = pair >> pair.dtype.type(4 * pair.itemsize)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (b, pair, n)], ["b", "pair", "n"])

    counts = aligned.select("n_links", "links").mapInArrow(counted, "b long, pair long, n long")
    counts = cut_lineage(counts.groupBy("b", "pair").agg(F.sum("n").alias("n")), "link-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame, most_pairs: int = PAIRS_AT_MOST) -> DataFrame:
    """Add n_best (links of a text whose pair is its B id's best) and count_sum (the counts of
    all its links added up), and drop the links.

    Every task holds the counts while there are at most ``most_pairs``. More of them are
    joined to the id pairs of each text.
    """
    added = [StructField("n_best", LongType()), StructField("count_sum", LongType())]
    own = aligned.drop("n_best", "count_sum")
    if not is_small(counts, most_pairs, 64 * most_pairs):
        return _weigh_by_join(own, counts)
    table = counts.orderBy("pair").toArrow()
    held = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])
    names = [c for c in own.columns if c != "links"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = held.value
        for block in text_blocks(batches, "links", LINK_BYTES):
            links, sizes = _links(block)
            at = np.searchsorted(pairs, links.astype(np.int64))
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(column[at], dtype=np.int64)]) for column in (best, n)]
            yield with_columns(block.select(names), **{f.name: pa.array(s[ends] - s[ends - sizes]) for f, s in zip(added, sums, strict=True)})

    schema = StructType([f for f in own.schema.fields if f.name != "links"] + added)
    return own.mapInArrow(weighed, schema)


def _weigh_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    rows = cut_lineage(aligned.select(F.struct(*aligned.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-links")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "links", LINK_BYTES):
            links, sizes = _links(block)
            row = np.repeat(block.column("row").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(links.astype(np.int64))], ["row", "pair"])

    linked = rows.select("row", "doc.n_links", "doc.links").mapInArrow(pairs, "row long, pair long")
    linked = linked.groupBy("row", "pair").agg(F.count("*").alias("times")).join(counts, "pair")
    sums = linked.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select("doc.*", "n_best", "count_sum").drop("links")
