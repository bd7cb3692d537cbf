"""Language-model scores from a weighted backoff automaton.

A state stands for the last one or two words, an arc for a word that followed them in the
training texts, and a failure arc leads to the state of a shorter history. Every sequence
of up to three words is counted, however rare, so the automaton grows with the texts and no
machine holds it. Instead the texts are read in blocks, and each block is sent the counts of
its own sequences, which are all the arcs that its texts can take from left to right.

The counts travel as packed arrays. A block asks for a sequence once, however often it has
it, and sequences are dealt by their hash, so common ones are no more work than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.learning import by_size
from threadmill.session import cut_lineage

PRIOR = 2.0  # occurrences that a shorter history stands for
BLOCK_CHARS = 2_000_000  # characters of text in a block
PARTS_AT_LEAST = 64  # in which sequences are counted
BLOCKS_PER_PART = 2  # whose sequences a part holds together
END = b""  # no word is empty
SPARE_BITS = 20  # of a hash, so that it is mistaken for another one in a million times
STEP = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(1)

BLOCK = "words binary, row binary, sizes binary, learn binary, length long"
COUNTS = "block long, part int, first long, steps binary, n binary"
ANSWERS = "block long, part int, found binary, words long"
SCORES = "place long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def token_keys(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, all their second bytes and so on, compressed.

    The high bytes of small numbers then take next to no space.
    """
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def number_words(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Blocks of texts as numbered words. The first row of each block holds it, others nothing."""
    for texts, learn in batches:
        rows, at = [], 0
        for block in by_size(texts.fillna(""), BLOCK_CHARS):
            row, sizes = [END], []
            for text in block:
                own = tokens(text)
                row += own
                sizes.append(len(own))
            number = {word: i for i, word in enumerate(dict.fromkeys(row))}
            numbers = np.fromiter(map(number.__getitem__, row), np.int64, len(row))
            learned = learn.iloc[at : at + len(block)].fillna(False).to_numpy(np.int64)
            rows.append((pack(token_keys(number)), pack(numbers), pack(np.array(sizes)), pack(learned), len(row)))
            rows += [(None, None, None, None, 0)] * (len(block) - 1)
            at += len(block)
        yield pd.DataFrame(rows, columns=["words", "row", "sizes", "learn", "length"])


class Sequences:
    """The distinct sequences of a block: of no word, one, two and three words.

    ``keys`` are their sorted hashes of ``bits`` bits, odd for single words only, and ``n`` how
    often the block's training texts have them. ``grams[size - 1]`` has the number of the sequence that
    ends at each token, and -1 where it would reach back into another text. A text is
    preceded by an end token.
    """

    def __init__(self, block: pd.Series, bits: int):
        self.bits = bits
        row, self.sizes = unpack(block["words"], np.uint64)[unpack(block["row"])], unpack(block["sizes"])
        learn = np.repeat(unpack(block["learn"]), self.sizes)
        one, last = row[1:], row[:-1]
        two = last * STEP + one
        inner = np.flatnonzero(last != row[0])  # tokens but for the first of each text
        three = two[inner - 1] * STEP + one[inner]
        cut = np.uint64(64 - bits)
        keys = np.concatenate([np.zeros(1, np.uint64), one >> cut | ODD, two >> cut & ~ODD, three >> cut & ~ODD])
        self.keys, number = np.unique(keys, return_inverse=True)
        self.n = np.bincount(number, np.concatenate([[learn.sum()], learn, learn, learn[inner]]), len(self.keys)).astype(np.int64)
        longest = np.full(len(one), -1)
        longest[inner] = number[1 + 2 * len(one) :]
        self.grams = [number[1 : 1 + len(one)], number[1 + len(one) : 1 + 2 * len(one)], longest]

    def ask(self, block: int, parts: int) -> pd.DataFrame:
        """Rows that add the block's counts to those of all blocks and ask for the sums."""
        bounds = np.array([(i << self.bits) // parts for i in range(1, parts)], dtype=np.uint64)
        cuts = [0, *np.searchsorted(self.keys, bounds).tolist(), len(self.keys)]
        steps = np.diff(self.keys, prepend=self.keys[:1])  # smaller than the keys themselves
        rows = [(block, i, int(self.keys[a]), pack(steps[a + 1 : b]), pack(self.n[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pd.DataFrame(rows, columns=["block", "part", "first", "steps", "n"])


def add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Answer each block of a part with the sum for each of its keys, and tell how many
    different words the training texts have among them."""
    keys = [np.cumsum(np.concatenate([np.array([first], np.uint64), unpack(steps, np.uint64)])) for first, steps in zip(asked["first"], asked.steps, strict=True)]
    ends = np.cumsum(list(map(len, keys)))
    keys, n = np.concatenate(keys), np.concatenate([unpack(k) for k in asked.n])
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.add.reduceat(n, starts)
    words = np.count_nonzero((keys[starts] & ODD > 0) & (sums > 0))
    found = np.empty_like(n)
    found[order] = np.repeat(sums, np.diff(np.append(starts, len(keys))))
    return pd.DataFrame({"block": asked.block, "part": asked.part, "found": [pack(f) for f in np.split(found, ends[:-1])], "words": words})


class Automaton:
    """The states and arcs that the texts of a block meet.

    A state is a history of two words, one or none that the training texts have. It has an arc
    for every word that followed it there, to the state of the longest known history that
    then applies, and a failure arc to the state of its last word alone or of no word.

    With n occurrences, a history trusts its own counts as much as ``PRIOR`` / n further ones
    spread as the shorter history says. So a failure arc weighs ``PRIOR`` / (n + ``PRIOR``), and
    the chances of all words after any history add up to one.
    """

    def __init__(self, own: Sequences, counts: np.ndarray, words: int):
        self.sizes, self.total = own.sizes, int(counts[0])
        one, two, three = own.grams
        met = [counts[one], counts[two], np.where(three < 0, 0, counts[three])]
        self.known = met[0] > 0
        first = np.concatenate([one[-1:], one[:-1]])  # a block ends with an end token
        histories = counts[first], np.where(three < 0, 0, counts[np.concatenate([two[:1], two[:-1]])])
        chance = (met[0] + 0.5) / (self.total + 0.5 * (words + 1))
        self.arcs, self.failures = [np.log10(chance)], []
        for seen, n in zip(met[1:], histories, strict=True):
            chance = (seen + PRIOR * chance) / (n + PRIOR)
            self.arcs.append(np.where(seen > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(PRIOR / (n + PRIOR)))

    def traverse(self, start: int, end: int) -> float:
        """Read the tokens of one text from left to right and add up the weights of the arcs."""
        rows = [column[start:end].tolist() for column in (*self.arcs, *self.failures, self.known)]
        state, total = 1, 0.0  # words in the history: the text begins after an end token
        for by_none, by_one, by_two, fail_one, fail_two, known in zip(*rows, strict=True):
            if state == 2:
                if by_two == by_two:  # there is an arc
                    total += by_two
                    continue
                total += fail_two
                state = 1
            if state == 1:
                if by_one == by_one:
                    total += by_one
                    state = 2
                    continue
                total += fail_one
            total += by_none
            state = 1 if known else 0
        return total

    def scores(self, place: int) -> pd.DataFrame:
        """The scores of the block's texts, which are numbered from ``place`` on."""
        ends = np.cumsum(self.sizes)
        starts = ends - self.sizes
        return pd.DataFrame(
            {
                "place": place + np.arange(len(starts)),
                "n_tokens": self.sizes,
                "n_known": np.add.reduceat(self.known.astype(np.int64), starts),
                "train_tokens": self.total,
                "base_score": np.add.reduceat(self.arcs[0], starts),
                "score": list(map(self.traverse, starts.tolist(), ends.tolist())),
            }
        )


def score_texts(docs: DataFrame, training: Column | str) -> DataFrame:
    """Score every text of ``docs``, learning from the rows where ``training`` is true.

    Adds n_tokens, n_known (tokens met in training), train_tokens, base_score (log10 of the
    probability from the shares of the tokens alone) and score (from the automaton),
    replacing such columns and dropping the text. A null text is an empty one, which has the end token alone.
    Equal rows are scored one by one. With nothing to learn from, each token has chance 1.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in added and c != "text"]
    learn = F.expr(training) if isinstance(training, str) else training
    placed = docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("place"), "text", learn.alias("learn"))
    placed = cut_lineage(placed.select("doc", "place", F.pandas_udf(number_words, BLOCK)("text", "learn").alias("part")), "numbered-words", "zstd")
    blocks = placed.filter("part.words IS NOT NULL").select(F.col("place").alias("block"), "part.*")
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    parts = max(PARTS_AT_LEAST, n_blocks // BLOCKS_PER_PART)
    bits = min(63, (3 * n_tokens).bit_length() + SPARE_BITS)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                yield Sequences(block, bits).ask(block["block"], parts)

    counts = cut_lineage(blocks.mapInPandas(ask, COUNTS).groupBy("part").applyInPandas(add_up, ANSWERS), "sequence-counts", "zstd")
    words = counts.groupBy("part").agg(F.first("words").alias("words")).agg(F.sum("words")).first()[0] or 0

    def scored(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([unpack(part) for part in answers.sort_values("part").found])
        return Automaton(Sequences(block.iloc[0], bits), found, words).scores(block.block[0])

    scores = blocks.groupBy("block").cogroup(counts.select("block", "part", "found").groupBy("block")).applyInPandas(scored, SCORES)
    return placed.select("doc", "place").join(scores, "place").select("doc.*", *added)
