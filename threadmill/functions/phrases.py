"""Whole-word phrase spotting in sentences, as a vectorized (Arrow-batched) helper.

A phrase matches where its lower-cased text equals a run of whole words of the
sentence, lower-cased: no letter or digit right before or after. Words are maximal
runs of letters and digits, so a phrase is found by looking up runs of words in the
phrase set. Runs are tried only from words that begin a phrase, and only up to the longest
phrase that begins so; at most other words a single lookup is all that happens.
The helper returns spans only; mapping a span to entities or cue roles is a Spark
join on the span's key.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W_]+")
SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("key", T.StringType()),
        ]
    )
)


def phrase_key(text: str) -> str:
    """The matching key of a phrase or span: its NFC form, lower-cased.

    Sentences are searched in NFC, so phrases are brought to the same form.
    """
    return unicodedata.normalize("NFC", text).lower()


def word_count(text: str) -> int:
    """The most words that ``text`` has in any form: an accent of its own ends a word."""
    return len(WORD.findall(unicodedata.normalize("NFD", text)))


@functools.lru_cache(maxsize=1 << 18)
def opening(text: str) -> str:
    """The letters and digits that ``text`` begins with, without case and accents.

    Lower-casing and composing depend on the characters around a word; this form does not,
    so a phrase and every run of words that matches it begin alike.
    """
    word = WORD.search(unicodedata.normalize("NFD", text.casefold()))
    return word.group() if word else ""


class Phrases:
    """Matching keys of phrases, with the number of words to try after each opening."""

    def __init__(self, phrases: Iterable[str]):
        self.keys = frozenset(map(phrase_key, phrases))
        self.longest: dict[str, int] = {}
        for key in self.keys:
            begins = opening(key)
            self.longest[begins] = max(self.longest.get(begins, 0), word_count(key))


def find_spans(sentence: str | None, phrases: Phrases, longest_first: bool) -> list[dict] | None:
    """Spans ``[start, end)`` (code points) of the phrases found in ``sentence``.

    With ``longest_first`` the spans do not overlap: longer matches win, then the
    leftmost. Otherwise every occurrence is returned.
    """
    if sentence is None:
        return None
    words = [(m.start(), m.end()) for m in WORD.finditer(sentence)]
    found: list[tuple[int, int, str]] = []
    for i, (start, first_end) in enumerate(words):
        for _, end in words[i : i + phrases.longest.get(opening(sentence[start:first_end]), 0)]:
            key = phrase_key(sentence[start:end])
            if key in phrases.keys:
                found.append((start, end, key))
    if longest_first and found:
        found.sort(key=lambda s: (-(s[1] - s[0]), s[0]))
        taken = [False] * len(sentence)
        kept = []
        for start, end, key in found:
            if not any(taken[start:end]):
                for j in range(start, end):
                    taken[j] = True
                kept.append((start, end, key))
        found = sorted(kept)
    return [{"start": s, "end": e, "key": k} for s, e, k in found]


def phrase_spans(sentences: Column, phrases: Iterable[str], longest_first: bool) -> Column:
    """Column of span arrays for ``sentences``; ``phrases`` is a bounded side table."""
    known = Phrases(phrases)

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: find_spans(s, known, longest_first))

    return spans(sentences)


@F.pandas_udf(T.StringType())
def phrase_key_udf(texts: pd.Series) -> pd.Series:
    """Matching keys of a phrase column, computed exactly as for sentence spans."""
    return texts.map(lambda s: None if s is None else phrase_key(s))
