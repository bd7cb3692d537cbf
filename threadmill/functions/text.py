"""Text expressions: item text, white space, Unicode forms, mention masking, markup."""

from __future__ import annotations

import functools
from collections.abc import Callable

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions import let

# White space as Unicode defines it: ASCII controls, separators, NEL and no-break spaces.
WS_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# The same characters one by one, for functions that take no pattern.
WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
LETTER_RUN = r"\p{L}+"
# A u/name mention: 'u/' (in either case) at the start or after a character that is
# not a letter, digit or '_', then the name.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])[uU]/([A-Za-z0-9_-]+)"
# Length of the digest prefix that replaces a mentioned name.
MENTION_DIGEST_CHARS = 16


def nfc(col: Column) -> Column:
    """Unicode NFC form, computed in the JVM by ICU (bundled with Spark 4)."""
    return F.when(
        col.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)),
    )


def trim_ws(col: Column) -> Column:
    """Remove outer white space of any kind (Spark's trim removes only spaces)."""
    return F.btrim(col, F.lit(WS_CHARS))


def single_spaces(col: Column) -> Column:
    """Turn each run of white space into one space. Runs that are one already are passed over."""
    return F.regexp_replace(col, f" {WS_CLASS}+|(?=[^ -~]){WS_CLASS}+", " ")


def item_text(
    kind: Column | None = None,
    title: Column | None = None,
    selftext: Column | None = None,
    body: Column | None = None,
) -> Column:
    """The text of an item: body for comments; title, newline, selftext for posts.

    A null part contributes nothing; the newline between title and selftext stays.
    """
    kind = F.col("kind") if kind is None else kind
    title = F.col("title") if title is None else title
    selftext = F.col("selftext") if selftext is None else selftext
    body = F.col("body") if body is None else body
    post_text = F.concat(F.coalesce(title, F.lit("")), F.lit("\n"), F.coalesce(selftext, F.lit("")))
    return F.when(kind == "comment", F.coalesce(body, F.lit(""))).otherwise(post_text)


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``col``."""
    return F.sha2(col.cast("string"), 256)


def salted_name_hash(name: Column, salt: str) -> Column:
    """SHA-256 of salt followed by the lower-cased name."""
    return sha256_hex(F.concat(F.lit(salt), F.lower(name)))


def replace_mentions(col: Column, replacement: Callable[[Column], Column]) -> Column:
    """Replace each u/name mention, 'u/' included, by what ``replacement`` makes of it.

    The mentions are first bracketed by a Unicode noncharacter (U+FDD0) with a cached
    regex, then the text is split on that single character, which needs no regex, and
    every odd piece is a mention. A text that holds the noncharacter itself has it
    escaped meanwhile.
    """
    mark, escape, for_mark, for_escape = "\uFDD0", "\uFDD1", "\uFDD1\uFDD2", "\uFDD1\uFDD3"
    swap = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    safe = swap(swap(col, escape, for_escape), mark, for_mark)
    parts = F.split(F.regexp_replace(safe, MENTION_PATTERN, f"{mark}$0{mark}"), mark, -1)
    rebuilt = F.array_join(F.transform(parts, lambda p, i: F.when(i % 2 == 1, replacement(p)).otherwise(p)), "")
    # The array work runs only for the few texts that hold 'u/' at all.
    return F.when(col.contains("u/") | col.contains("U/"), swap(swap(rebuilt, for_mark, mark), for_escape, escape)).otherwise(col)


def mentioned_name(mention: Column) -> Column:
    """The name in a u/name mention."""
    return F.substr(mention, F.lit(len("u/") + 1))


def mask_mentions(col: Column, salt: str) -> Column:
    """Replace each u/name mention by 'u/' and a digest prefix of the salted name.

    Names differing only in case get the same digest.
    """
    digest = lambda mention: F.substring(salted_name_hash(mentioned_name(mention), salt), 1, MENTION_DIGEST_CHARS)
    return replace_mentions(col, lambda mention: F.concat(F.lit("u/"), digest(mention)))


@functools.lru_cache(maxsize=None)
def pictographic_chars() -> str:
    """Every Extended_Pictographic code point, then the variation selectors, as one string.

    Java 17 regexes lack this Unicode property, so the set is derived once from the
    property itself through the ``regex`` module; it feeds ``translate``, which
    deletes the characters by a hash lookup per character. Unicode assigns the
    property only in planes 0 and 1, so those are scanned.
    """
    selectors = list(range(0xFE00, 0xFE10)) + list(range(0xE0100, 0xE01F0))
    prop = regex.compile(r"\p{Extended_Pictographic}")
    found = [cp for cp in range(0x20000) if not 0xD800 <= cp <= 0xDFFF and prop.match(chr(cp))]
    return "".join(chr(c) for c in found + selectors)


def where(text: Column, may_change: Callable[[Column], Column], change: Callable[[Column], Column]) -> Column:
    """``change`` of the texts for which the cheap test ``may_change`` holds; others as they are."""
    return let(text, lambda t: F.when(may_change(t), change(t)).otherwise(t))


def strip_markup(col: Column) -> Column:
    """Clean text: markdown images and links, URLs, emphasis and emoji removed.

    Steps, in order: delete ``![..](..)`` images; replace ``[text](url)`` by its
    text; delete http(s) URLs up to white space or ')'; delete ``~~``, ``*``,
    backticks and a '>' opening a line; delete pictographs and variation selectors;
    turn each white-space run into one space and trim. Pictographs are deleted by
    ``translate`` (a lookup per character) rather than a regex class of ~100 ranges.
    Most texts hold none of this, so a search for fixed characters comes before each
    pattern.
    """
    images = lambda t: F.regexp_replace(t, r"!\[[^\]]*\]\([^)]*\)", "")
    links = lambda t: F.regexp_replace(images(t), r"\[([^\]]*)\]\([^)]*\)", "$1")
    out = where(col, lambda t: t.contains("]("), links)
    out = where(out, lambda t: t.contains("://"), lambda t: F.regexp_replace(t, r"https?://[^\s\p{Z}\x{1C}-\x{1F}\x{85})]*", ""))
    for mark in ("~~", "*", "`"):
        out = F.replace(out, F.lit(mark), F.lit(""))
    out = where(out, lambda t: t.contains(">"), lambda t: F.regexp_replace(t, r"(?m)^>", ""))
    out = where(out, lambda t: F.octet_length(t) > F.char_length(t), lambda t: F.translate(t, pictographic_chars(), ""))
    out = F.trim(single_spaces(out))
    # Trimming can move further quote marks to the front.
    return where(out, lambda t: t.startswith(">"), lambda t: F.regexp_replace(t, "^(?:> ?)+", ""))


def may_hold_markup(stripped: Column) -> Column:
    """Whether stripping may have put together other markup, such as '~*~' or 'h**ttp://'."""
    return stripped.contains("~~") | stripped.contains("://") | stripped.contains("](") | stripped.startswith(">")


def strip_remaining_markup(stripped: Column) -> Column:
    """Strip a text again until nothing changes. Each pass shortens it, so this ends.

    ``stripped`` should be a plain column, as it is read several times. Hardly any text
    needs a second pass, and only those that may are looked at again.
    """
    start = F.struct(stripped.alias("text"), F.lit(False).alias("stable"))

    def strip_again(state: Column, _: Column) -> Column:
        again = let(strip_markup(state["text"]), lambda text: F.struct(text.alias("text"), (text == state["text"]).alias("stable")))
        return F.when(state["stable"], state).otherwise(again)

    stable = F.aggregate(F.sequence(F.lit(0), F.length(stripped)), start, strip_again, lambda state: state["text"])
    return F.when(may_hold_markup(stripped), stable).otherwise(stripped)


def letter_tokens(col: Column) -> Column:
    """Maximal runs of Unicode letters of the NFC, lower-cased text."""
    return F.regexp_extract_all(F.lower(nfc(col)), F.lit(LETTER_RUN), 0)


def letter_words(col: Column) -> Column:
    """The same runs in one text, with a space between them."""
    return F.regexp_replace(F.lower(nfc(col)), r"[^\p{L} ]\P{L}*| \P{L}+", " ")
