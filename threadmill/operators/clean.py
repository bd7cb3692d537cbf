"""Bronze to silver: validation, dedup, pseudonymization, text cleaning, language."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.functions.text import (
    item_text,
    letter_tokens,
    letter_words,
    mask_mentions,
    salted_name_hash,
    strip_markup,
    strip_remaining_markup,
    trim_ws,
)
from threadmill.session import cut_lineage, is_small, side_rows

ITEM_KEY = ("id", "subreddit")
# Validation rules, in reporting order: (reason, failing column).
REQUIRED_FIELDS = (("null_id", "id"), ("null_created_utc", "created_utc"), ("null_subreddit", "subreddit"))
# Texts that mark an item as deleted by its author or removed by moderators.
DELETED_MARKERS = ("[deleted]", "[removed]")
DEFAULT_KEEP_LANGS = ("en", "it")
MASKED_TEXT_COLUMNS = ("title", "selftext", "body", "url", "permalink")


def with_reasons(bronze: DataFrame, rules: Sequence[tuple[str, str]] = REQUIRED_FIELDS) -> DataFrame:
    """Add ``reasons``: every failed rule of the row, in rule order; empty when valid."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in rules])
    return bronze.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))


def enforce_schema(
    bronze: DataFrame, rules: Sequence[tuple[str, str]] = REQUIRED_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into (valid, rejected); rejected rows keep their ``reasons``."""
    checked = with_reasons(bronze, rules)
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return valid, rejected


def survivor_order() -> Column:
    """A struct whose minimum picks the surviving copy of an item.

    Latest ingest_ts first, then ingest_source ascending, then the greater score with
    null lowest; a hash of the row's content (_row_hash) breaks any remaining tie. The hash
    leaves out ingest_ts, which differs between loads of the same dump, so the same copy
    wins on every run; dedup is repeatable and idempotent. Of equal rows the first
    _row_number wins.
    """
    return F.struct(
        F.col("ingest_ts").isNull().alias("_ts_null"),
        (-F.unix_micros("ingest_ts")).alias("_ts"),
        F.col("ingest_source").isNull().alias("_src_null"),
        F.col("ingest_source").alias("_src"),
        F.col("score").isNull().alias("_score_null"),
        (-F.col("score").cast("bigint")).alias("_score"),
        "_row_hash",
        "_row_number",
    )


def dedup_items(valid: DataFrame, keys: Sequence[str] = ITEM_KEY) -> DataFrame:
    """One row per item key: the survivor of :func:`survivor_order`, whole.

    The rows are stored with a number each and compared without their texts. Only the keys
    that have several copies then meet the whole rows, which are never sorted, and are
    shuffled only where those keys are too many to broadcast.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in valid.columns if c != "ingest_ts"])
    rows = cut_lineage(valid.withColumns({"_row_hash": row_hash, "_row_number": F.monotonically_increasing_id()}), "numbered-items")
    best = rows.groupBy(*keys).agg(F.min(survivor_order()).alias("_best"), F.count(F.lit(1)).alias("_copies"))
    repeated = best.filter("_copies > 1").select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_best._row_number").alias("_survivor"))
    repeated = cut_lineage(repeated, "repeated-items")
    repeated = F.broadcast(repeated) if is_small(repeated) else repeated.hint("shuffle_hash")
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return rows.join(repeated, same_key, "left").filter("_survivor IS NULL OR _survivor = _row_number").select(*valid.columns)


def check_quality(bronze: DataFrame, min_chars: int = 10) -> DataFrame:
    """Pass and fail counts of three rules over every bronze row, in one scan.

    non_empty_text: the text has a non-white-space character; valid_timestamp:
    created_utc is set, positive and not after ingest_ts; min_length: the trimmed
    text has at least ``min_chars`` code points.
    """
    text = item_text()
    non_empty = F.coalesce(text.rlike(r"[^\s\p{Z}\x{1C}-\x{1F}\x{85}]"), F.lit(False))
    ts_ok = F.coalesce(
        F.col("created_utc").isNotNull()
        & (F.col("created_utc") > 0)
        & (F.col("created_utc") <= F.unix_seconds(F.col("ingest_ts"))),
        F.lit(False),
    )
    long_enough = F.coalesce(F.char_length(trim_ws(text)) >= min_chars, F.lit(False))
    counts = bronze.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(non_empty).alias("non_empty_text"),
        F.count_if(ts_ok).alias("valid_timestamp"),
        F.count_if(long_enough).alias("min_length"),
    )
    rules = ["non_empty_text", "valid_timestamp", "min_length"]
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).alias("passed"), (F.col("n") - F.col(r)).alias("failed"))
                    for r in rules
                ]
            )
        ).alias("q")
    ).select("q.rule", "q.passed", "q.failed")


def author_hash(author: Column, salt: str) -> Column:
    """Salted digest of a user name; null, empty and '[deleted]' authors give null."""
    return F.when(
        author.isNotNull() & (author != "") & (author != "[deleted]"), salted_name_hash(author, salt)
    )


def pseudonymize_authors(items: DataFrame, salt: str) -> DataFrame:
    """Replace ``author`` by ``author_hash``; the clear name is dropped."""
    if not salt:
        raise ValueError("a salt is required")
    return items.withColumn("author_hash", author_hash(F.col("author"), salt)).drop("author")


def pseudonymize_mentions(items: DataFrame, salt: str, cols: Sequence[str] = MASKED_TEXT_COLUMNS) -> DataFrame:
    """Mask u/name mentions in the given text and link columns."""
    if not salt:
        raise ValueError("a salt is required")
    return items.withColumns({c: mask_mentions(F.col(c), salt) for c in cols if c in items.columns})


def normalize_text(items: DataFrame) -> DataFrame:
    """Add ``body_raw`` (the item text as it stands) and ``body`` (cleaned of markup).

    Run after :func:`pseudonymize_mentions`, so body_raw carries masked mentions.
    """
    once = items.withColumn("body_raw", item_text()).withColumn("body", strip_markup(F.col("body_raw")))
    return once.withColumn("body", strip_remaining_markup(F.col("body")))


def drop_reason(min_score: int = 1, min_chars: int = 10) -> Column:
    """Why an item leaves silver, first match wins; null when it stays.

    Needs the raw ``selftext`` and bronze ``body`` as ``raw_body`` plus the cleaned
    ``body``.
    """
    raw = F.when(F.col("kind") == "comment", F.col("raw_body")).otherwise(F.col("selftext"))
    deleted = trim_ws(raw).isin(*DELETED_MARKERS)
    return (
        F.when(F.coalesce(deleted, F.lit(False)), F.lit("deleted"))
        .when(F.col("score") < min_score, F.lit("low_score"))
        .when(F.coalesce(F.char_length(F.col("body")), F.lit(0)) < min_chars, F.lit("short_text"))
    )


def best_language(sums: Sequence[Column], langs: Sequence[str]) -> Column:
    """The language with the highest of ``sums``, one for each of the sorted ``langs``.

    On a tie the smaller code wins. Sums are rounded to 9 decimals first, so the order of
    summation cannot turn a tie into a win. Null when every sum is.
    """
    candidates = F.array(
        *[
            F.struct(F.coalesce(F.round(total, 9), F.lit(float("-inf"))).alias("w"), F.lit(-i).alias("neg_rank"), F.lit(lang).alias("lang"))
            for i, (total, lang) in enumerate(zip(sums, langs, strict=True))
        ]
    )
    best = F.array_max(candidates)
    return F.when(best["w"] > float("-inf"), best["lang"])


def language_scores(
    items: DataFrame,
    profiles: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    text_col: str = "body",
) -> DataFrame:
    """(keys..., lang) of the best-scoring language per item; items with no hit absent.

    For word profiles of any size: tokens are exploded and joined to them; the
    per-language sums are computed in one aggregation keyed by the item, partially
    before the shuffle, with one conditional sum per profile language.
    """
    prof = profiles.groupBy("lang", "token").agg(F.first("weight").alias("weight"))
    langs = sorted(r["lang"] for r in side_rows(prof.select("lang").distinct()))
    if not langs:
        return items.select(*keys, F.lit(None).cast("string").alias("lang")).limit(0)
    tokens = items.select(*keys, F.explode(letter_tokens(F.col(text_col))).alias("token"))
    hits = tokens.join(prof, "token")
    sums = hits.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("lang") == lang, F.col("weight"))).alias(f"_w{i}") for i, lang in enumerate(langs)]
    )
    return sums.select(*keys, best_language([F.col(f"_w{i}") for i in range(len(langs))], langs).alias("lang"))


def word_sums(words: Column, weights: dict[str, list[tuple[int, float]]], n: int) -> Column:
    """``n`` sums of the weights of the space-separated ``words``: each adds its weights to the sums they name.

    A sum without a word is null. The helper counts as nondeterministic, so that filters on
    its result stay above it: pushed below, they would clean and score each text again.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def sums(texts: pd.Series) -> pd.Series:
        def one(text):
            totals = [None] * n
            for word in () if text is None else text.split():
                for i, weight in weights.get(word, ()):
                    totals[i] = weight if totals[i] is None else totals[i] + weight
            return totals

        return texts.map(one)

    return sums.asNondeterministic()(words)


def detect_language(
    items: DataFrame,
    profiles: DataFrame,
    keep: Sequence[str] = DEFAULT_KEEP_LANGS,
    keys: Sequence[str] = ITEM_KEY,
    text_col: str = "body",
) -> DataFrame:
    """Add ``lang`` (null when no profile word occurs) and ``kept`` (lang in ``keep``).

    ``keys`` name one item each. Word profiles that fit in a task are looked up row by row,
    so items are neither shuffled nor cleaned twice; larger ones are joined.
    """
    prof = profiles.groupBy("lang", "token").agg(F.first("weight").alias("weight"))
    if is_small(prof):
        rows = prof.collect()
        langs = sorted({r["lang"] for r in rows})
        weights: dict[str, list[tuple[int, float]]] = {}
        for r in rows:
            if r["weight"] is not None:
                weights.setdefault(r["token"], []).append((langs.index(r["lang"]), float(r["weight"])))
        scored = items.withColumn("_sums", word_sums(letter_words(F.col(text_col)), weights, len(langs)))
        best = best_language([F.col("_sums")[i] for i in range(len(langs))], langs) if langs else F.lit(None).cast("string")
        labelled = scored.withColumn("lang", best).drop("_sums")
    else:
        labelled = items.join(language_scores(items, profiles, keys, text_col), list(keys), "left")
    return labelled.withColumn("kept", F.coalesce(F.col("lang").isin(list(keep)), F.lit(False)))


def cleaned_items(survivors: DataFrame, salt: str) -> DataFrame:
    """Per-survivor cleaning before the language step: masks, clean text, digest.

    Keeps ``selftext`` and the bronze body as ``raw_body`` for the drop rule.
    """
    base = survivors.withColumn("raw_body", F.col("body"))
    masked = pseudonymize_mentions(base, salt)
    normalized = normalize_text(masked)
    return pseudonymize_authors(normalized, salt)

