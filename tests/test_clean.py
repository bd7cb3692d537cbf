import datetime as dt
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadmill.functions.text import letter_tokens, letter_words, mask_mentions, pictographic_chars, single_spaces, strip_markup, trim_ws
from threadmill.operators import clean
from threadmill.schemas import BRONZE_SCHEMA

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 1, 2, tzinfo=UTC)


def _row(**kw):
    base = {f.name: None for f in BRONZE_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in BRONZE_SCHEMA.fields)


def test_enforce_schema_lists_every_reason(spark):
    df = spark.createDataFrame(
        [_row(id="a", subreddit="s", created_utc=1), _row(), _row(id="", subreddit="s")], BRONZE_SCHEMA
    )
    valid, rejected = clean.enforce_schema(df)
    assert [r.id for r in valid.collect()] == ["a"]
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    assert reasons == [("null_created_utc",), ("null_id", "null_created_utc", "null_subreddit")]


def test_dedup_survivor_rules_and_idempotence(spark):
    rows = [
        _row(id="a", subreddit="s", created_utc=1, score=1, ingest_ts=T1, ingest_source="praw"),
        _row(id="a", subreddit="s", created_utc=1, score=2, ingest_ts=T2, ingest_source="pushshift"),
        _row(id="a", subreddit="s", created_utc=1, score=9, ingest_ts=T2, ingest_source="pushshift"),
        _row(id="a", subreddit="s", created_utc=1, score=50, ingest_ts=T2, ingest_source="zzz"),
        _row(id="b", subreddit="s", created_utc=1, score=None, ingest_ts=T1, ingest_source="praw"),
        _row(id="b", subreddit="s", created_utc=1, score=0, ingest_ts=T1, ingest_source="praw"),
        _row(id="a", subreddit="S", created_utc=1, score=None, ingest_ts=T1, ingest_source="praw"),
    ]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    once = clean.dedup_items(df)
    got = {(r.id, r.subreddit): r.score for r in once.collect()}
    assert got == {("a", "s"): 9, ("b", "s"): 0, ("a", "S"): None}
    assert sorted(clean.dedup_items(once).collect()) == sorted(once.collect())


def test_dedup_neither_sorts_nor_shuffles_whole_rows(spark):
    df = spark.createDataFrame([_row(id=str(i % 7), subreddit="s", body=f"text {i}", score=i) for i in range(20)], BRONZE_SCHEMA)
    kept = clean.dedup_items(df)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert sorted(r.body for r in kept.collect()) == [f"text {i}" for i in range(13, 20)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_dedup_of_equal_rows_and_null_keys(spark, monkeypatch, broadcast):
    monkeypatch.setattr(clean, "is_small", lambda df: broadcast)
    keys = [("a", "s"), ("a", None), (None, "s"), (None, None), ("b", "s")]
    rows = [_row(id=i, subreddit=s, body="same", ingest_ts=T1) for i, s in keys for _ in range(3)]
    once = clean.dedup_items(spark.createDataFrame([*rows, _row(id="c", subreddit=None)], BRONZE_SCHEMA))
    assert Counter((r.id, r.subreddit) for r in once.collect()) == Counter([*keys, ("c", None)])


def test_mask_mentions(spark):
    # Made-up user names for the test.
    texts = ["hi u/Bob and u/bob, u/bobby", "/u/bob-x!", "menu/item", "u/", None, "xu/bob", "HI U/BOB"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r.m for r in df.select(mask_mentions(F.col("t"), "salt").alias("m")).collect()]
    d = lambda n: "u/" + hashlib.sha256(("salt" + n.lower()).encode()).hexdigest()[:16]
    assert out[0] == f"hi {d('bob')} and {d('bob')}, {d('bobby')}"
    assert out[1] == f"/{d('bob-x')}!"
    assert out[2] == "menu/item" and out[3] == "u/" and out[4] is None and out[5] == "xu/bob"
    assert out[6] == f"HI {d('bob')}"


def test_strip_markup(spark):
    texts = [
        "See ![img](http://x/y.png) and [the wiki](https://w.example/a) now",
        "**bold** *it* ~~gone~~ `code`\n> quoted\nline >kept",
        "go https://a.example/b?c=1) there\u00a0\u00a0ok 😀️ done",
        "  \n ",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r.s for r in df.select(strip_markup(F.col("t")).alias("s")).collect()]
    assert out[0] == "See and the wiki now"
    assert out[1] == "bold it gone code quoted line >kept"
    assert out[2] == "go ) there ok done"
    assert out[3] == ""
    again = spark.createDataFrame([(o,) for o in out], "t string").select(strip_markup(F.col("t")).alias("s"))
    assert [r.s for r in again.collect()] == out


def test_quote_marks_moved_to_the_front_go_too(spark):
    texts = ["  > quoted", ">>> deep", "> > a > b", ">", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_markup(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == ["quoted", "deep", "a > b", "", None]


def test_markup_put_together_by_stripping_goes_too(spark):
    texts = ["h**ttp://x.y/z hello", "~*~ text", "~😀~ a ~`~*~~ b", "[a[b](c)](d) e", "2 ~ 3 > 1", "> *> > q", None, ""]
    items = spark.createDataFrame([("comment", None, None, t) for t in texts], "kind string, title string, selftext string, body string")
    out = [r.body for r in clean.normalize_text(items).collect()]
    assert out[:3] == ["hello", "text", "a b"] and out[4:] == ["2 ~ 3 > 1", "q", "", ""]
    again = clean.normalize_text(spark.createDataFrame([("comment", None, None, t) for t in out], items.schema))
    assert [r.body for r in again.collect()] == out


def test_white_space_and_words_in_any_mix(spark):
    # Texts made up for the test.
    texts = ["a b", " a  b\t", "\x85\u3000a\x1c \u2028b\n", " \u00a0", "", "\u200bÈ1è-x_y  z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    out = df.select("t", trim_ws(t).alias("trimmed"), single_spaces(t).alias("spaced"), letter_words(t).alias("words"), letter_tokens(t).alias("tokens")).collect()
    for r in out:
        assert r.trimmed == (None if r.t is None else r.t.strip())
        assert r.spaced == (None if r.t is None else re.sub(r"\s+", " ", r.t))
        assert (None if r.words is None else r.words.split()) == r.tokens


def test_pictographs_deleted(spark):
    text = "a\U0001F600b\uFE0Fc\u00A9d\U0001FAF8e\u2764f"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_markup(F.col("t")).alias("s")).collect()[0].s == "abcdef"
    assert "\u00E9" not in pictographic_chars() and "\U0001F600" in pictographic_chars()


def test_drop_reasons_and_authors(spark):
    rows = [
        ("comment", " [deleted] ", None, 5, "x" * 20, "Bob"),
        ("post", None, "[removed]", 5, "x" * 20, "[deleted]"),
        ("post", None, "ok", 0, "x" * 20, ""),
        ("post", None, "ok", None, "x" * 10, None),
        ("post", None, "ok", 1, "x" * 9, "BOB"),
    ]
    df = spark.createDataFrame(rows, "kind string, raw_body string, selftext string, score int, body string, author string")
    out = df.select(clean.drop_reason().alias("r"), clean.author_hash(F.col("author"), "s").alias("h")).collect()
    assert [r.r for r in out] == ["deleted", "deleted", "low_score", None, "short_text"]
    assert out[0].h == out[4].h == hashlib.sha256("sbob".encode()).hexdigest()
    assert out[1].h is None and out[2].h is None and out[3].h is None


def test_language_detection_joins_only_large_profiles(spark, monkeypatch):
    texts = ["the il", "il il the", "gatto", "none", "", None]
    items = spark.createDataFrame([(str(i), "s", t) for i, t in enumerate(texts)], "id string, subreddit string, body string")
    profiles = spark.createDataFrame(
        [("en", "the", 2.0), ("it", "il", 1.5), ("de", "the", 0.5), ("it", "gatto", None)], "lang string, token string, weight double"
    )
    looked_up = clean.detect_language(items, profiles)
    assert "Join" not in looked_up._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(clean, "is_small", lambda df: False)
    joined = clean.detect_language(items, profiles)
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()
    found = {r.id: (r.lang, r.kept) for r in looked_up.collect()}
    assert found == {r.id: (r.lang, r.kept) for r in joined.select("id", "lang", "kept").collect()}
    assert found == {"0": ("en", True), "1": ("it", True)} | {str(i): (None, False) for i in range(2, 6)}


def test_language_detection_ties_and_nulls(spark):
    items = spark.createDataFrame(
        [("1", "s", "the cat"), ("2", "s", "il gatto"), ("3", "s", "zzz"), ("4", "s", "tie")], "id string, subreddit string, body string"
    )
    profiles = spark.createDataFrame(
        [("en", "the", 2.0), ("it", "il", 1.0), ("en", "tie", 1.0), ("de", "tie", 1.0), ("fr", "cat", 0.5)],
        "lang string, token string, weight double",
    )
    out = {r.id: (r.lang, r.kept) for r in clean.detect_language(items, profiles).collect()}
    assert out == {"1": ("en", True), "2": ("it", True), "3": (None, False), "4": ("de", False)}


def test_check_quality(spark):
    rows = [
        _row(kind="comment", body="  ", created_utc=0, ingest_ts=T1),
        _row(kind="post", title="t", selftext="long enough text", created_utc=5, ingest_ts=T1),
        _row(kind="post", created_utc=int(T2.timestamp()), ingest_ts=T1),
    ]
    out = {r.rule: (r.passed, r.failed) for r in clean.check_quality(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert out == {"non_empty_text": (1, 2), "valid_timestamp": (1, 2), "min_length": (1, 2)}
