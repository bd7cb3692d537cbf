import datetime as dt
import gzip
import os

from threadmill.operators import ingest
from threadmill.sources.dump import parse_dump_lines, scan_dump

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

LINES = [
    '{"id": "c1", "subreddit": "007", "author": "a", "body": "hello", "parent_id": "t3_p1", "created_utc": "17", "score": 3}',
    '{"id": "p1", "subreddit": "007", "title": "T", "selftext": "s", "created_utc": 17.9, "score": 99999999999, "is_self": true}',
    '{"id": "p2", "subreddit": "X", "Title": "upper", "body": "b", "created_utc": 1700000000, "kind": "post"}',
    '{"id": "p3", "subreddit": "X", "title": "", "body": "both", "created_utc": -3.5, "is_self": "true", "extra": 1}',
    '{"id": "p4", "subreddit": "X", "title": "t", "body": "b", "score": "12.7", "over_18": false}',
    "   ",
    '{"id": "trunc", "subreddit": "X"',
    "garbage",
]


def _lines_df(spark):
    return spark.createDataFrame([("f.jsonl", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string")


def test_dump_lines_conform_and_classify(spark):
    fields = parse_dump_lines(_lines_df(spark))
    bronze = {r.id: r for r in ingest.dump_fields_to_bronze(fields, ingest_ts=TS).collect()}
    assert ingest.dump_fields_to_bronze(fields, ingest_ts=TS).count() == 7  # blank line dropped
    assert bronze["c1"].kind == "comment" and bronze["c1"].created_utc == 17 and bronze["c1"].score == 3
    assert bronze["p1"].kind == "post" and bronze["p1"].created_utc == 17 and bronze["p1"].score is None
    assert bronze["p1"].is_self is True and bronze["p1"].subreddit == "007"
    # A 'Title' key is not 'title': the line reads as a comment; incoming kind is ignored.
    assert bronze["p2"].title is None and bronze["p2"].kind == "comment"
    # An empty title makes a post; a string "true" is not a JSON boolean.
    assert bronze["p3"].kind == "post" and bronze["p3"].is_self is None and bronze["p3"].created_utc == -3
    assert bronze["p4"].score == 12 and bronze["p4"].over_18 is False
    corrupt = [r for r in ingest.dump_fields_to_bronze(fields, ingest_ts=TS).collect() if r.id is None]
    assert len(corrupt) == 2
    assert all(r.kind == "post" and r.ingest_source == "pushshift" and r.ingest_ts is not None for r in corrupt)


def test_conform_is_idempotent(spark):
    fields = parse_dump_lines(_lines_df(spark))
    once = ingest.conform_to_schema(fields, keep=["file_name", "line_no"])
    twice = ingest.conform_to_schema(once, keep=["file_name", "line_no"])
    assert sorted(once.collect()) == sorted(twice.collect())
