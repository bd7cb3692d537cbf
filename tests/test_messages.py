import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from threadmill.operators.messages import decode_messages, encode_messages
from threadmill.schemas import BRONZE_SCHEMA

UTC = dt.timezone.utc


def _row(**kw):
    base = {f.name: None for f in BRONZE_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in BRONZE_SCHEMA.fields)


def test_round_trip_keeps_rows(spark):
    rows = [
        _row(id="a", subreddit="S", author="ü", title="Caffè ☕", created_utc=1, score=2, is_self=True, kind="post",
             ingest_ts=dt.datetime(2024, 11, 2, 2, 40, 32, 250001, tzinfo=UTC), ingest_source="praw", pipeline_version="0.1.0"),
        _row(id="b", subreddit="S", body="x", parent_id="t3_a", kind="comment", over_18=False,
             ingest_ts=dt.datetime(2024, 11, 2, tzinfo=UTC), ingest_source="praw", pipeline_version="0.1.0"),
    ]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    msgs = encode_messages(df)
    value = json.loads(msgs.collect()[0].value.decode("utf-8"))
    assert set(value) == {f.name for f in BRONZE_SCHEMA.fields}
    assert value["body"] is None and value["ingest_ts"] == "2024-11-02T02:40:32.250001+00:00"
    assert msgs.collect()[0].key == b"a"
    assert sorted(decode_messages(msgs).collect()) == sorted(df.collect())


def test_decode_dirty_values(spark):
    values = [
        None,
        b'{"id": "x", "created_utc": 5',
        b'{"id": "\\u00e9t\\u00e9", "created_utc": "17", "score": 3, "kind": "post"}',
        '{"id": "été", "created_utc": 17, "ingest_ts": "2026-05-27T10:00:00+00:00"}'.encode("utf-8"),
        b"[1, 2]",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    out = decode_messages(df).collect()
    assert len(out) == 5
    assert all(v is None for v in out[0]) and all(v is None for v in out[1]) and all(v is None for v in out[4])
    assert out[2].id == out[3].id == "été"
    assert out[2].created_utc is None and out[2].score == 3
    assert out[3].created_utc == 17 and out[3].ingest_ts == dt.datetime(2026, 5, 27, 10, 0)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1, max_size=8),
            st.one_of(st.none(), st.text(max_size=20)),
            st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40)),
            st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
            st.one_of(st.none(), st.booleans()),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_decode_undoes_encode(spark, items):
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)
    rows = [_row(id=i, body=b, created_utc=c, score=s, is_self=f, kind="comment", ingest_ts=ts, ingest_source="praw", pipeline_version="v") for i, b, c, s, f in items]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    assert sorted(decode_messages(encode_messages(df)).collect()) == sorted(df.collect())
