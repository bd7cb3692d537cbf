import datetime as dt

from threadmill.operators.api import items_per_poll, newest_items, normalize_api_items

UTC = dt.timezone.utc
SCHEMA = (
    "id string, kind string, subreddit string, author struct<name:string>, title string, selftext string, "
    "body string, created_utc double, score int, is_self boolean, parent_id string, permalink string, url string, "
    "over_18 boolean, num_comments int, polled_at timestamp"
)
P1 = dt.datetime(2024, 12, 1, 10, 0, tzinfo=UTC)
P2 = dt.datetime(2024, 12, 1, 10, 10, tzinfo=UTC)


def _items(spark):
    rows = [
        ("a", "t3", "S", {"name": "x"}, "T", "s", "stray", 100.9, 1, True, "t3_z", "/p", "u", False, 0, P1),
        ("a", "t3", "S", {"name": "x"}, "T", "s", "stray", 100.9, 5, True, "t3_z", "/p", "u", False, 0, P2),
        ("b", "t1", "S", None, None, "sel", "body", 100.2, 2, None, "t3_a", "/c", None, None, 0, P2),
        ("c", None, "S", {"name": None}, "T2", None, None, 99.0, 0, True, None, "/p2", None, None, 0, P2),
        ("d", "t1", "R", {"name": "y"}, None, None, "hi", 50.0, 1, None, "t3_q", "/c2", None, None, 0, P1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_normalize_api_items(spark):
    out = {(r.id, r.score): r for r in normalize_api_items(_items(spark), ingest_ts=P2).collect()}
    a = out[("a", 1)]
    assert a.kind == "post" and a.body is None and a.parent_id is None and a.author == "x" and a.created_utc == 100
    b = out[("b", 2)]
    assert b.kind == "comment" and b.body == "body" and b.selftext == "sel" and b.author is None
    c = out[("c", 0)]
    assert c.kind == "post" and c.author is None and c.ingest_source == "praw"
    assert len(out) == 5


def test_newest_items_and_polls(spark):
    items = _items(spark)
    top = [(r.subreddit, r.rank, r.id, r.score) for r in newest_items(items, limit=2).orderBy("subreddit", "rank").collect()]
    assert top == [("R", 1, "d", 1), ("S", 1, "a", 5), ("S", 2, "b", 2)]
    polls = {(r.subreddit, r.polled_at): (r.n_items, r.n_posts, r.n_comments) for r in items_per_poll(items).collect()}
    assert polls[("S", P2.replace(tzinfo=None))] == (3, 2, 1)
    assert polls[("R", P1.replace(tzinfo=None))] == (1, 0, 1)
