import hashlib

from threadmill.operators import sample
from threadmill.operators.domain import summarize_domain


def _posts(spark, n=50):
    rows = [(f"id{i:03d}", f"c{i % 3}", "x" * (i % 17 + 1), i % 11, 1000 + i) for i in range(n)]
    return spark.createDataFrame(rows, "id string, subreddit string, body string, score int, created_utc long")


def test_split_teacher_student(spark):
    posts = _posts(spark)
    roles = {r.id: r.role for r in sample.split_teacher_student(posts, n=10, seed="7").collect()}
    order = sorted((hashlib.sha256(f"7:{r.id}".encode()).hexdigest(), r.subreddit, r.id) for r in posts.collect())
    assert {i for _, _, i in order[:10]} == {k for k, v in roles.items() if v == "teacher"}
    assert len(roles) == 50
    assert set(sample.split_teacher_student(posts, n=500).select("role").distinct().toPandas()["role"]) == {"teacher"}


def test_stratified_sample(spark):
    posts = _posts(spark)
    rows = sample.stratified_sample(posts, n=20, seed="1").collect()
    strata = [r.stratum for r in rows]
    assert len({(r.id, r.subreddit) for r in rows}) == len(rows)
    # top: scores >= the 0.99-quantile (value at position 50) = 10; four posts hold it.
    assert strata.count("top") == 4
    assert strata.count("long") == 6 and strata.count("recent") == 2
    recent = sorted(r.id for r in rows if r.stratum == "recent")
    chosen = {r.id for r in rows if r.stratum != "recent"}
    newest = [f"id{i:03d}" for i in range(49, -1, -1) if f"id{i:03d}" not in chosen][:2]
    assert recent == sorted(newest)


def test_score_percentiles(spark):
    posts = _posts(spark, 200)
    got = {r.subreddit: r for r in sample.score_percentiles(posts).collect()}
    assert got["c0"].n == 67 and 0 <= got["c0"].p50 <= 10


def test_summarize_domain(spark):
    rows = [("p", " A", "T", "R", "B", "U")] * 3 + [("p", "A", "T", "R", "C", "U")] + [("p", "Z", "T", "S", "B", "U")]
    t = spark.createDataFrame(rows, "post_id string, head string, head_type string, rel_type string, tail string, tail_type string")
    got = {(r.kind, r.name, r.head_type, r.tail_type): (r.support, list(r.examples)) for r in summarize_domain(t).collect()}
    assert got[("entity_type", "T", None, None)] == (5, ["A", "Z"])
    assert got[("entity_type", "U", None, None)] == (5, ["B", "C"])
    assert got[("relation_type", "R", "T", "U")] == (4, ["A R B", "A R C"])
    assert ("relation_type", "S", "T", "U") not in got
