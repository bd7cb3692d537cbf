import datetime as dt
import hashlib

from pyspark.sql import functions as F

from threadmill.operators import evaluate
from threadmill.plans.evaluation import clear_name_rows, layer_audit


def test_set_metrics(spark):
    predicted = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "item string")
    truth = spark.createDataFrame([("a",), ("d",)], "item string")
    row = evaluate.set_metrics(predicted, truth, ["item"]).first()
    assert (row.n_predicted, row.n_truth, row.tp, round(row.precision, 6), row.recall, round(row.f1, 6)) == (3, 2, 1, 0.333333, 0.5, 0.4)
    empty = evaluate.set_metrics(predicted.limit(0), truth, ["item"]).first()
    assert empty.precision is None and empty.recall == 0.0


def test_shares(spark):
    rows = spark.createDataFrame([(1,), (0,), (None,), (2,)], "x int")
    shares = {"positive": evaluate.share(F.col("x") > 0)}
    assert [tuple(r) for r in evaluate.metric_rows(rows, shares).collect()] == [("positive", 0.5)]
    assert evaluate.metric_rows(rows.limit(0), shares).first().value is None


def test_review_sample_is_the_start_of_the_hash_order(spark):
    keys = spark.createDataFrame([(str(i % 30),) for i in range(60)], "k string")
    got = {r.position: r.item_key for r in evaluate.hash_sample(keys, F.col("k"), 7, "s", "x").collect()}
    order = sorted(map(str, range(30)), key=lambda k: hashlib.sha256(f"s:{k}".encode()).hexdigest())
    assert [got[i] for i in range(1, 8)] == order[:7]


def test_precision_from_the_latest_verdicts(spark):
    # Made-up verdicts for the test.
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [
        ("links", "a", "r1", "wrong", day(1)),
        ("links", "a", "r1", " Correct ", day(2)),
        ("links", "a", "r1", " Correct ", day(2)),
        ("links", "b", "r1", "correct", day(1)),
        ("links", "b", "r2", "correct", day(1)),
        ("links", "b", "r2", "wrong", day(1)),
        ("links", "c", "r1", None, day(1)),
        ("links", "old", "r1", "correct", day(1)),
        ("clusters", "a", "r1", "correct", day(1)),
    ]
    verdicts = spark.createDataFrame(rows, "sample string, item_key string, reviewer string, verdict string, judged_at timestamp").withColumn("key", F.col("item_key"))
    current = spark.createDataFrame([("links", k) for k in "aabcd"], "sample string, key string")
    got = {r["sample"]: tuple(r)[1:] for r in evaluate.review_precision(verdicts, current, ["triples", "links", "clusters"]).collect()}
    assert got == {"triples": (0, 0, 0, None, 0), "links": (2, 1, 1, 0.5, 1), "clusters": (0, 0, 0, None, 1)}


def test_clear_names_of_any_characters_are_found(spark):
    # Made-up names for the test.
    bronze = spark.createDataFrame([("Bob-x",), ("J. Doe",), ("\u00e9mile",), ("al",), ("[deleted]",), (None,)], "author string")
    texts = ["hi U/BOB-X!", "u/bob-xy", "see u/j. doe", "u/j. doer", "xu/\u00c9mile", "u/al", "u/[deleted]", None, "u/u/bob-x"]
    silver = spark.createDataFrame([(str(i), "s", t) for i, t in enumerate(texts)], "id string, subreddit string, body_raw string")
    assert {r.id for r in clear_name_rows(silver, bronze).collect()} == {"0", "2", "4", "8"}


def test_layer_audit_reports_every_check(spark, tables_dir):
    checks = {r.check: r for r in layer_audit(spark, tables_dir).collect()}
    assert len(checks) == 7 and checks["clear_names"].value == 0 and checks["clear_names"].passed
