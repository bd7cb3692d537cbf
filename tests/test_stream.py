import datetime as dt
import os

from pyspark.sql import functions as F

from threadmill.operators.messages import encode_messages
from threadmill.schemas import BRONZE_SCHEMA
from threadmill.streaming.batches import first_copies
from threadmill.operators.messages import decode_messages


def _bronze(spark, ids, sub="007"):
    rows = [tuple({"id": i, "subreddit": sub, "kind": "post", "created_utc": 1}.get(f.name) for f in BRONZE_SCHEMA.fields) for i in ids]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_rows_without_key_pass_dedup(spark):
    rows = _bronze(spark, [None, None, "b", "b"]).withColumn("ingest_ts", F.lit("2025-01-01").cast("timestamp"))
    assert sorted(str(r.id) for r in first_copies(rows, None, ["id", "subreddit"], "ingest_ts", 60).collect()) == ["None", "None", "b"]
