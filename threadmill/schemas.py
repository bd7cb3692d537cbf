"""Table schemas shared by the ingestion, cleaning and gold layers."""

from __future__ import annotations

from pyspark.sql import types as T

PIPELINE_VERSION = "0.1.0"
SCHEMA_VERSION = "v3"
# ingest_source tags of the two ingestion paths: the historical dump loader and the
# API poller feeding the message topic.
DUMP_SOURCE = "pushshift"
API_SOURCE = "praw"

# Bronze: one flat shape for posts and comments, in this column order.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_source", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The item fields a dump line or API item carries (bronze minus kind and lineage).
ITEM_FIELDS = [
    "id",
    "subreddit",
    "author",
    "title",
    "selftext",
    "body",
    "created_utc",
    "score",
    "is_self",
    "parent_id",
    "permalink",
    "url",
    "over_18",
]
ITEM_TYPES = {f.name: f.dataType for f in BRONZE_SCHEMA.fields if f.name in ITEM_FIELDS}

# Raw scan of a dump line: every field as its JSON text.
RAW_DUMP_FIELDS = ITEM_FIELDS[:12] + ["over_18", "kind", "link_flair_text"]
CORRUPT_COLUMN = "_corrupt_record"
RAW_DUMP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_DUMP_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Read schema of a dump line for typed loads: booleans must be JSON booleans, every
# other field is kept as its JSON text and cast afterwards.
DUMP_READ_SCHEMA = T.StructType(
    [
        T.StructField(c, T.BooleanType() if c in ("is_self", "over_18") else T.StringType())
        for c in ITEM_FIELDS
    ]
)

# A message as a broker source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("author_hash", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("body_raw", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_source", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

CLAIM_COLUMNS = [
    "claim_id",
    "head_entity_id",
    "rel_type",
    "tail_entity_id",
    "asserter_hash",
    "stance",
    "evidence_snippet",
    "source_post_id",
    "score",
    "sentiment",
    "confidence",
]
