"""Ingestion jobs: dumps, API polls and the message topic into bronze."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import api, ingest, messages
from threadmill.schemas import API_SOURCE, BRONZE_COLUMNS, DUMP_SOURCE, PIPELINE_VERSION
from threadmill.session import read_table, workspace
from threadmill.sources.bronze import append_bronze, read_bronze, read_bronze_folder
from threadmill.sources.dump import parse_dump_lines, scan_dump
from threadmill.sources.topic import DEFAULT_TOPIC, stage_messages, write_topic
from threadmill.streaming.bronze_stream import drain_topic_to_bronze, start_topic_to_bronze
from threadmill.sources.topic import read_topic_stream

DUMP_KEY = ("file_name", "line_no")


def dump_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every non-blank line of the ``dump_lines`` table, keyed by file and line."""
    return parse_dump_lines(read_table(spark, tables_dir, "dump_lines").select(*DUMP_KEY, "line"))


def dump_lines_to_bronze(
    spark: SparkSession,
    tables_dir: str,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> DataFrame:
    """Bronze rows of the dump lines stored as a table; the same rows a file load gives."""
    return ingest.dump_fields_to_bronze(dump_line_fields(spark, tables_dir), DUMP_SOURCE, pipeline_version, ingest_ts)


def bronze_from_tables(
    spark: SparkSession,
    tables_dir: str,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> DataFrame:
    """Bronze as one dump load plus one full drain of the topic, from stored tables.

    Equal to reading back what the dump writer and the stream writer append, without
    the round trip through files: the dump lines are parsed as the file reader
    parses them, and every message is decoded as the stream decodes it.
    """
    dump = dump_lines_to_bronze(spark, tables_dir, pipeline_version, ingest_ts)
    stream = messages.decode_messages(read_table(spark, tables_dir, "messages"))
    return dump.unionByName(stream)


# ---- dump jobs -------------------------------------------------------------------


def scan_dump_files(spark: SparkSession, dump_paths: str | Sequence[str]) -> DataFrame:
    """Raw field texts of every dump line, with a corrupt-record column."""
    return scan_dump(spark, dump_paths)


def load_dump_to_bronze(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    bronze_path: str,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> tuple[int, DataFrame]:
    """Load dump files, append them to the bronze folder, return (rows loaded, rows).

    The returned rows are those of this load, read back from the folder: the folder
    is new for the load, or the caller passes one that holds only this writer's rows.
    Running twice appends every row twice, as an append-only table should.
    """
    ts = ingest.load_time(ingest_ts)
    rows = ingest.load_dump(spark, dump_paths, DUMP_SOURCE, pipeline_version, ts)
    n = append_bronze(rows, bronze_path)
    loaded = read_bronze_folder(spark, bronze_path).filter(F.col("ingest_ts") == F.lit(ts).cast("timestamp"))
    return n, loaded


def conform_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze item fields of every dump line, keyed by (file_name, line_no)."""
    return ingest.conform_to_schema(dump_line_fields(spark, tables_dir), keep=DUMP_KEY)


def infer_dump_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post or comment for every dump line, from which text fields it carries."""
    return dump_line_fields(spark, tables_dir).select(*DUMP_KEY, ingest.infer_kind().alias("kind"))


def stamp_dump_lines(
    spark: SparkSession,
    tables_dir: str,
    source: str = DUMP_SOURCE,
    pipeline_version: str = PIPELINE_VERSION,
) -> DataFrame:
    """Ingestion metadata of every dump line: one load time, source and version."""
    keys = dump_line_fields(spark, tables_dir).select(*DUMP_KEY)
    return ingest.stamp_ingest(keys, source, pipeline_version)


def dump_items_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and comments per community in one load of the dump."""
    return ingest.items_per_community(dump_lines_to_bronze(spark, tables_dir))


# ---- API and message jobs --------------------------------------------------------


def api_items_to_bronze(
    spark: SparkSession, tables_dir: str, pipeline_version: str = PIPELINE_VERSION
) -> DataFrame:
    """Bronze rows of every polled API item, repeated polls included."""
    return api.normalize_api_items(read_table(spark, tables_dir, "api_items"), pipeline_version)


def newest_polled_items(
    spark: SparkSession, tables_dir: str, limit: int = 100, communities: Sequence[str] | None = None
) -> DataFrame:
    """The newest items of each polled community, as one poll would return them."""
    return api.newest_items(read_table(spark, tables_dir, "api_items"), limit, communities)


def polled_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, posts and comments returned by each community poll."""
    return api.items_per_poll(read_table(spark, tables_dir, "api_items"))


def encode_api_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON messages of the bronze rows of every API item."""
    return messages.encode_messages(api_items_to_bronze(spark, tables_dir))


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze rows of every message of the stored topic."""
    return messages.decode_messages(read_table(spark, tables_dir, "messages"))


def publish_polls(
    spark: SparkSession,
    tables_dir: str,
    topic_path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    bootstrap: str | None = None,
    counts_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish every polled item as a keyed message; return (messages, counts of each poll).

    The messages are staged first and counted as they are written, then sent. With no broker
    and no folder given, the topic is a new message folder under the checkpoint root. The
    counts (subreddit, polled_at, n_rows) are appended to the table at ``counts_path``, by
    default a new folder.
    """
    poll = ["subreddit", "polled_at"]
    items = api.normalize_api_items(read_table(spark, tables_dir, "api_items"), keep=["polled_at"])
    staged, counts = stage_messages(messages.encode_messages(items, keep=poll), workspace(spark, "staged-messages"), poll)
    if bootstrap is not None:
        write_topic(staged, bootstrap=bootstrap, topic=topic)
        published = staged.withColumn("topic", F.lit(topic))
    else:
        topic_path = topic_path or workspace(spark, "topic")
        write_topic(staged, topic_path, topic=topic)
        published = spark.read.parquet(topic_path).select("key", "value", "topic")
    counts_path = counts_path or workspace(spark, "published-counts")
    counts.write.mode("append").parquet(counts_path)
    return published, spark.read.parquet(counts_path)


def poll_to_topic(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, counts_path: str | None = None
) -> DataFrame:
    """Publish the polled items to a new topic folder and return the published messages.

    The number of items published from each poll is reported in the table at ``counts_path``.
    """
    published, _ = publish_polls(spark, tables_dir, topic=topic, counts_path=counts_path)
    return published


def ingest_counts(spark: SparkSession, tables_dir: str, bronze_path: str | None = None, topic_path: str | None = None) -> DataFrame:
    """Load the dump into bronze, publish the polled items, and report how many rows each
    load and each poll wrote, as counted during the writes."""
    loaded = append_bronze(dump_lines_to_bronze(spark, tables_dir), bronze_path or workspace(spark, "bronze-dump"))
    _, polls = publish_polls(spark, tables_dir, topic_path)
    polls = polls.select(F.lit(API_SOURCE).alias("source"), "subreddit", "polled_at", "n_rows")
    return spark.createDataFrame([(DUMP_SOURCE, None, None, loaded)], polls.schema).unionByName(polls)


# ---- topic to bronze -------------------------------------------------------------


def drain_topic(
    spark: SparkSession,
    topic_path: str,
    bronze_path: str,
    checkpoint_path: str,
) -> int:
    """Append every message not yet in the checkpoint to bronze, then stop."""
    return drain_topic_to_bronze(read_topic_stream(spark, topic_path), bronze_path, checkpoint_path)


def run_topic_stream(
    spark: SparkSession,
    topic_path: str,
    bronze_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the continuous topic-to-bronze stream; returns the running query."""
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    return start_topic_to_bronze(stream, bronze_path, checkpoint_path, processing_time=processing_time)


def bronze_folders(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Bronze read back from every writer's folder, as one bag of rows."""
    return read_bronze(spark, paths).select(*BRONZE_COLUMNS)


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above
# whose result SQL states exactly; tests compare the jobs with them.

POLLED_ITEM_COUNTS_SQL = """
SELECT subreddit, polled_at,
       count(*) AS n_items,
       count(*) FILTER (WHERE kind IS DISTINCT FROM 't1') AS n_posts,
       count(*) FILTER (WHERE kind = 't1') AS n_comments
FROM api_items
GROUP BY subreddit, polled_at
"""

NEWEST_POLLED_ITEMS_SQL = """
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, score DESC NULLS LAST) AS r
    FROM api_items) WHERE r = 1
), ranked AS (
  SELECT subreddit, id, CAST(trunc(created_utc) AS BIGINT) AS created_utc,
         CASE WHEN kind = 't1' THEN 'comment' ELSE 'post' END AS kind, score,
         row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id) AS rank
  FROM one)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, id, created_utc, kind, score FROM ranked WHERE rank <= 100
"""

DUMP_ITEMS_PER_COMMUNITY_SQL = """
WITH lines AS (SELECT line FROM dump_lines WHERE NOT regexp_matches(line, '^[ \\t\\r\\n]*$')),
objects AS (SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM lines)
SELECT json_extract_string(j, '$.subreddit') AS subreddit,
       CASE WHEN json_extract_string(j, '$.body') IS NOT NULL AND json_extract_string(j, '$.title') IS NULL
            THEN 'comment' ELSE 'post' END AS kind,
       count(*) AS n
FROM objects
GROUP BY ALL
"""
