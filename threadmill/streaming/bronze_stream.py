"""Topic to bronze: a stateless, checkpointed append of decoded messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.messages import decode_messages

PROGRESS_CONF = "spark.sql.streaming.numRecentProgressUpdates"


def start_topic_to_bronze(
    messages: DataFrame,
    bronze_path: str,
    checkpoint_path: str,
    *,
    partition_by: Sequence[str] = ("subreddit",),
    fmt: str = "parquet",
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending decoded messages to bronze.

    The file sink and the checkpoint together give exactly-once output: a query
    stopped at any point and restarted on the same checkpoint neither loses nor
    repeats a message. No filtering, dedup or watermark: late messages are kept and
    corrupt values become all-null rows.
    """
    rows = decode_messages(messages)
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(*partition_by)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(bronze_path)


def drain_topic_to_bronze(
    messages: DataFrame,
    bronze_path: str,
    checkpoint_path: str,
    *,
    partition_by: Sequence[str] = ("subreddit",),
    fmt: str = "parquet",
) -> int:
    """Process every message not yet in the checkpoint, then stop on its own.

    Returns the number of messages appended by this run; a rerun with no new
    messages appends none.
    """
    conf = messages.sparkSession.conf
    kept = conf.get(PROGRESS_CONF)
    # A query keeps only its last reports; all are needed to add up the rows.
    conf.set(PROGRESS_CONF, str(2**31 - 1))
    try:
        query = start_topic_to_bronze(
            messages,
            bronze_path,
            checkpoint_path,
            partition_by=partition_by,
            fmt=fmt,
            available_now=True,
        )
        query.awaitTermination()
    finally:
        conf.set(PROGRESS_CONF, kept)
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)
