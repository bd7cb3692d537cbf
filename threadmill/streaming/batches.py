"""Streams whose batches build on what earlier ones stored.

Each batch goes into a part of its own of the stored table. A batch that is run again after a
failure sees the same earlier parts and replaces its own, so nothing is lost or repeated.
The stored table is all the state there is: it can outgrow memory, and no watermark drops rows
that come late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from threadmill.operators.messages import decode_messages

BATCH = "batch_id"


def start_batches(
    stream: DataFrame, path: str, checkpoint_path: str, step: Callable[[DataFrame, DataFrame], DataFrame], available_now: bool = True
) -> StreamingQuery:
    """Store ``step(batch, earlier)`` of every batch under ``path``.

    ``earlier`` has the rows stored by the batches before. ``step`` must return the same
    columns for any batch.
    """
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    schema = step(empty, None).schema
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH}=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.schema(stored).parquet(path)
        new = step(batch, earlier.filter(F.col(BATCH) < batch_id).drop(BATCH))
        new.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def first_copies(rows: DataFrame, earlier: DataFrame | None, keys: Sequence[str], time_col: str, delay: int) -> DataFrame:
    """The rows of a batch that repeat neither each other nor an earlier row.

    A row is a repeat if a row with its keys is at most ``delay`` seconds older, or if one
    that was stored ``earlier`` is at most so much newer. Rows without a key or time always stay.
    """
    known = F.lit(True)
    for column in (*keys, time_col):
        known &= F.col(column).isNotNull()
    seconds = F.unix_seconds(F.col(time_col))
    # First one row for each key and stretch of time, so that a key sent over and over is not gathered.
    order = F.struct(F.col(time_col).alias("at"), F.struct(*rows.columns).alias("row"))
    firsts = rows.filter(known).groupBy(*keys, F.floor(seconds / delay).alias("span")).agg(F.min(order).alias("first"))
    by_key = Window.partitionBy(*keys).orderBy("span")
    gap = F.unix_seconds("first.at") - F.lag(F.unix_seconds("first.at")).over(by_key)
    apart = firsts.withColumn("gap", gap).filter(F.coalesce(F.col("gap") > delay, F.lit(True))).select("first.row.*")
    if earlier is not None:
        stored = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys], F.unix_seconds(time_col).alias("_at"))
        same = F.abs(seconds - F.col("_at")) <= delay
        for k in keys:
            same &= F.col(k) == F.col(f"_{k}")
        apart = apart.join(stored, same, "left_anti")
    return apart.unionByName(rows.filter(~known))


def start_dedup(
    rows: DataFrame,
    path: str,
    checkpoint_path: str,
    keys: Sequence[str] = ("id", "subreddit"),
    time_col: str = "ingest_ts",
    delay: int = 86_400,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream's rows to ``path``, without re-polled and re-sent items.

    See :func:`first_copies`. An item that comes late, however late, is kept if it is the first.
    """
    return start_batches(rows, path, checkpoint_path, lambda batch, earlier: first_copies(batch, earlier, keys, time_col, delay), available_now)


def counted_items(messages: DataFrame, earlier: DataFrame | None, delay: int) -> DataFrame:
    """The items of a batch of messages that are new, or that were sent earlier than known.

    Each row has the item (id, subreddit), the hour and kind it counts under, whether it was
    late, and its place in the topic. ``replaces`` is the row that it takes the place of.
    """
    place = ["timestamp", "topic", "partition", "offset"]
    sent = decode_messages(messages, keep=place).filter("id IS NOT NULL AND subreddit IS NOT NULL AND created_utc IS NOT NULL")
    hour = F.floor(F.col("created_utc") / 3600) * 3600
    facts = F.struct(
        *place,
        hour.alias("hour"),
        F.coalesce(F.col("kind") == "comment", F.lit(False)).alias("is_comment"),
        F.coalesce(F.unix_micros("timestamp") > (hour + 3600 + delay) * 1_000_000, F.lit(False)).alias("is_late"),
    )
    items = sent.groupBy("id", "subreddit").agg(F.min(facts).alias("item"))
    if earlier is None:
        return items.withColumn("replaces", F.col("item"))
    known = earlier.groupBy("id", "subreddit").agg(F.min("item").alias("replaces"))
    return items.join(known, ["id", "subreddit"], "left").filter(F.col("replaces").isNull() | (F.col("item") < F.col("replaces")))


def start_activity(messages: DataFrame, path: str, checkpoint_path: str, delay: int = 3600, available_now: bool = True) -> StreamingQuery:
    """Keep hourly counts of new posts and comments, read with :func:`activity`.

    All messages of an item count as one, with the values of the one sent first, whatever
    order they are read in. An item is late if it was sent more than ``delay`` seconds after the
    end of the hour in which it was written; it counts in that hour all the same.
    """
    return start_batches(messages, path, checkpoint_path, lambda batch, earlier: counted_items(batch, earlier, delay), available_now)


def activity(counted: DataFrame) -> DataFrame:
    """Posts, comments and late items by community and hour, from the rows stored so far.

    A row adds its item and takes back the one it replaces, so nothing is counted twice.
    """
    rows = counted.select("subreddit", "item.*", F.lit(1).alias("n"))
    rows = rows.unionByName(counted.filter("replaces IS NOT NULL").select("subreddit", "replaces.*", F.lit(-1).alias("n")))
    count = lambda flag, name: F.sum(F.when(flag, F.col("n")).otherwise(0)).alias(name)
    hours = rows.groupBy("subreddit", F.timestamp_seconds("hour").alias("hour_start"))
    counts = hours.agg(count(~F.col("is_comment"), "n_posts"), count(F.col("is_comment"), "n_comments"), count(F.col("is_late"), "n_late"))
    return counts.filter("n_posts + n_comments > 0")
