"""API poll results: items to bronze rows, newest items per community, poll counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.ingest import stamp_ingest
from threadmill.schemas import API_SOURCE, BRONZE_COLUMNS, PIPELINE_VERSION


def api_kind() -> "F.Column":
    """'comment' for the comment tag t1; any other or missing tag is a post."""
    return F.when(F.col("kind") == "t1", F.lit("comment")).otherwise(F.lit("post"))


def normalize_api_items(
    items: DataFrame,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
    ingest_source: str = API_SOURCE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map API items to bronze rows, with the columns ``keep`` of the items behind them.

    The author is flattened null-safely, created_utc is truncated toward zero, and
    posts get null body and parent_id. selftext is kept for comments.
    """
    kind = api_kind()
    is_post = kind == "post"
    mapped = items.select(
        F.col("id").cast("string").alias("id"),
        F.col("subreddit").cast("string").alias("subreddit"),
        F.col("author.name").cast("string").alias("author"),
        F.col("title").cast("string").alias("title"),
        F.col("selftext").cast("string").alias("selftext"),
        F.when(is_post, F.lit(None).cast("string")).otherwise(F.col("body")).alias("body"),
        F.col("created_utc").try_cast("bigint").alias("created_utc"),
        F.col("score").try_cast("int").alias("score"),
        F.col("is_self").cast("boolean").alias("is_self"),
        F.when(is_post, F.lit(None).cast("string")).otherwise(F.col("parent_id")).alias("parent_id"),
        F.col("permalink").cast("string").alias("permalink"),
        F.col("url").cast("string").alias("url"),
        kind.alias("kind"),
        F.col("over_18").cast("boolean").alias("over_18"),
        *keep,
    )
    return stamp_ingest(mapped, ingest_source, pipeline_version, ingest_ts).select(*BRONZE_COLUMNS, *keep)


def newest_items(
    items: DataFrame, limit: int = 100, communities: Sequence[str] | None = None
) -> DataFrame:
    """The newest ``limit`` items per community, as one poll would return them.

    Each id first keeps its latest poll (ties to the larger score), as ``min`` of an
    ordering struct per id: aggregated partially before the shuffle, so an id polled
    very often costs one row per map task. Ranking uses a filter on row_number, which
    Spark plans as a per-group limit applied before the shuffle, so a community
    holding most items sends at most ``limit`` rows per task.
    """
    if communities is not None:
        items = items.filter(F.col("subreddit").isin(list(communities)))
    order = F.struct(
        F.col("polled_at").isNull().alias("_pn"),
        (-F.unix_micros(F.col("polled_at"))).alias("_p"),
        F.col("score").isNull().alias("_sn"),
        (-F.col("score").cast("bigint")).alias("_s"),
        F.struct("subreddit", "created_utc", "kind", "score").alias("_row"),
    )
    latest = items.groupBy("id").agg(F.min(order).alias("_b"))
    one = latest.select(
        F.col("_b._row.subreddit").alias("subreddit"),
        "id",
        F.col("_b._row.created_utc").alias("_created"),
        F.when(F.col("_b._row.kind") == "t1", F.lit("comment")).otherwise(F.lit("post")).alias("kind"),
        F.col("_b._row.score").alias("score"),
    )
    # Ranked by the creation time as polled (with its fraction); output truncated.
    order = Window.partitionBy("subreddit").orderBy(F.desc_nulls_last("_created"), F.asc("id"))
    ranked = one.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select(
        "subreddit",
        F.col("rank").cast("int"),
        "id",
        F.col("_created").try_cast("bigint").alias("created_utc"),
        "kind",
        "score",
    )


def items_per_poll(items: DataFrame) -> DataFrame:
    """Items per (subreddit, polled_at), split into posts and comments."""
    is_comment = F.col("kind") == "t1"
    return items.groupBy("subreddit", "polled_at").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(~F.coalesce(is_comment, F.lit(False))).alias("n_posts"),
        F.count_if(F.coalesce(is_comment, F.lit(False))).alias("n_comments"),
    )
