"""Evaluation: set agreement metrics, graph quality shares, review samples, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import sha256_hex, trim_ws


def set_metrics(predicted: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 of the distinct ``keys`` of two tables, in one row.

    A full outer join on the keys marks each item as predicted, true or both; the
    counts come from one aggregation. Ratios are null when their denominator is 0.
    """
    p = predicted.select(*keys).distinct().withColumn("_p", F.lit(True))
    t = truth.select(*keys).distinct().withColumn("_t", F.lit(True))
    both = p.join(t, list(keys), "full_outer")
    counts = both.agg(
        F.count_if(F.col("_p").isNotNull()).alias("n_predicted"),
        F.count_if(F.col("_t").isNotNull()).alias("n_truth"),
        F.count_if(F.col("_p").isNotNull() & F.col("_t").isNotNull()).alias("tp"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("n_predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("n_truth"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return counts.select(
        "n_predicted",
        "n_truth",
        "tp",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def share(condition: Column) -> Column:
    """Share of rows meeting ``condition`` (null over no rows)."""
    return F.try_divide(F.count_if(condition).cast("double"), F.count(F.lit(1)))


def metric_rows(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """One aggregation of named metrics over ``df``, returned as (metric, value) rows."""
    agg = df.agg(*[v.alias(k) for k, v in metrics.items()])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in metrics])).alias("m")
    ).select("m.metric", "m.value")


def hash_sample(df: DataFrame, key: Column, n: int, seed: str, sample: str) -> DataFrame:
    """The first ``n`` distinct keys in SHA-256 order of seed, ':', key, numbered from 1.

    Ordering by a keyed hash instead of a random number makes the sample
    repeatable. Only the ``n`` keys drawn are put in order together.
    """
    keys = df.select(key.cast("string").alias("item_key")).distinct()
    ordered = keys.withColumn("_h", sha256_hex(F.concat(F.lit(seed), F.lit(":"), F.col("item_key"))))
    drawn = ordered.orderBy("_h", "item_key").limit(n)
    picked = drawn.withColumn("position", F.row_number().over(Window.orderBy("_h", "item_key")))
    return picked.select(F.lit(sample).alias("sample"), "item_key", F.col("position").cast("int"))


def review_precision(verdicts: DataFrame, current: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Precision of each sample's current items by the reviewers' latest verdicts.

    ``verdicts``: sample, item_key, key (names the item in ``current``), reviewer, verdict,
    judged_at. ``current``: sample, key. A reviewer's latest verdict on an item counts; of
    several at one time, 'wrong' comes before 'correct' and that before anything else. An
    item is correct when more reviewers call it correct than wrong. Items no longer current
    are counted as stale. Every sample gets a row.
    """
    said = F.lower(trim_ws(F.col("verdict")))
    rank = F.when(said == "wrong", 2).when(said == "correct", 1).otherwise(0)
    latest = verdicts.groupBy("sample", "item_key", "key", "reviewer").agg(F.max(F.struct("judged_at", rank.alias("rank"))).alias("last"))
    items = latest.groupBy("sample", "item_key", "key").agg(
        F.count_if(F.col("last.rank") == 1).alias("correct"), F.count_if(F.col("last.rank") == 2).alias("wrong")
    )
    known = current.select("sample", "key").distinct().withColumn("current", F.lit(True))
    marked = items.join(known, ["sample", "key"], "left")
    judged = F.col("current") & (F.col("correct") + F.col("wrong") > 0)
    counts = marked.groupBy("sample").agg(
        F.count_if(judged).alias("n_judged"),
        F.count_if(judged & (F.col("correct") > F.col("wrong"))).alias("n_correct"),
        F.count_if(judged & (F.col("correct") == F.col("wrong"))).alias("n_disputed"),
        F.count_if(F.col("current").isNull()).alias("n_stale"),
    )
    rows = verdicts.sparkSession.createDataFrame([(s,) for s in samples], "sample string").join(counts, "sample", "left").fillna(0)
    precision = F.try_divide(F.col("n_correct").cast("double"), F.col("n_judged"))
    return rows.select("sample", "n_judged", "n_correct", "n_disputed", precision.alias("precision"), "n_stale")
