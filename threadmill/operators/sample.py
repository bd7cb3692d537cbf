"""Sampling for domain discovery and extractor routing; score percentiles; topics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import sha256_hex


def seeded_hash(seed: str, id_col: Column) -> Column:
    """Repeatable sample order: hex SHA-256 of seed, ':', id."""
    return sha256_hex(F.concat(F.lit(str(seed)), F.lit(":"), id_col))


def half_up(x: float) -> int:
    """Round half away from zero, for stratum sizes."""
    return int(math.floor(x + 0.5))


def stratified_sample(posts: DataFrame, n: int = 1000, seed: str = "0", topic_col: str = "subreddit") -> DataFrame:
    """Draw the discovery sample: 'top', then 'long', then 'recent', without repeats.

    Quantiles are exact (the value at position ceil(p*N)); each stratum is a bounded
    top-n, and later strata exclude chosen posts by an anti-join. Strata are never
    backfilled, so a short stratum gives fewer rows.
    """
    n_top, n_long = half_up(0.6 * n), half_up(0.3 * n)
    n_recent = max(n - n_top - n_long, 0)
    base = posts.select(
        "id",
        "subreddit",
        F.col(topic_col).alias("_topic"),
        "score",
        "created_utc",
        F.char_length(F.coalesce("body", F.lit(""))).alias("_len"),
        seeded_hash(seed, F.col("id")).alias("_h"),
    )
    # Two scalar cut-offs; the exact discrete percentile keeps one counter per
    # distinct value, not the rows.
    cuts = base.agg(
        F.expr("percentile_disc(0.99) within group (order by score)").alias("q_score"),
        F.expr("percentile_disc(0.75) within group (order by _len)").alias("q_len"),
    ).collect()[0]
    with_cuts = base.withColumns({"q_score": F.lit(cuts["q_score"]), "q_len": F.lit(cuts["q_len"])})
    best = with_cuts.filter(F.col("score") >= F.col("q_score"))
    top = best.orderBy("_h", "subreddit").limit(n_top).select("id", "subreddit", F.lit("top").alias("stratum"))
    rest = with_cuts.join(top.select("id", "subreddit"), ["id", "subreddit"], "left_anti")
    # Only the first n_long ranks of a topic can be chosen; filtering on the rank lets
    # Spark limit each topic before the shuffle, so a topic with most posts is cheap.
    long_pool = (
        rest.filter(F.col("_len") >= F.col("q_len"))
        .withColumn("_topic_rank", F.row_number().over(Window.partitionBy("_topic").orderBy("_h", "subreddit")))
        .filter(F.col("_topic_rank") <= n_long)
    )
    spread = long_pool.orderBy("_topic_rank", F.asc_nulls_first("_topic"), "_h").limit(n_long)
    long = spread.select("id", "subreddit", F.lit("long").alias("stratum"))
    chosen = top.unionByName(long)
    remaining = base.join(chosen.select("id", "subreddit"), ["id", "subreddit"], "left_anti")
    newest = remaining.orderBy(F.desc_nulls_last("created_utc"), "id", "subreddit").limit(n_recent)
    recent = newest.select("id", "subreddit", F.lit("recent").alias("stratum"))
    return chosen.unionByName(recent)


def split_teacher_student(silver: DataFrame, n: int = 5000, seed: str = "0") -> DataFrame:
    """Role 'teacher' for the first ``n`` rows in (seeded hash, subreddit) order.

    The cut-off key is found by a bounded top-n; every row is then labelled by one
    comparison, so no task ever sorts the whole table.
    """
    keyed = silver.select("id", "subreddit", seeded_hash(seed, F.col("id")).alias("_h"))
    last = (
        keyed.select("_h", "subreddit")
        .orderBy("_h", F.asc_nulls_first("subreddit"))
        .limit(n)
        .agg(F.max(F.struct("_h", "subreddit")).alias("m"), F.count(F.lit(1)).alias("k"))
        .collect()[0]
    )
    if last["k"] < n or last["m"] is None:
        role = F.lit("teacher")
    else:
        h, sub = last["m"]["_h"], last["m"]["subreddit"]
        before = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col("subreddit") <= F.lit(sub)))
        role = F.when(before, F.lit("teacher")).otherwise(F.lit("student"))
    return keyed.select("id", "subreddit", role.alias("role"))


def score_percentiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of scores per community, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks, so
    a community with most of the posts costs no more memory than a small one.
    """
    q = F.percentile_approx(F.col("score"), [0.5, 0.9, 0.99], accuracy)
    agg = posts.groupBy("subreddit").agg(F.count("score").alias("n"), q.alias("q"))
    return agg.select(
        "subreddit",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def cluster_topics(posts: DataFrame, k: int = 10, seed: int = 1, num_features: int = 1 << 16) -> DataFrame:
    """Topic ids from a k-means fit on TF-IDF vectors of lower-cased word tokens.

    The fit draws its first centres partition by partition, so the posts are dealt to a
    fixed number of partitions in a fixed order: any session setting gives the same topics.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        KMeans(featuresCol="_tfidf", predictionCol="_topic", k=k, seed=seed),
    ]
    data = posts.select("id", "subreddit", F.coalesce("body", F.lit("")).alias("_text"))
    data = data.repartition(64, "id", "subreddit").sortWithinPartitions("id", "subreddit", "_text")
    model = Pipeline(stages=stages).fit(data)
    return model.transform(data).select("id", "subreddit", F.col("_topic").cast("int").alias("topic"))
