"""Discovery jobs: samples, routing, score percentiles, topics, the domain summary."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.operators import domain, models, sample
from threadmill.plans.cleaning import materialized_silver, silver_posts
from threadmill.plans.extraction import ClaimGraphInputs
from threadmill.session import cut_lineage, read_table, workspace


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: str = "0", topic_col: str = "subreddit"):
    """The domain-discovery sample of silver posts."""
    return sample.stratified_sample(silver_posts(ClaimGraphInputs(spark, tables_dir).silver), n, seed, topic_col)


def split_teacher_student(spark: SparkSession, tables_dir: str, n: int = 5000, seed: str = "0") -> DataFrame:
    """Teacher or student role of every silver row."""
    return sample.split_teacher_student(ClaimGraphInputs(spark, tables_dir).silver, n, seed)


def score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score percentiles of silver posts per community."""
    return sample.score_percentiles(silver_posts(ClaimGraphInputs(spark, tables_dir).silver))


def cluster_topics(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Topic id of every silver post from k-means on TF-IDF vectors."""
    return sample.cluster_topics(silver_posts(ClaimGraphInputs(spark, tables_dir).silver), k, seed)


def summarize_domain(spark: SparkSession, tables_dir: str, min_support: int = 3) -> DataFrame:
    """Candidate entity classes and relation patterns of the teacher's triples."""
    return domain.summarize_domain(read_table(spark, tables_dir, "teacher_triples"), min_support)


def draft_domain_schema(spark: SparkSession, tables_dir: str, version: str = "v4", drafts_path: str | None = None, min_support: int = 3) -> DataFrame:
    """Draft the next version of the domain schema for review.

    The draft is also written as one JSON document, in a folder named by its version under
    ``drafts_path``. A version that is already there is never overwritten: the job fails.
    """
    tables = [read_table(spark, tables_dir, name) for name in ("entity_types", "relation_types")]
    draft = domain.draft_schema(summarize_domain(spark, tables_dir, min_support), *tables, materialized_silver(spark, tables_dir), version)
    draft = cut_lineage(draft, "schema-draft")
    domain.schema_document(draft).write.mode("errorifexists").text(f"{drafts_path or workspace(spark, 'schema-drafts')}/{version}")
    return draft


class PolarityModel:
    """A small lexicon model: mean cue polarity and cue count of each text.

    It stands for any caller model (a classifier, an embedder): built once per
    worker by its loader, then called on pandas batches.
    """

    def __init__(self, lexicon: dict[str, float]):
        import re

        self.lexicon = lexicon
        self.token = re.compile(r"[^\W_]+(?:'[^\W_]+)*")

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        scores, hits = [], []
        for text in batch.iloc[:, 0]:
            words = self.token.findall((text or "").lower())
            vals = [self.lexicon[w] for w in words if w in self.lexicon]
            hits.append(len(vals))
            scores.append(sum(vals) / len(vals) if vals else 0.0)
        return pd.DataFrame({"polarity": scores, "n_cues": hits})


def apply_model(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    """Score every silver item's text with a lexicon model, once per distinct text."""
    cues = read_table(spark, tables_dir, "word_cues").filter(F.col("role").isin("positive", "negative"))
    lexicon = {r["cue"].lower(): float(r["weight"]) for r in cues.select("cue", "weight").distinct().collect() if r["weight"] is not None}

    def load():
        return PolarityModel(lexicon)

    load.cache_key = ("polarity", tuple(sorted(lexicon.items())))
    silver = ClaimGraphInputs(spark, tables_dir).silver.select("id", "subreddit", "body")
    out = T.StructType([T.StructField("polarity", T.DoubleType()), T.StructField("n_cues", T.LongType())])
    return models.apply_model(silver, ["body"], load, out, batch_size).select("id", "subreddit", "polarity", "n_cues")


# Expected-result SQL (DuckDB) of summarize_domain with its default parameters.
DOMAIN_SUMMARY_SQL = """
WITH t AS (
  SELECT trim(head) AS head, trim(head_type) AS head_type, trim(rel_type) AS rel_type,
         trim(tail) AS tail, trim(tail_type) AS tail_type FROM teacher_triples),
m AS (SELECT head AS ename, head_type AS etype FROM t UNION ALL SELECT tail, tail_type FROM t),
nc AS (SELECT etype, ename, count(*) AS cnt FROM m GROUP BY ALL),
types AS (
  SELECT etype, sum(cnt) AS support, list(ename ORDER BY cnt DESC, ename)[1:5] AS examples
  FROM nc GROUP BY etype HAVING sum(cnt) >= 3),
ex AS (SELECT rel_type, head_type, tail_type, concat_ws(' ', head, rel_type, tail) AS ex FROM t),
ec AS (SELECT rel_type, head_type, tail_type, ex, count(*) AS cnt FROM ex GROUP BY ALL),
rels AS (
  SELECT rel_type, head_type, tail_type, sum(cnt) AS support, list(ex ORDER BY cnt DESC, ex)[1:3] AS examples
  FROM ec GROUP BY ALL HAVING sum(cnt) >= 3)
SELECT 'entity_type' AS kind, etype AS name, CAST(NULL AS VARCHAR) AS head_type, CAST(NULL AS VARCHAR) AS tail_type,
       CAST(support AS BIGINT) AS support, examples FROM types
UNION ALL
SELECT 'relation_type', rel_type, head_type, tail_type, CAST(support AS BIGINT), examples FROM rels
"""
