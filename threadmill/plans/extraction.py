"""Extraction jobs: silver to mentions, candidate triples and attributed claims."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import claims as claim_ops
from threadmill.operators import extract
from threadmill.plans.cleaning import materialized_silver
from threadmill.plans.registry import folder_fingerprint, remember, session_table
from threadmill.session import cut_lineage, read_table, session_salt, workspace


class ClaimGraphInputs:
    """The tables of one extraction run, each built once and shared by later steps.

    Silver is written and read back (see ``materialized_silver``), so every branch
    of the plan scans one table instead of rebuilding silver from bronze. A caller may
    give another stored silver table instead, whose mentions and claims are then its own.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, salt: str | None = None, silver: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.salt = salt
        self._own = silver is not None
        self._silver = silver
        self._mentions: DataFrame | None = None
        self._claims: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return cut_lineage(build(), name) if self._own else session_table(self.spark, self.key(name), build, name)

    def key(self, *parts) -> tuple:
        """Registry key of a table derived from this run's inputs."""
        return (folder_fingerprint(self.spark, self.tables_dir), session_salt(self.spark, self.salt)) + parts

    @property
    def silver(self) -> DataFrame:
        if self._silver is None:
            self._silver = materialized_silver(self.spark, self.tables_dir, self.salt)
        return self._silver

    @property
    def mention_rows(self) -> DataFrame:
        """Mentions with their sentence and end offset, as a table of the session."""
        if self._mentions is None:
            build = lambda: extract.extract_mentions(
                self.silver, self.table("gazetteer"), keep_sentence=True, word_cues=self.table("word_cues")
            )
            self._mentions = self._table("mentions", build)
        return self._mentions

    def mentions(self, keep_sentence: bool = False) -> DataFrame:
        m = self.mention_rows
        return m if keep_sentence else m.select("id", "subreddit", "sentence_no", "start", "surface", "name", "type")

    def cooccurrences(self) -> DataFrame:
        return extract.extract_cooccurrences(self.mentions(keep_sentence=True), self.table("word_cues"))

    def domain_checked(self) -> DataFrame:
        return extract.filter_by_domain(self.cooccurrences(), self.table("relation_types"))

    def scored(self, checked: DataFrame | None = None, weight: float = 1.0) -> DataFrame:
        checked = self.domain_checked() if checked is None else checked
        return extract.score_confidence(checked.filter("in_domain"), weight)

    def teacher(self, boost: float = 0.1) -> DataFrame:
        return extract.teacher_triples_in_domain(
            self.table("teacher_triples"), self.table("gazetteer"), self.table("relation_types"), boost
        )

    def merged(self, scored: DataFrame | None = None, boost: float = 0.1) -> DataFrame:
        scored = self.scored() if scored is None else scored
        return extract.merge_extractions(self.teacher(boost), scored.drop("subreddit"))

    def claims(self, merged: DataFrame | None = None) -> DataFrame:
        merged = self.merged() if merged is None else merged
        return extract.reify_claims(merged, self.silver, self.table("word_cues"))

    @property
    def claim_rows(self) -> DataFrame:
        """The claims as a table of the session."""
        if self._claims is None:
            self._claims = self._table("claims", self.claims)
        return self._claims


def entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed gazetteer mentions in every silver sentence."""
    return ClaimGraphInputs(spark, tables_dir).mentions()


def cooccurrence_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate triples from mentions joined by a relation cue in one sentence."""
    return ClaimGraphInputs(spark, tables_dir).cooccurrences()


def domain_filtered_triples(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Candidate triples flagged in or out of the domain schema.

    Those outside are appended to ``rejects_path``, by default a new folder.
    """
    checked = ClaimGraphInputs(spark, tables_dir).domain_checked()
    written = cut_lineage(checked, "triples")
    written.filter(~F.col("in_domain")).write.mode("append").parquet(rejects_path or workspace(spark, "rejected-triples"))
    return written


def scored_triples(spark: SparkSession, tables_dir: str, weight: float = 1.0) -> DataFrame:
    """In-domain candidate triples with their confidence."""
    return ClaimGraphInputs(spark, tables_dir).scored(weight=weight)


def merged_triples(spark: SparkSession, tables_dir: str, boost: float = 0.1) -> DataFrame:
    """Teacher and student triples merged per (post, head, relation, tail)."""
    return ClaimGraphInputs(spark, tables_dir).merged(boost=boost)


def claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed claims, one per merged triple whose post is in silver."""
    return ClaimGraphInputs(spark, tables_dir).claim_rows


def claim_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every claim."""
    return claims(spark, tables_dir).select("claim_id", "sentiment")


def claim_stance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance of every claim."""
    return claims(spark, tables_dir).select("claim_id", "stance")


def silver_to_claims(
    spark: SparkSession, tables_dir: str, claims_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """The whole extraction job: write claims_extracted and the out-of-domain rejects."""
    inputs = ClaimGraphInputs(spark, tables_dir)
    run = workspace(spark, "extraction")
    checked_path = f"{run}/candidates"
    inputs.domain_checked().write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.filter(~F.col("in_domain")).write.mode("overwrite").parquet(rejects_path or f"{run}/rejected_triples")
    out = inputs.claims(inputs.merged(inputs.scored(checked)))
    claims_path = claims_path or f"{run}/claims_extracted"
    out.write.mode("overwrite").parquet(claims_path)
    remember(spark, inputs.key("claims"), claims_path)
    return spark.read.parquet(claims_path)


def claim_aggregates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Support and contest counts with a status per (head, rel, tail); written as a table."""
    aggregates = claim_ops.aggregate_claims(ClaimGraphInputs(spark, tables_dir).claim_rows)
    path = path or workspace(spark, "claim_aggregates")
    aggregates.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_consensus(spark: SparkSession, tables_dir: str, entity: str | None = None, rel: str | None = None, k: int = 10):
    """Top consensus claims about one entity."""
    return claim_ops.top_consensus(claim_aggregates(spark, tables_dir), entity, rel, k)


def most_contested(spark: SparkSession, tables_dir: str, entity_type: str = "Creature", k: int = 10):
    """Entities of one type ranked by contested relations."""
    return claim_ops.most_contested(claim_aggregates(spark, tables_dir), entity_type, k)


def top_upvoted(spark: SparkSession, tables_dir: str, entity_type: str = "Creature", k: int = 10):
    """Claims about one entity type ranked by total source-post score."""
    return claim_ops.top_upvoted(ClaimGraphInputs(spark, tables_dir).claim_rows, entity_type, k)
