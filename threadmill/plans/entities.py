"""Entity jobs: name vectors, alias clusters, anchors, entity tables, enriched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.vectors import embed_text
from threadmill.operators import entities as ent
from threadmill.operators import importance
from threadmill.plans.extraction import ClaimGraphInputs
from threadmill.plans.registry import session_table
from threadmill.session import read_table, workspace


class EntityRun(ClaimGraphInputs):
    """Extraction inputs plus the entity tables, each materialized once per run."""

    def __init__(self, spark: SparkSession, tables_dir: str, salt: str | None = None, eps: float = 0.35):
        super().__init__(spark, tables_dir, salt)
        self.eps = eps
        self._entities: DataFrame | None = None
        self._clusters: DataFrame | None = None

    @property
    def entities(self) -> DataFrame:
        if self._entities is None:
            self._entities = session_table(
                self.spark, self.key("entities"), lambda: ent.mention_entities(self.mention_rows), "entities"
            )
        return self._entities

    def clusters(self, exact: bool = True) -> DataFrame:
        if not exact:
            return ent.cluster_aliases(self.entities, self.eps, exact=False)
        if self._clusters is None:
            self._clusters = session_table(
                self.spark, self.key("clusters", self.eps), lambda: ent.cluster_aliases(self.entities, self.eps), "clusters"
            )
        return self._clusters

    def anchors(self, lang: str = "en") -> DataFrame:
        return ent.anchor_entities(self.entities, self.table("kb_labels"), lang)

    def entities_extracted(self) -> DataFrame:
        posts = ent.entity_posts(self.mention_rows)
        out = (
            self.clusters()
            .join(self.anchors().select("entity_id", "wikidata_qid"), "entity_id", "left")
            .join(self.entities.select("entity_id", F.col("vector").alias("embedding_384")), "entity_id")
            .join(posts, "entity_id", "left")
        )
        return out.select(
            "entity_id",
            "canonical_id",
            "type",
            "name",
            "wikidata_qid",
            "embedding_384",
            F.coalesce(F.col("post_ids"), F.array().cast("array<string>")).alias("post_ids"),
        )

    def repointed_claims(self) -> DataFrame:
        return ent.repoint_claims(self.claim_rows, self.clusters())


def name_embeddings(spark: SparkSession, tables_dir: str, dim: int = 384) -> DataFrame:
    """Trigram vectors of the distinct gazetteer names."""
    names = read_table(spark, tables_dir, "gazetteer").select("name").distinct()
    return names.select("name", embed_text(F.col("name"), dim).alias("embedding"))


def posts_enriched(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The posts_enriched table: clean text, language, parent, score and text vector."""
    silver = ClaimGraphInputs(spark, tables_dir).silver
    out = silver.select(
        F.col("id").alias("post_id"),
        "subreddit",
        "body",
        "lang",
        "parent_id",
        "score",
        embed_text(F.col("body"), 384).alias("embedding_384"),
    )
    path = path or workspace(spark, "posts_enriched")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_aliases(spark: SparkSession, tables_dir: str, eps: float = 0.35) -> DataFrame:
    """Exact density clusters of entity names within each type, with canonical ids."""
    return EntityRun(spark, tables_dir, eps=eps).clusters()


def cluster_aliases_approx(spark: SparkSession, tables_dir: str, eps: float = 0.35) -> DataFrame:
    """Density clusters from LSH candidate pairs: may miss neighbours, never invents them."""
    return EntityRun(spark, tables_dir, eps=eps).clusters(exact=False).drop("is_core")


def anchor_entities(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Knowledge-base anchors of the mentioned entities."""
    return EntityRun(spark, tables_dir).anchors(lang)


def build_entities(spark: SparkSession, tables_dir: str, eps: float = 0.35) -> DataFrame:
    """One row per canonical entity with members, mentioning posts and mention count."""
    run = EntityRun(spark, tables_dir, eps=eps)
    return ent.build_entities(run.clusters(), run.mentions())


def entity_canonicalization(
    spark: SparkSession, tables_dir: str, entities_path: str | None = None, claims_path: str | None = None
) -> DataFrame:
    """Write entities_extracted and the claims repointed at canonical ids."""
    run = EntityRun(spark, tables_dir)
    entities_path = entities_path or workspace(spark, "entities_extracted")
    claims_path = claims_path or workspace(spark, "claims_repointed")
    run.entities_extracted().write.mode("overwrite").parquet(entities_path)
    run.repointed_claims().write.mode("overwrite").parquet(claims_path)
    return spark.read.parquet(entities_path)


def entity_importance(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """How central each canonical entity is in the claim graph."""
    return importance.entity_importance(EntityRun(spark, tables_dir).repointed_claims(), damping)
