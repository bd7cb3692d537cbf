"""Claims that follow new polls: update the claim tables without building them again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.changes import changes_of, differing_keys, with_changes
from threadmill.operators.claims import aggregate_claims
from threadmill.operators.clean import ITEM_KEY
from threadmill.operators.messages import decode_messages
from threadmill.operators.silver import build_silver, silver_changes
from threadmill.plans.extraction import ClaimGraphInputs
from threadmill.plans.ingestion import dump_lines_to_bronze
from threadmill.session import cut_lineage, read_table, session_salt, workspace

TRIPLE = ("head", "rel", "tail")
# When and how a row was loaded, which no claim depends on.
LOADING = ("ingest_ts", "ingest_source", "pipeline_version", "schema_version", "created_date")


class StoredTable:
    """A table under ``path`` with the changes made to it since (see ``operators.changes``)."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path, key

    def create(self, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.path}/rows")
        stored = self.spark.read.parquet(f"{self.path}/rows").limit(0)
        changes_of(stored.select(*self.key), stored, self.key, 0).write.parquet(f"{self.path}/changes")

    def read(self) -> DataFrame:
        return with_changes(self.spark.read.parquet(f"{self.path}/rows"), self.spark.read.parquet(f"{self.path}/changes"), self.key)

    def change(self, keys: DataFrame, rows: DataFrame) -> None:
        """Give ``keys`` their new ``rows``. Without keys nothing is written."""
        changes = self.spark.read.parquet(f"{self.path}/changes")
        run = (changes.agg(F.max("run")).first()[0] or 0) + 1
        if not keys.isEmpty():
            cut_lineage(changes_of(keys, rows, self.key, run), "changes").write.mode("append").parquet(f"{self.path}/changes")


class ClaimStore:
    """Silver, claims_extracted and claim_aggregates, kept in step under one folder.

    The folder starts with the tables of the dump load alone.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, path: str, salt: str | None = None):
        self.spark, self.tables_dir, self.salt = spark, tables_dir, session_salt(spark, salt)
        self.silver = StoredTable(spark, f"{path}/silver", ITEM_KEY)
        self.claims = StoredTable(spark, f"{path}/claims_extracted", ["source_post_id"])
        self.aggregates = StoredTable(spark, f"{path}/claim_aggregates", TRIPLE)
        self.profiles = read_table(spark, tables_dir, "lang_profiles")
        self.dump = dump_lines_to_bronze(spark, tables_dir)

    def create(self) -> None:
        self.silver.create(build_silver(self.dump, self.profiles, self.salt)[0])
        self.claims.create(self.claims_of(self.silver.read()))
        self.aggregates.create(aggregate_claims(self.claims.read()))

    def claims_of(self, silver: DataFrame) -> DataFrame:
        return ClaimGraphInputs(self.spark, self.tables_dir, self.salt, silver).claims()

    def refresh(self, polled: DataFrame) -> DataFrame:
        """Take in polled bronze rows; return the relations whose aggregates changed.

        Claims are made again only for posts whose silver row changed in what claims depend
        on, and aggregates only for relations that these claims state or stated. Silver is
        changed last: a run that fails before is made up for by the next one.
        """
        changes = cut_lineage(silver_changes(self.dump, polled, self.profiles, self.salt), "silver-changes")
        after = changes.filter("item IS NOT NULL").select("item.*")
        before = self.silver.read().join(changes.select(*ITEM_KEY), list(ITEM_KEY), "left_semi")
        changed = cut_lineage(differing_keys(before, after, ITEM_KEY), "changed-items")
        posts = cut_lineage(differing_keys(before, after, ITEM_KEY, LOADING).select(F.col("id").alias("source_post_id")).distinct(), "changed-posts")

        merged = self.silver.read().join(changed, list(ITEM_KEY), "left_anti").unionByName(after.join(changed, list(ITEM_KEY), "left_semi"))
        silver = cut_lineage(merged.join(posts.select(F.col("source_post_id").alias("id")), "id", "left_semi"), "silver-of-posts")
        new = cut_lineage(self.claims_of(silver), "new-claims")
        old = cut_lineage(self.claims.read().join(posts, "source_post_id", "left_semi"), "old-claims")
        stated = old.unionByName(new).select(F.col("head_entity_id").alias("head"), F.col("rel_type").alias("rel"), F.col("tail_entity_id").alias("tail"))
        touched = cut_lineage(stated.distinct(), "touched-relations")
        self.claims.change(cut_lineage(differing_keys(old, new, ["source_post_id"]), "changed-claims"), new)

        claims = self.claims.read().withColumnsRenamed({"head_entity_id": "head", "rel_type": "rel", "tail_entity_id": "tail"})
        counted = aggregate_claims(claims.join(touched, list(TRIPLE), "left_semi").withColumnsRenamed({"rel": "rel_type"}), head="head", tail="tail")
        now = cut_lineage(counted, "new-aggregates")
        then = cut_lineage(self.aggregates.read().join(touched, list(TRIPLE), "left_semi"), "old-aggregates")
        moved = cut_lineage(differing_keys(then, now, TRIPLE), "changed-relations")
        self.aggregates.change(moved, now)
        self.silver.change(changed, after)

        columns = ["n_supports", "n_contests", "status"]
        sides = [rows.select(*TRIPLE, *[F.col(c).alias(f"{c}_{side}") for c in columns]) for rows, side in ((then, "before"), (now, "after"))]
        report = moved.join(sides[0], list(TRIPLE), "left").join(sides[1], list(TRIPLE), "left")
        return report.select(*TRIPLE, *[f"{c}_{side}" for c in columns for side in ("before", "after")])


def refresh_claims(spark: SparkSession, tables_dir: str, store_path: str | None = None, salt: str | None = None) -> DataFrame:
    """Bring the claims of the dump load up to date with all polled messages.

    Returns every relation whose counts or status changed. ``store_path`` names the folder
    of an earlier run, whose tables are brought up to date; without it, they are built from
    the dump load in a new folder first.
    """
    store = ClaimStore(spark, tables_dir, store_path or workspace(spark, "claim-store"), salt)
    if store_path is None:
        store.create()
    return store.refresh(decode_messages(read_table(spark, tables_dir, "messages")))
