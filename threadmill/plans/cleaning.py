"""Cleaning jobs: bronze (one dump load and one topic drain) to silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import clean, silver as silver_ops
from threadmill.plans.ingestion import bronze_from_tables, dump_lines_to_bronze
from threadmill.operators.messages import decode_messages
from threadmill.schemas import PIPELINE_VERSION, SCHEMA_VERSION, SILVER_SCHEMA
from threadmill.plans.registry import folder_fingerprint, remember, session_table
from threadmill.session import cut_lineage, read_table, session_salt, workspace


def validated_bronze(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every bronze row with the list of validation rules it fails.

    Rows that fail one are appended to the quarantine table, by default a new folder.
    """
    checked = cut_lineage(clean.with_reasons(bronze_from_tables(spark, tables_dir)), "checked-bronze")
    checked.filter(F.size("reasons") > 0).write.mode("append").parquet(quarantine_path or workspace(spark, "quarantine"))
    return checked


def deduplicated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving bronze row per (id, subreddit) among the valid rows."""
    valid, _ = clean.enforce_schema(bronze_from_tables(spark, tables_dir))
    return clean.dedup_items(valid)


def bronze_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of the bronze quality rules."""
    return clean.check_quality(bronze_from_tables(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str, salt: str | None) -> DataFrame:
    return clean.cleaned_items(deduplicated_items(spark, tables_dir), session_salt(spark, salt))


def item_languages(
    spark: SparkSession,
    tables_dir: str,
    keep: Sequence[str] = clean.DEFAULT_KEEP_LANGS,
    salt: str | None = None,
) -> DataFrame:
    """Language label of each deduplicated item and whether it is kept."""
    profiles = read_table(spark, tables_dir, "lang_profiles")
    labelled = clean.detect_language(_cleaned(spark, tables_dir, salt), profiles, keep)
    return labelled.select("id", "subreddit", "lang", "kept")


def author_digests(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Salted author digests of the deduplicated items."""
    items = clean.pseudonymize_authors(deduplicated_items(spark, tables_dir), session_salt(spark, salt))
    return items.select("id", "subreddit", "author_hash")


def masked_mentions(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Texts and links of the deduplicated items with u/name mentions masked."""
    items = clean.pseudonymize_mentions(deduplicated_items(spark, tables_dir), session_salt(spark, salt))
    return items.select("id", "subreddit", "title", "selftext", "body", "url", "permalink")


def normalized_texts(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Clean body and masked raw text of the deduplicated items."""
    return _cleaned(spark, tables_dir, salt).select("id", "subreddit", "body", "body_raw")


def drop_reasons(
    spark: SparkSession, tables_dir: str, min_score: int = 1, min_chars: int = 10, salt: str | None = None
) -> DataFrame:
    """Why each deduplicated item would leave silver (null when it stays)."""
    items = _cleaned(spark, tables_dir, salt)
    return items.select("id", "subreddit", clean.drop_reason(min_score, min_chars).alias("reason"))


def silver_from_tables(
    spark: SparkSession,
    tables_dir: str,
    salt: str | None = None,
    keep: Sequence[str] = clean.DEFAULT_KEEP_LANGS,
    pipeline_version: str = PIPELINE_VERSION,
    schema_version: str = SCHEMA_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """(silver, rejected) built from the stored dump lines, topic and word profiles."""
    profiles = read_table(spark, tables_dir, "lang_profiles")
    return silver_ops.build_silver(
        bronze_from_tables(spark, tables_dir),
        profiles,
        session_salt(spark, salt),
        keep,
        pipeline_version=pipeline_version,
        schema_version=schema_version,
    )


def write_silver(silver: DataFrame, path: str) -> None:
    """Write silver partitioned by community, rebalanced so a hot community is split."""
    silver.hint("rebalance", "subreddit").write.mode("overwrite").partitionBy("subreddit").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver read back with its schema (community names stay strings)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*[f.name for f in SILVER_SCHEMA.fields])


def _silver_key(spark: SparkSession, tables_dir: str, salt: str | None, keep, pipeline_version, schema_version):
    return ("silver", folder_fingerprint(spark, tables_dir), session_salt(spark, salt), tuple(keep), pipeline_version, schema_version)


def materialized_silver(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Silver as a written table, built once per session and input folder.

    Gold jobs branch silver many ways; reading a written table cuts the lineage, so
    each branch scans the table instead of rebuilding it, and later jobs of the
    session read the same table. It is written as it comes: those jobs read all
    communities, so items are neither shuffled nor sorted by them.
    """
    key = _silver_key(spark, tables_dir, salt, clean.DEFAULT_KEEP_LANGS, PIPELINE_VERSION, SCHEMA_VERSION)
    return session_table(spark, key, lambda: silver_from_tables(spark, tables_dir, salt)[0], "silver", read=read_silver)


def bronze_to_silver(
    spark: SparkSession,
    tables_dir: str,
    silver_path: str | None = None,
    quarantine_path: str | None = None,
    salt: str | None = None,
    keep: Sequence[str] = clean.DEFAULT_KEEP_LANGS,
    pipeline_version: str = PIPELINE_VERSION,
    schema_version: str = SCHEMA_VERSION,
) -> DataFrame:
    """Build silver, write it partitioned by community, quarantine invalid rows.

    Rejected bronze rows go with their reasons to the quarantine folder. Returns
    silver as written.
    """
    silver, rejected = silver_from_tables(spark, tables_dir, salt, keep, pipeline_version, schema_version)
    silver_path = silver_path or workspace(spark, "silver")
    quarantine_path = quarantine_path or workspace(spark, "quarantine")
    rejected.write.mode("append").parquet(quarantine_path)
    write_silver(silver, silver_path)
    remember(spark, _silver_key(spark, tables_dir, salt, keep, pipeline_version, schema_version), silver_path)
    return read_silver(spark, silver_path)


def silver_upsert(
    spark: SparkSession,
    tables_dir: str,
    salt: str | None = None,
    silver_path: str | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Merge the topic's rows into the silver of the dump load on (id, subreddit).

    ``silver_path`` names that silver; without it, it is built first. Its files are left
    alone: the touched keys go to a table of changes, merged whenever silver is read.
    """
    salt = session_salt(spark, salt)
    profiles = read_table(spark, tables_dir, "lang_profiles")
    old_bronze = dump_lines_to_bronze(spark, tables_dir)
    new_bronze = decode_messages(read_table(spark, tables_dir, "messages"))
    if silver_path is None:
        silver_path = workspace(spark, "silver")
        write_silver(silver_ops.build_silver(old_bronze, profiles, salt)[0], silver_path)
    changes_path = changes_path or workspace(spark, "silver-changes")
    silver_ops.silver_changes(old_bronze, new_bronze, profiles, salt).write.parquet(changes_path)
    return read_changed_silver(spark, silver_path, [changes_path])


def read_changed_silver(spark: SparkSession, silver_path: str, changes_paths: Sequence[str]) -> DataFrame:
    """Silver with its tables of changes merged in, oldest first."""
    silver = read_silver(spark, silver_path)
    for path in changes_paths:
        silver = silver_ops.merge_changes(silver, spark.read.parquet(path))
    return silver


def community_languages(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Each community's dominant language among its silver items."""
    silver, _ = silver_from_tables(spark, tables_dir, salt)
    return silver_ops.dominant_language(silver)


def silver_posts(silver: DataFrame) -> DataFrame:
    """The posts of silver."""
    return silver.filter(F.col("kind") == "post")
