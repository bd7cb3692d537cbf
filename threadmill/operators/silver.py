"""The silver layer: build it from bronze, merge new bronze into it, summarize it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.clean import (
    DEFAULT_KEEP_LANGS,
    ITEM_KEY,
    cleaned_items,
    dedup_items,
    detect_language,
    drop_reason,
    enforce_schema,
)
from threadmill.schemas import PIPELINE_VERSION, SCHEMA_VERSION, SILVER_COLUMNS


def utc_date(epoch_seconds):
    """UTC calendar date of an epoch-seconds column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).try_cast("int"))


def clean_survivors(
    survivors: DataFrame,
    profiles: DataFrame,
    salt: str,
    keep: Sequence[str] = DEFAULT_KEEP_LANGS,
    min_score: int = 1,
    min_chars: int = 10,
) -> DataFrame:
    """Clean deduplicated bronze rows and label them; adds ``lang``, ``kept``, ``reason``."""
    cleaned = cleaned_items(survivors, salt)
    labelled = detect_language(cleaned, profiles, keep)
    return labelled.withColumn("reason", drop_reason(min_score, min_chars))


def silver_rows(
    labelled: DataFrame,
    pipeline_version: str = PIPELINE_VERSION,
    schema_version: str = SCHEMA_VERSION,
) -> DataFrame:
    """Kept rows of :func:`clean_survivors` in the silver column order, version-stamped."""
    kept = labelled.filter(F.col("kept") & F.col("reason").isNull())
    return kept.withColumns(
        {
            "created_date": utc_date(F.col("created_utc")),
            "pipeline_version": F.lit(pipeline_version),
            "schema_version": F.lit(schema_version),
        }
    ).select(*SILVER_COLUMNS)


def build_silver(
    bronze: DataFrame,
    profiles: DataFrame,
    salt: str,
    keep: Sequence[str] = DEFAULT_KEEP_LANGS,
    min_score: int = 1,
    min_chars: int = 10,
    pipeline_version: str = PIPELINE_VERSION,
    schema_version: str = SCHEMA_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """Bronze to (silver, rejected).

    Valid rows are deduplicated per (id, subreddit), masked, cleaned, pseudonymized
    and labelled; rows outside the kept languages or with a drop reason leave.
    ``rejected`` holds the rows failing validation, with their reasons.
    """
    valid, rejected = enforce_schema(bronze)
    labelled = clean_survivors(dedup_items(valid), profiles, salt, keep, min_score, min_chars)
    return silver_rows(labelled, pipeline_version, schema_version), rejected


def silver_changes(
    old_bronze: DataFrame,
    new_bronze: DataFrame,
    profiles: DataFrame,
    salt: str,
    keep: Sequence[str] = DEFAULT_KEEP_LANGS,
    min_score: int = 1,
    min_chars: int = 10,
    pipeline_version: str = PIPELINE_VERSION,
    schema_version: str = SCHEMA_VERSION,
) -> DataFrame:
    """What newly arrived bronze rows change in silver, one row per touched (id, subreddit).

    Only keys of valid new rows are rebuilt, from all their bronze rows (old bronze is
    read back for those keys alone). ``item`` is the key's new silver row, or null when
    the key now fails the filters and leaves silver.
    """
    new_valid, _ = enforce_schema(new_bronze)
    touched = new_valid.select(*ITEM_KEY).distinct()
    old_valid, _ = enforce_schema(old_bronze)
    history = old_valid.join(touched, list(ITEM_KEY), "left_semi")
    labelled = clean_survivors(dedup_items(history.unionByName(new_valid)), profiles, salt, keep, min_score, min_chars)
    rebuilt = silver_rows(labelled, pipeline_version, schema_version)
    return touched.join(rebuilt.select(*ITEM_KEY, F.struct(*SILVER_COLUMNS).alias("item")), list(ITEM_KEY), "left")


def merge_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Silver as it stands after ``changes`` (see :func:`silver_changes`).

    The result equals silver rebuilt from all bronze, and merging the same changes again
    changes nothing.
    """
    untouched = silver.join(changes.select(*ITEM_KEY), list(ITEM_KEY), "left_anti")
    return untouched.unionByName(changes.filter("item IS NOT NULL").select("item.*"))


def dominant_language(silver: DataFrame) -> DataFrame:
    """Per community: its most frequent language (ties to the smaller code), n, share."""
    counts = silver.groupBy("subreddit", "lang").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("subreddit").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("lang").isNull().alias("null_lang"), "lang")).alias("b"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "subreddit",
        F.col("b.lang").alias("lang"),
        (-F.col("b.neg_n")).alias("n"),
        ((-F.col("b.neg_n")) / F.col("total")).cast("double").alias("share"),
    )
