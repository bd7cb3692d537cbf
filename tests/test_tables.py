"""Laws checked on the small stored tables: whole pipeline, no hand-made input."""

import os

import pytest
from pyspark.sql import functions as F

from threadmill.operators import silver
from threadmill.plans import cleaning, extraction
from threadmill.plans.ingestion import dump_lines_to_bronze, ingest_counts, publish_polls


@pytest.fixture(params=["sf0.001", "odd"])
def any_tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_silver_laws(spark, any_tables):
    tables_dir = any_tables
    # Made-up salt for the test.
    rows, rejected = cleaning.silver_from_tables(spark, tables_dir, salt="test-salt")
    rows = rows.cache()
    assert rows.count() == rows.select("id", "subreddit").distinct().count()
    assert rows.filter(~F.col("lang").isin("en", "it")).count() == 0
    authors = [r[0].lower() for r in cleaning.deduplicated_items(spark, tables_dir).select("author").distinct().collect() if r[0] and len(r[0]) >= 3]
    texts = [r.body_raw.lower() for r in rows.select("body_raw").collect() if r.body_raw]
    import re

    leaks = [a for a in authors if any(re.search("u/" + re.escape(a) + r"(?![a-z0-9_-])", t) for t in texts)]
    assert leaks == []
    assert rejected.filter(F.size("reasons") == 0).count() == 0
    again, _ = cleaning.silver_from_tables(spark, tables_dir, salt="test-salt")
    assert sorted(again.drop("ingest_ts").collect()) == sorted(rows.drop("ingest_ts").collect())


def test_claim_laws(spark, tables_dir):
    claims = extraction.claims(spark, tables_dir).cache()
    assert claims.count() == claims.select("claim_id").distinct().count()
    assert claims.filter(~F.col("stance").isin("support", "contest", "neutral")).count() == 0
    rels = spark.read.parquet(f"{tables_dir}/relation_types.parquet")
    typed = claims.select(
        "rel_type",
        F.substring_index("head_entity_id", ":", 1).alias("head"),
        F.substring_index("tail_entity_id", ":", 1).alias("tail"),
    )
    undeclared = typed.join(rels.select(F.col("name").alias("rel_type"), "head", "tail"), ["rel_type", "head", "tail"], "left_anti")
    assert undeclared.count() == 0


def test_upsert_equals_rebuild(spark, tables_dir):
    # Made-up salt for the test.
    salt = "test-salt"
    merged = cleaning.silver_upsert(spark, tables_dir, salt=salt).drop("ingest_ts")
    rebuilt, _ = cleaning.silver_from_tables(spark, tables_dir, salt=salt)
    rebuilt = rebuilt.drop("ingest_ts")
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_upsert_leaves_the_files_of_silver_alone(spark, tables_dir, scratch_dir):
    # Made-up salt for the test.
    salt = "test-salt"
    silver_path, changes_path = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "changes")
    base, _ = silver.build_silver(dump_lines_to_bronze(spark, tables_dir), spark.read.parquet(f"{tables_dir}/lang_profiles.parquet"), salt)
    cleaning.write_silver(base, silver_path)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(silver_path) for f in names}
    before = files()
    merged = cleaning.silver_upsert(spark, tables_dir, salt, silver_path, changes_path)
    assert files() == before
    twice = cleaning.read_changed_silver(spark, silver_path, [changes_path, changes_path])
    assert twice.exceptAll(merged).count() == 0 and twice.count() == merged.count()


def test_published_counts_match_the_polls(spark, tables_dir):
    _, counts = publish_polls(spark, tables_dir)
    polled = spark.read.parquet(f"{tables_dir}/api_items.parquet").groupBy("subreddit", "polled_at").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, polled.collect()))


def test_counts_of_loads_and_polls(spark, tables_dir, scratch_dir):
    counts = ingest_counts(spark, tables_dir, os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "topic")).collect()
    polls = spark.read.parquet(f"{tables_dir}/api_items.parquet").groupBy("subreddit", "polled_at").count().collect()
    lines = spark.read.parquet(f"{tables_dir}/dump_lines.parquet").filter(r"NOT line RLIKE '^[ \\t\\r\\n]*$'").count()
    expected = [("pushshift", None, None, lines), *[("praw", *r) for r in polls]]
    assert sorted(map(tuple, counts), key=str) == sorted(expected, key=str)
    assert spark.read.parquet(os.path.join(scratch_dir, "bronze")).count() == lines


def test_silver_for_later_jobs_is_not_laid_out_by_community(spark, tables_dir):
    silver = cleaning.materialized_silver(spark, tables_dir, salt="layout-salt")
    assert silver.count() and not any("subreddit=" in path for path in silver.inputFiles())
