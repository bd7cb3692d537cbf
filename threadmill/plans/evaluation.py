"""Evaluation jobs: extractor agreement, entity precision, graph quality, reviews, audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import sha256_hex, trim_ws
from threadmill.operators import clean, evaluate as ev
from threadmill.operators.extract import filter_by_domain
from threadmill.operators.images import successful_fetches
from threadmill.operators import entities as ent
from threadmill.plans.entities import EntityRun
from threadmill.plans.images import entity_image_links
from threadmill.plans.ingestion import bronze_from_tables
from threadmill.session import read_table, workspace


def match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurrence extraction against the teacher on the posts the teacher covered."""
    run = EntityRun(spark, tables_dir)
    truth = run.teacher()
    covered = run.table("teacher_triples").select(F.col("post_id").alias("id")).distinct()
    predicted = run.scored().join(covered, "id", "left_semi")
    return ev.set_metrics(predicted, truth, ["id", "head", "rel_type", "tail"])


def entity_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentioned entity names against the knowledge base's labels."""
    run = EntityRun(spark, tables_dir)
    predicted = run.mentions().select(F.col("name").alias("item"))
    truth = run.table("kb_labels").select(F.col("label").alias("item"))
    return ev.set_metrics(predicted, truth, ["item"])


def graph_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema adherence, anchor coverage, and sentiment and stance shares."""
    run = EntityRun(spark, tables_dir)
    teacher = run.table("teacher_triples").select(
        trim_ws(F.col("rel_type")).alias("rel_type"),
        trim_ws(F.col("head_type")).alias("head_type"),
        trim_ws(F.col("tail_type")).alias("tail_type"),
    )
    adherence = ev.metric_rows(
        filter_by_domain(teacher, run.table("relation_types")), {"schema_adherence": ev.share(F.col("in_domain"))}
    )
    coverage = ev.metric_rows(run.entities_extracted(), {"anchor_coverage": ev.share(F.col("wikidata_qid").isNotNull())})
    c = run.claim_rows
    mix = ev.metric_rows(
        c,
        {
            "sentiment_positive": ev.share(F.col("sentiment") > 0),
            "sentiment_negative": ev.share(F.col("sentiment") < 0),
            "sentiment_zero": ev.share(F.col("sentiment") == 0),
            "stance_support": ev.share(F.col("stance") == "support"),
            "stance_contest": ev.share(F.col("stance") == "contest"),
            "stance_neutral": ev.share(F.col("stance") == "neutral"),
        },
    )
    return adherence.unionByName(coverage).unionByName(mix)


def review_populations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The keys of all items open to review: claims, entity-image links and alias clusters."""
    run = EntityRun(spark, tables_dir)
    links = entity_image_links(spark, tables_dir)
    built = ent.build_entities(run.clusters(), run.mentions())
    return {
        "triples": run.claim_rows.select(F.col("claim_id").alias("key")),
        "links": links.select(F.concat(F.col("entity_id"), F.lit("|"), F.col("phash").cast("string")).alias("key")),
        "clusters": built.filter(F.size("members") >= 2).select(F.col("canonical_id").alias("key")),
    }


def review_sample(spark: SparkSession, tables_dir: str, seed: str = "0") -> DataFrame:
    """Repeatable review samples: 200 claims, 100 entity-image links, 100 clusters."""
    items = review_populations(spark, tables_dir)
    claims, links, clusters = (
        ev.hash_sample(items[name], F.col("key"), n, seed, name) for name, n in (("triples", 200), ("links", 100), ("clusters", 100))
    )
    return claims.unionByName(links).unionByName(clusters)


def review_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of today's claims, image links and clusters by the reviewers' verdicts."""
    items = review_populations(spark, tables_dir)
    triples, links, clusters = (rows.select(F.lit(name).alias("sample"), "key") for name, rows in items.items())
    # Reviewers judge a claim by its parts, whose digest is the claim id.
    key = F.when(F.col("sample") == "triples", sha256_hex(F.col("item_key"))).otherwise(F.col("item_key"))
    verdicts = read_table(spark, tables_dir, "review_verdicts").withColumn("key", key)
    return ev.review_precision(verdicts, triples.unionByName(links).unionByName(clusters), list(items))


@dataclass(frozen=True)
class AuditTargets:
    """Thresholds of the layer audit."""

    bronze_posts: float = 100000
    unique_id_share: float = 0.95
    silver_drop_rate: float = 0.10
    gold_entities: float = 1000
    gold_claims: float = 5000
    clear_names: float = 0
    image_dedup_reduction: float = 0.30


def clear_name_rows(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver rows whose body_raw holds, ignoring case, 'u/' + a bronze author of 3+
    characters not followed by a name character.

    Names are met by an equi-join on the name characters they begin with, then compared
    whole, since a name may hold other characters too.
    """
    head = r"^[a-z0-9_-]*"
    names = bronze.select(F.lower("author").alias("author")).filter("char_length(author) >= 3 AND author != '[deleted]'").distinct()
    longest = names.agg(F.coalesce(F.max(F.char_length("author")), F.lit(0))).first()[0]
    after = F.regexp_extract_all(F.lower("body_raw"), F.lit(rf"(?s)(?=u/(.{{0,{longest + 1}}}))"), 1)
    tails = silver.select("id", "subreddit", F.explode(after).alias("tail")).withColumn("head", F.regexp_extract("tail", head, 0))
    met = tails.join(names.withColumn("head", F.regexp_extract("author", head, 0)), "head")
    rest = F.substring(F.col("tail"), F.char_length("author") + 1, F.lit(1))
    return met.filter(F.startswith("tail", "author") & ~rest.rlike("[a-z0-9_-]")).select("id", "subreddit").distinct()


def layer_audit(spark: SparkSession, tables_dir: str, targets: AuditTargets = AuditTargets(), fail: bool = False, report_path: str | None = None) -> DataFrame:
    """Check every layer against its target; with ``fail`` the run raises on a miss.

    The report is appended to the table at ``report_path``, by default a new folder, before that.
    """
    run = EntityRun(spark, tables_dir)
    bronze = bronze_from_tables(spark, tables_dir)
    valid, _ = clean.enforce_schema(bronze)
    bronze_stats = bronze.agg(
        F.count_distinct(F.when(F.col("kind") == "post", F.col("id"))).alias("posts"),
    ).collect()[0]
    ids, deduped = clean.dedup_items(valid).agg(F.count_distinct("id"), F.count(F.lit(1))).first()
    silver_rows = run.silver.count()
    gold_entities = run.entities_extracted().count()
    gold_claims = run.claim_rows.count()
    clear = clear_name_rows(run.silver, bronze).count()
    ok = successful_fetches(run.table("image_assets")).agg(
        F.count_distinct("phash").alias("h"), F.count_distinct("image_url").alias("u")
    ).collect()[0]
    values = {
        "bronze_posts": float(bronze_stats["posts"]),
        "unique_id_share": ids / deduped if deduped else None,
        "silver_drop_rate": 1 - silver_rows / deduped if deduped else None,
        "gold_entities": float(gold_entities),
        "gold_claims": float(gold_claims),
        "clear_names": float(clear),
        "image_dedup_reduction": 1 - ok["h"] / ok["u"] if ok["u"] else None,
    }
    rows = []
    for check, value in values.items():
        threshold = float(getattr(targets, check))
        passed = value is not None and (value <= threshold if check == "clear_names" else value >= threshold)
        rows.append((check, None if value is None else float(value), threshold, passed))
    result = spark.createDataFrame(rows, "check string, value double, threshold double, passed boolean")
    result.coalesce(1).write.mode("append").parquet(report_path or workspace(spark, "audit-report"))
    if fail and not all(r[3] for r in rows):
        raise RuntimeError("layer audit failed: " + ", ".join(r[0] for r in rows if not r[3]))
    return result
