"""Entities: name vectors, density clustering of aliases, anchors and entity tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.functions.vectors import embed_text
from threadmill.session import cut_lineage

# Cosines are rounded to this many decimals before a threshold applies.
COSINE_DECIMALS = 9


def entity_id(type_col, name_col):
    """Entity key: type, ':', name."""
    return F.concat(type_col, F.lit(":"), name_col)


def mention_entities(mentions: DataFrame, dim: int = 384) -> DataFrame:
    """Distinct (name, type) of the mentions with their key and name vector."""
    ents = mentions.select("name", "type").distinct()
    return ents.select(
        entity_id(F.col("type"), F.col("name")).alias("entity_id"), "type", "name", embed_text(F.col("name"), dim).alias("vector")
    )


def _sparse(entities: DataFrame) -> DataFrame:
    """Non-zero coordinates (entity_id, type, bucket, w) with the vector's norm."""
    exploded = entities.select("entity_id", "type", F.posexplode("vector").alias("bucket", "w"))
    nz = exploded.filter(F.col("w") != 0).withColumn("w", F.col("w").cast("double"))
    norms = nz.groupBy("entity_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return nz.join(norms, "entity_id")


def prefix_candidates(entities: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of one type that can reach ``threshold`` cosine. Exact.

    Prefix filtering: coordinates are ordered rarest first (per type), and each
    vector indexes only its prefix, the coordinates before the point where the
    remaining part's norm, relative to the whole, drops below the threshold. Two
    vectors sharing no prefix coordinate have cosine below the threshold, so no
    pair is missed, while common trigrams, held by many names, are rarely indexed.
    """
    sp = _sparse(entities)
    freq = sp.groupBy("type", "bucket").agg(F.count(F.lit(1)).alias("df"))
    ranked = sp.join(freq, ["type", "bucket"])
    later_first = Window.partitionBy("entity_id").orderBy(F.desc("df"), F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix = ranked.withColumn("suffix_norm", F.sqrt(F.sum(F.col("w") * F.col("w")).over(later_first)) / F.col("norm"))
    prefix = suffix.filter(F.col("suffix_norm") >= F.lit(threshold - 1e-9)).select("entity_id", "type", "bucket")
    a = prefix.select(F.col("entity_id").alias("a"), "type", "bucket")
    b = prefix.select(F.col("entity_id").alias("b"), "type", "bucket")
    return a.join(b, ["type", "bucket"]).filter(F.col("a") < F.col("b")).select("type", "a", "b").distinct()


def _band_udf(n_bands: int, rows_per_band: int, seed: int):
    weights = 1 << np.arange(rows_per_band)
    planes_by_dim: dict[int, np.ndarray] = {}

    def planes(dim: int) -> np.ndarray:
        # The same seed gives the same planes in every worker.
        if dim not in planes_by_dim:
            planes_by_dim[dim] = np.random.default_rng(seed).standard_normal((n_bands * rows_per_band, dim))
        return planes_by_dim[dim]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def bands(vectors: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            a = np.asarray(v, dtype=np.float64)
            bits = (planes(len(a)) @ a) > 0
            codes = bits.reshape(n_bands, rows_per_band).astype(np.int64) @ weights
            return (np.arange(n_bands, dtype=np.int64) << 32) + codes

        return vectors.map(one)

    return bands


def signature_bands(eps: float, rows_per_band: int = 10, recall: float = 0.95) -> int:
    """Bands that let a pair at cosine 1 - ``eps`` share one with chance ``recall``."""
    same_side = 1 - math.acos(1 - eps) / math.pi
    return math.ceil(math.log(1 - recall) / math.log1p(-(same_side**rows_per_band)))


def lsh_candidates(entities: DataFrame, eps: float, rows_per_band: int = 10, seed: int = 7) -> DataFrame:
    """Pairs (a, b), a < b, of one type whose random-hyperplane signatures share a band.

    Close vectors collide with high probability; distant pairs may collide and are
    removed by the exact check, so pairs can be missed but never invented.
    """
    bands = _band_udf(signature_bands(eps, rows_per_band), rows_per_band, seed)
    keyed = entities.select("entity_id", "type", F.explode(bands(F.col("vector"))).alias("band"))
    a = keyed.select(F.col("entity_id").alias("a"), "type", "band")
    b = keyed.select(F.col("entity_id").alias("b"), "type", "band")
    return a.join(b, ["type", "band"]).filter(F.col("a") < F.col("b")).select("type", "a", "b").distinct()


def neighbour_pairs(entities: DataFrame, candidates: DataFrame, eps: float) -> DataFrame:
    """Candidate pairs whose cosine, in DOUBLE rounded to 9 decimals, is >= 1 - eps.

    Dot products are sums over shared non-zero coordinates: the pairs are joined to
    each side's sparse coordinates and aggregated, with each vector's norm computed
    once. A pair sharing no coordinate has cosine 0, under any threshold.
    """
    sp = _sparse(entities)
    sa = sp.select(F.col("entity_id").alias("a"), "bucket", F.col("w").alias("wa"), F.col("norm").alias("na"))
    sb = sp.select(F.col("entity_id").alias("b"), "bucket", F.col("w").alias("wb"), F.col("norm").alias("nb"))
    shared = candidates.join(sa, "a").join(sb, ["b", "bucket"])
    dots = shared.groupBy("type", "a", "b").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("dot"), F.first("na").alias("na"), F.first("nb").alias("nb")
    )
    scored = dots.withColumn("cos", F.round(F.col("dot") / (F.col("na") * F.col("nb")), COSINE_DECIMALS))
    return scored.filter(F.col("cos") >= F.lit(1.0 - eps)).select("type", "a", "b", "cos")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, label): the smallest vertex id of each vertex's component.

    Min-label propagation with pointer jumping; each round is a join and an
    aggregation, and the labels are stored so the lineage stays short. Labels only ever
    fall, so the rounds end by themselves.
    """
    labels = vertices.select(F.col("v"), F.col("v").alias("label"))
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    labels = cut_lineage(labels)
    while True:
        offers = both.join(labels.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v"), "label")
        merged = labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").filter(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels


def dbscan(entities: DataFrame, pairs: DataFrame, min_pts: int = 2) -> DataFrame:
    """Density clusters from neighbour pairs; every entity gets a canonical_id.

    An entity with at least ``min_pts`` - 1 neighbours is core. Cores linked by
    neighbour chains form a cluster named by its smallest core id; a non-core entity
    next to cores takes the smallest adjacent cluster id; the rest keep their own id.
    """
    ends = pairs.select(F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
        pairs.select(F.col("b").alias("v"), F.col("a").alias("u"))
    )
    degree = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    flagged = entities.select("entity_id", "type", "name").join(
        degree.withColumnRenamed("v", "entity_id"), "entity_id", "left"
    ).withColumn("is_core", F.coalesce(F.col("deg"), F.lit(0)) + 1 >= min_pts)
    cores = flagged.filter("is_core").select(F.col("entity_id").alias("v"))
    core_edges = pairs.join(cores.withColumnRenamed("v", "a"), "a").join(cores.withColumnRenamed("v", "b"), "b")
    labels = connected_components(cores, core_edges.select("a", "b"))
    core_label = labels.select(F.col("v").alias("u"), F.col("label").alias("core_label"))
    border = ends.join(core_label, "u").groupBy("v").agg(F.min("core_label").alias("border_label"))
    own = labels.select(F.col("v").alias("entity_id"), F.col("label").alias("cluster"))
    out = (
        flagged.join(own, "entity_id", "left")
        .join(border.withColumnRenamed("v", "entity_id"), "entity_id", "left")
        .withColumn(
            "canonical_id",
            F.when(F.col("is_core"), F.col("cluster")).otherwise(F.coalesce(F.col("border_label"), F.col("entity_id"))),
        )
    )
    return out.select("entity_id", "type", "name", "canonical_id", "is_core")


def cluster_aliases(entities: DataFrame, eps: float, min_pts: int = 2, exact: bool = True) -> DataFrame:
    """DBSCAN of entity name vectors within each type (cosine distance).

    ``exact`` uses prefix-filtered candidates (no pair missed); otherwise
    random-hyperplane LSH candidates (faster at scale, may miss pairs).
    """
    if eps is None:
        raise ValueError("eps is required")
    if not 0 < eps < 1:
        raise ValueError("eps must lie between 0 and 1: from 1 on, names that share nothing would be neighbours")
    candidates = prefix_candidates(entities, 1.0 - eps) if exact else lsh_candidates(entities, eps)
    pairs = cut_lineage(neighbour_pairs(entities, candidates, eps))
    return dbscan(entities, pairs, min_pts)


def anchor_entities(entities: DataFrame, kb_labels: DataFrame, lang: str = "en") -> DataFrame:
    """Knowledge-base id of each entity: smallest qid whose label equals the name."""
    labels = kb_labels.filter(F.col("lang") == lang).select(F.col("label").alias("name"), "qid").distinct()
    joined = entities.select("entity_id", "name").join(labels, "name", "left")
    return joined.groupBy("entity_id").agg(
        F.min("qid").alias("wikidata_qid"), F.count_distinct("qid").cast("int").alias("n_candidates")
    )


def build_entities(clusters: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per canonical id: its entity's type and name, members, posts, mentions.

    Post ids are deduplicated per (canonical id, post) before they are collected, so
    the collected list per entity is as small as the answer allows.
    """
    m = mentions.select(entity_id(F.col("type"), F.col("name")).alias("entity_id"), "id")
    with_canon = m.join(clusters.select("entity_id", "canonical_id"), "entity_id")
    per_post = with_canon.groupBy("canonical_id", "id").agg(F.count(F.lit(1)).alias("n"))
    posts = per_post.groupBy("canonical_id").agg(
        F.array_sort(F.collect_list("id")).alias("post_ids"), F.sum("n").cast("bigint").alias("n_mentions")
    )
    members = clusters.groupBy("canonical_id").agg(F.array_sort(F.collect_set("entity_id")).alias("members"))
    heads = clusters.select(F.col("entity_id").alias("canonical_id"), "type", "name")
    return (
        members.join(heads, "canonical_id")
        .join(posts, "canonical_id", "left")
        .select(
            "canonical_id",
            "type",
            "name",
            "members",
            F.coalesce(F.col("post_ids"), F.array().cast("array<string>")).alias("post_ids"),
            F.coalesce(F.col("n_mentions"), F.lit(0).cast("bigint")).alias("n_mentions"),
        )
    )


def entity_posts(mentions: DataFrame) -> DataFrame:
    """(entity_id, post_ids): sorted distinct silver ids mentioning each entity."""
    pairs = mentions.select(entity_id(F.col("type"), F.col("name")).alias("entity_id"), "id").distinct()
    return pairs.groupBy("entity_id").agg(F.array_sort(F.collect_list("id")).alias("post_ids"))


def repoint_claims(claims: DataFrame, clusters: DataFrame) -> DataFrame:
    """Claims with head and tail entity ids replaced by their canonical ids."""
    canon = clusters.select("entity_id", "canonical_id")
    h = canon.select(F.col("entity_id").alias("_h"), F.col("canonical_id").alias("_hc"))
    t = canon.select(F.col("entity_id").alias("_t"), F.col("canonical_id").alias("_tc"))
    out = (
        claims.join(h, claims["head_entity_id"] == h["_h"], "left")
        .join(t, claims["tail_entity_id"] == t["_t"], "left")
        .withColumn("head_entity_id", F.coalesce("_hc", "head_entity_id"))
        .withColumn("tail_entity_id", F.coalesce("_tc", "tail_entity_id"))
    )
    return out.select(*claims.columns)
