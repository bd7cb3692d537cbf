import hashlib

from threadmill.functions.vectors import trigram_bucket
from threadmill.operators import entities, extract
from threadmill.operators.silver import dominant_language

CLAIM = "head_entity_id string, rel_type string, tail_entity_id string, asserter_hash string, stance string, score int, sentiment double, source_post_id string, evidence_snippet string"


def test_trigram_bucket_formula():
    digest = hashlib.sha256("abc".encode()).hexdigest()
    assert trigram_bucket("abc", 384) == int(digest[:16], 16) % 384


def test_domain_filter_and_confidence(spark):
    triples = spark.createDataFrame(
        [("A", "R", "B", 0.5), ("A", "R", "C", 0.5), ("A", None, "B", 1.0)], "head_type string, rel_type string, tail_type string, relation_conf double"
    )
    types = spark.createDataFrame([("R", "A", "B"), ("R", "A", "B")], "name string, head string, tail string")
    marked = extract.filter_by_domain(triples, types)
    assert sorted((r.tail_type, r.rel_type or "", r.in_domain) for r in marked.collect()) == [("B", "", False), ("B", "R", True), ("C", "R", False)]
    scored = extract.score_confidence(marked.filter("in_domain"), weight=0.5, entity_conf=0.8).collect()
    assert [(round(r.confidence, 9), r.extractor) for r in scored] == [(0.2, "cooccurrence")]


def test_anchors_take_the_smallest_id(spark):
    named = spark.createDataFrame([("T:a", "a"), ("T:b", "b")], "entity_id string, name string")
    labels = spark.createDataFrame([("Q2", "en", "a"), ("Q1", "en", "a"), ("Q0", "it", "a")], "qid string, lang string, label string")
    got = {r.entity_id: (r.wikidata_qid, r.n_candidates) for r in entities.anchor_entities(named, labels).collect()}
    assert got == {"T:a": ("Q1", 2), "T:b": (None, 0)}


def test_dominant_language_prefers_the_smaller_code(spark):
    silver = spark.createDataFrame([("s", "it"), ("s", "en"), ("t", "it"), ("t", "it"), ("t", "en")], "subreddit string, lang string")
    got = {r.subreddit: (r.lang, r.n, round(r.share, 3)) for r in dominant_language(silver).collect()}
    assert got == {"s": ("en", 1, 0.5), "t": ("it", 2, 0.667)}
