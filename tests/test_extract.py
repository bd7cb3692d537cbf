import hashlib

from pyspark.sql import functions as F

from threadmill.operators import extract


def _gazetteer(spark):
    return spark.createDataFrame(
        [
            ("Tidal Fang", "Tidal Fang", "Move"),
            ("TF", "Tidal Fang", "Move"),
            ("Fang", "Fang", "Creature"),
            ("Bexmu", "Bexmu", "Creature"),
            ("bexmu", "Bexmu", "Creature"),
            ("Wixéx", "Wixbéx", "Creature"),
            ("Ram", "Ram", "Creature"),
            ("Ram", "Ram", "Item"),
            ("Ram", "Ram", "Item"),
        ],
        "alias string, name string, type string",
    )


def _cues(spark):
    return spark.createDataFrame(
        [
            ("learns", "en", "relation", "LEARNS", 0.6),
            ("can learn", "en", "relation", "LEARNS", 0.7),
            ("counters", "en", "relation", "COUNTERS", 0.9),
            ("good", "en", "positive", None, 0.5),
            ("bad", "en", "negative", None, -0.8),
            ("not", "en", "negator", None, None),
            ("i agree", "en", "support", None, 1.0),
            ("that's wrong", "en", "contest", None, 1.0),
            ("wrong", "en", "contest", None, 1.0),
            ("wrong", "en", "negative", None, -0.4),
        ],
        "cue string, lang string, role string, rel_type string, weight double",
    )


def test_mentions_prefer_longer_then_leftmost(spark):
    # Made-up item texts for the test.
    silver = spark.createDataFrame(
        [
            ("p1", "s", "BEXMU can learn Tidal Fang. Wixéx counters Ram!"),
            ("p2", "s", "TFx is not TF; Fangs"),
        ],
        "id string, subreddit string, body string",
    )
    rows = sorted(
        (r.id, r.sentence_no, r.start, r.surface, r.name, r.type)
        for r in extract.extract_mentions(silver, _gazetteer(spark)).collect()
    )
    assert rows == [
        ("p1", 0, 0, "BEXMU", "Bexmu", "Creature"),
        ("p1", 0, 16, "Tidal Fang", "Tidal Fang", "Move"),
        ("p1", 1, 0, "Wixéx", "Wixbéx", "Creature"),
        ("p1", 1, 15, "Ram", "Ram", "Creature"),
        ("p1", 1, 15, "Ram", "Ram", "Item"),
        ("p2", 0, 11, "TF", "Tidal Fang", "Move"),
    ]


def test_cooccurrences_need_a_cue_between(spark):
    silver = spark.createDataFrame(
        [("p1", "s", "Bexmu can learn Tidal Fang and Fang learns Bexmu. Fang Bexmu learns.")],
        "id string, subreddit string, body string",
    )
    mentions = extract.extract_mentions(silver, _gazetteer(spark), keep_sentence=True)
    triples = sorted(
        (r.head, r.rel_type, r.tail, r.relation_conf) for r in extract.extract_cooccurrences(mentions, _cues(spark)).collect()
    )
    assert triples == [
        ("Bexmu", "LEARNS", "Fang", 0.7),
        ("Bexmu", "LEARNS", "Tidal Fang", 0.7),
        ("Fang", "LEARNS", "Bexmu", 0.6),
        ("Tidal Fang", "LEARNS", "Bexmu", 0.6),
    ]


def test_sentiment_and_stance(spark):
    texts = ["good and not bad", "I agree, that's wrong", None, "nothing here", "not good", "wrong wrong i agree"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cues = _cues(spark)
    out = df.select(extract.sentiment(F.col("t"), cues).alias("s"), extract.stance(F.col("t"), cues).alias("st")).collect()
    assert [round(r.s, 6) for r in out] == [0.65, -0.4, 0.0, 0.0, -0.5, -0.4]
    assert [r.st for r in out] == ["neutral", "contest", "neutral", "neutral", "neutral", "contest"]


def test_merge_prefers_teacher_and_reifies(spark):
    student = spark.createDataFrame(
        [("p1", "A", "Creature", "LEARNS", "B", "Move", 0.5, "e1"), ("p1", "A", "Creature", "HOLDS", "C", "Item", 0.7, "e2")],
        "id string, head string, head_type string, rel_type string, tail string, tail_type string, confidence double, evidence string",
    )
    teacher = spark.createDataFrame(
        [("p1", "A", "Creature", "LEARNS", "B", "Move", None, "t0"), ("p1", "A", "Creature", "LEARNS", "B", "Move", 0.95, "t1")],
        student.schema,
    )
    merged = {(r.rel_type): r for r in extract.merge_extractions(teacher, student).collect()}
    assert merged["LEARNS"].extractor == "teacher" and merged["LEARNS"].confidence == 0.95
    assert merged["HOLDS"].extractor == "student" and merged["HOLDS"].evidence == "e2"
    silver = spark.createDataFrame([("p1", "s", "h1", 7)], "id string, subreddit string, author_hash string, score int")
    claims = extract.reify_claims(extract.merge_extractions(teacher, student), silver, _cues(spark)).collect()
    ids = {c.claim_id for c in claims}
    assert hashlib.sha256("p1|A|LEARNS|B".encode()).hexdigest() in ids
    assert all(c.asserter_hash == "h1" and c.score == 7 for c in claims)


def test_teacher_cleaning(spark):
    teacher = spark.createDataFrame(
        [("p1", " bexmu", "Creature ", "LEARNS", "tidal fang", "Move", 0.95, "e", "m"), ("p1", "X", "Creature", "NOPE", "Y", "Move", 0.5, "e", "m")],
        "post_id string, head string, head_type string, rel_type string, tail string, tail_type string, confidence double, evidence string, model string",
    )
    rels = spark.createDataFrame([("LEARNS", "Creature", "Move")], "name string, head string, tail string")
    out = extract.teacher_triples_in_domain(teacher, _gazetteer(spark), rels).collect()
    assert [(r.head, r.head_type, r.tail, r.confidence) for r in out] == [("Bexmu", "Creature", "Tidal Fang", 1.0)]


def test_stance_counts_every_place_of_a_phrase(spark):
    cues = spark.createDataFrame(
        [("no no", "contest", 1.0), ("not so", "contest", 1.0), ("so true", "support", 1.0)], "cue string, role string, weight double"
    )
    texts = {"No no no, so true": "contest", "no, so true": "support", "not quite so": "neutral", "true": "neutral", "": "neutral", "not so true": "neutral"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.stance for r in rows.select("text", extract.stance(F.col("text"), cues).alias("stance")).collect()} == texts
