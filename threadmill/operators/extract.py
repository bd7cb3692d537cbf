"""Claim extraction: mentions, co-occurrence triples, domain filter, scoring, merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import let
from threadmill.functions.phrases import phrase_key_udf, phrase_spans
from threadmill.functions.text import nfc, sha256_hex, trim_ws
from threadmill.session import bounded_broadcast, side_rows

# A sentence ends after '.', '!' or '?' followed by a space or the end of the text.
SENTENCE_SPLIT = r"(?<=[.!?])(?= |$)"
# Tokens for sentiment and stance: runs of letters, digits and apostrophes.
CUE_TOKEN = r"[\p{L}\p{N}']+"
TRIPLE_KEY = ["id", "subreddit", "sentence_no", "head", "head_type", "rel_type", "tail", "tail_type"]
MERGE_KEY = ["id", "head", "rel_type", "tail"]


def _side_values(df: DataFrame, col: str) -> list[str]:
    """Distinct values of a bounded side-table column, checked before collecting."""
    return [r[0] for r in side_rows(df.select(col).distinct()) if r[0] is not None]


def sentences(silver: DataFrame, text_col: str = "body") -> DataFrame:
    """One row per sentence of each item: (id, subreddit, sentence_no, sentence).

    The NFC text is split after sentence-ending punctuation; sentences are trimmed
    and numbered from 0. Empty pieces are dropped after numbering.
    """
    parts = F.split(nfc(F.col(text_col)), SENTENCE_SPLIT, -1)
    exploded = silver.select("id", "subreddit", F.posexplode(parts).alias("sentence_no", "sentence"))
    return exploded.select(
        "id", "subreddit", F.col("sentence_no").cast("int"), trim_ws(F.col("sentence")).alias("sentence")
    ).filter(F.col("sentence") != "")


def gazetteer_keys(gazetteer: DataFrame) -> DataFrame:
    """(key, name, type) of every alias, repeats removed; key is the matching form."""
    return gazetteer.select(phrase_key_udf(F.col("alias")).alias("key"), "name", "type").distinct()


def extract_mentions(
    silver: DataFrame, gazetteer: DataFrame, keep_sentence: bool = False, word_cues: DataFrame | None = None
) -> DataFrame:
    """Typed entity mentions found in each sentence from the gazetteer's aliases.

    Whole-word, case-insensitive matches; overlaps resolve to the longer, then the
    leftmost match. An alias of several (name, type) pairs gives one row per pair.
    The stage is narrow: spans are found per sentence, then the size-checked,
    broadcast alias table maps spans to entities. With ``keep_sentence`` the rows
    also carry ``end`` and the sentence; with ``word_cues`` as well, ``cue_spans``:
    the sentence's relation-cue occurrences, found in the same pass, for
    :func:`extract_cooccurrences`.
    """
    aliases = _side_values(gazetteer, "alias")
    keys = bounded_broadcast(gazetteer_keys(gazetteer))
    sent = sentences(silver)
    cols = [F.explode(phrase_spans(F.col("sentence"), aliases, True)).alias("s")]
    if keep_sentence and word_cues is not None:
        cue_list = _side_values(word_cues.filter(F.col("role") == "relation"), "cue")
        cols.append(phrase_spans(F.col("sentence"), cue_list, False).alias("cue_spans"))
    spans = sent.select("id", "subreddit", "sentence_no", "sentence", *cols)
    found = spans.select(
        "id",
        "subreddit",
        "sentence_no",
        "sentence",
        F.col("s.start").alias("start"),
        F.col("s.end").alias("end"),
        F.col("s.key").alias("key"),
        F.substring(F.col("sentence"), F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("surface"),
        *(["cue_spans"] if "cue_spans" in spans.columns else []),
    )
    out = found.join(keys, "key").drop("key")
    cols = ["id", "subreddit", "sentence_no", "start", "surface", "name", "type"]
    if keep_sentence:
        cols += ["end", "sentence"] + (["cue_spans"] if "cue_spans" in found.columns else [])
    return out.select(*cols)


def relation_cues(word_cues: DataFrame) -> DataFrame:
    """Relation cues as (key, rel_type, weight), one row per cue and relation."""
    cues = word_cues.filter(F.col("role") == "relation")
    return cues.select(phrase_key_udf(F.col("cue")).alias("key"), "rel_type", "weight").groupBy("key", "rel_type").agg(
        F.max("weight").alias("weight")
    )


def extract_cooccurrences(mentions: DataFrame, word_cues: DataFrame) -> DataFrame:
    """Candidate triples: mention a, then a relation cue, then mention b, in one sentence.

    ``mentions`` must carry ``end`` and ``sentence`` (see ``keep_sentence``), and
    ideally ``cue_spans``; without them the cue occurrences are found per distinct
    sentence here. Only (a, cue, b) combinations with the cue strictly between the
    two mentions are formed: each head meets the cues after it within its own row,
    then tails of the same sentence by an equi-join and a position filter, never
    every other mention. One row per triple key, with the highest weight.
    """
    cue_table = bounded_broadcast(relation_cues(word_cues))
    sent_key = ["id", "subreddit", "sentence_no"]
    if "cue_spans" not in mentions.columns:
        cue_list = _side_values(word_cues.filter(F.col("role") == "relation"), "cue")
        sentence_rows = mentions.select(*sent_key, "sentence").distinct()
        cue_rows = sentence_rows.select(*sent_key, phrase_spans(F.col("sentence"), cue_list, False).alias("cue_spans"))
        mentions = mentions.join(cue_rows, sent_key)
    heads = mentions.select(
        *sent_key,
        F.col("end").alias("a_end"),
        F.col("name").alias("head"),
        F.col("type").alias("head_type"),
        F.col("sentence").alias("evidence"),
        F.explode("cue_spans").alias("c"),
    ).filter(F.col("c.start") >= F.col("a_end"))
    with_cue = heads.select(
        *sent_key, "head", "head_type", "evidence", F.col("c.end").alias("c_end"), F.col("c.key").alias("key")
    ).join(cue_table, "key")
    tails = mentions.select(
        *sent_key, F.col("start").alias("b_start"), F.col("name").alias("tail"), F.col("type").alias("tail_type")
    )
    triples = with_cue.join(tails, sent_key).filter(
        (F.col("b_start") >= F.col("c_end")) & (F.col("head") != F.col("tail"))
    )
    return triples.groupBy(*TRIPLE_KEY).agg(
        F.max("weight").alias("relation_conf"), F.first("evidence").alias("evidence")
    ).select(*TRIPLE_KEY, "relation_conf", "evidence")


def filter_by_domain(triples: DataFrame, relation_types: DataFrame) -> DataFrame:
    """Add ``in_domain``: the schema declares the relation for these end types."""
    declared = bounded_broadcast(
        relation_types.select(
            F.col("name").alias("rel_type"), F.col("head").alias("head_type"), F.col("tail").alias("tail_type")
        )
        .distinct()
        .withColumn("_declared", F.lit(True))
    )
    joined = triples.join(declared, ["rel_type", "head_type", "tail_type"], "left")
    return joined.withColumn("in_domain", F.coalesce(F.col("_declared"), F.lit(False))).select(
        *triples.columns, "in_domain"
    )


def score_confidence(
    in_domain: DataFrame, weight: float = 1.0, extractor: str = "cooccurrence", entity_conf: float = 1.0
) -> DataFrame:
    """confidence = entity confidence x relation confidence x extractor weight."""
    cols = [c for c in in_domain.columns if c != "in_domain"]
    return in_domain.select(
        *cols,
        (F.lit(entity_conf) * F.col("relation_conf") * F.lit(weight)).cast("double").alias("confidence"),
        F.lit(extractor).alias("extractor"),
    )


def canonical_names(gazetteer: DataFrame) -> DataFrame:
    """(lower-cased name, name) for names whose lower case matches exactly one name."""
    names = gazetteer.select("name").distinct().withColumn("_k", F.lower("name"))
    unique = names.groupBy("_k").agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("canonical"))
    return unique.filter(F.col("n") == 1).select("_k", "canonical")


def teacher_triples_in_domain(
    teacher: DataFrame, gazetteer: DataFrame, relation_types: DataFrame, boost: float = 0.1
) -> DataFrame:
    """Teacher triples cleaned for the merge.

    Names and types are trimmed; a head or tail equal, ignoring case, to exactly one
    gazetteer name takes that name; only declared relations stay; confidence gains
    ``boost``, capped at 1 (null stays null).
    """
    names = bounded_broadcast(canonical_names(gazetteer))
    t = teacher.select(
        F.col("post_id").alias("id"),
        trim_ws(F.col("head")).alias("head"),
        trim_ws(F.col("head_type")).alias("head_type"),
        F.col("rel_type"),
        trim_ws(F.col("tail")).alias("tail"),
        trim_ws(F.col("tail_type")).alias("tail_type"),
        F.col("confidence"),
        F.col("evidence"),
    )
    h = names.select(F.col("_k").alias("_hk"), F.col("canonical").alias("_head"))
    tl = names.select(F.col("_k").alias("_tk"), F.col("canonical").alias("_tail"))
    t = (
        t.join(h, F.lower(t["head"]) == h["_hk"], "left")
        .join(tl, F.lower(t["tail"]) == tl["_tk"], "left")
        .withColumn("head", F.coalesce("_head", "head"))
        .withColumn("tail", F.coalesce("_tail", "tail"))
        .drop("_hk", "_head", "_tk", "_tail")
    )
    in_domain = filter_by_domain(t, relation_types).filter("in_domain").drop("in_domain")
    return in_domain.withColumn("confidence", F.least(F.col("confidence") + F.lit(boost), F.lit(1.0)))


def merge_extractions(teacher: DataFrame, student: DataFrame) -> DataFrame:
    """Per (id, head, rel_type, tail): the best teacher row, else the best student row.

    Highest confidence wins within a source, nulls last; remaining ties break on
    types and evidence, so the result is repeatable. Done as ``min`` of an ordering
    struct per key, aggregated partially before the shuffle.
    """
    cols = ["id", "head", "head_type", "rel_type", "tail", "tail_type", "confidence", "evidence"]
    both = teacher.select(*cols, F.lit(0).alias("_src")).unionByName(student.select(*cols, F.lit(1).alias("_src")))
    order = F.struct(
        F.col("_src"),
        F.col("confidence").isNull().alias("_cnull"),
        (-F.col("confidence")).alias("_neg_conf"),
        F.col("head_type"),
        F.col("tail_type"),
        F.col("evidence").isNull().alias("_enull"),
        F.col("evidence"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    best = both.groupBy(*MERGE_KEY).agg(F.min(order).alias("_b"))
    extractor = F.when(F.col("_b._src") == 0, F.lit("teacher")).otherwise(F.lit("student"))
    return best.select(
        *[F.col(f"_b._row.{c}").alias(c) for c in cols if c != "evidence"],
        extractor.alias("extractor"),
        F.col("_b._row.evidence").alias("evidence"),
    )


def _cue_rows(word_cues: DataFrame, roles: Sequence[str]) -> list[tuple[str, str, float | None, list[str]]]:
    """Distinct (cue, role, weight, tokens) of a bounded cue table, one per cue and role.

    Cues are lower-cased and tokenized by the same expression as the texts.
    """
    cues = (
        word_cues.filter(F.col("role").isin(list(roles)))
        .groupBy(F.lower("cue").alias("cue"), "role")
        .agg(F.max("weight").alias("weight"))
        .withColumn("tokens", cue_tokens(F.col("cue")))
    )
    return [(r["cue"], r["role"], r["weight"], list(r["tokens"])) for r in side_rows(cues)]


def cue_tokens(text: Column) -> Column:
    """Lower-cased runs of letters, digits and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(CUE_TOKEN), 0)


def sentiment(text: Column, word_cues: DataFrame) -> Column:
    """Mean polarity of the cue words in ``text``, each flipped after a negator; 0 if none.

    Cue words become literal maps in the plan (the cue table is small and checked),
    so scoring is a per-row array expression: no explode, no join, no shuffle.
    """
    rows = _cue_rows(word_cues, ["positive", "negative", "negator"])
    polarity: dict[str, list[float]] = {}
    negators = sorted({c for c, role, _, _ in rows if role == "negator"})
    for cue, role, weight, _ in rows:
        if role in ("positive", "negative") and weight is not None:
            polarity.setdefault(cue, []).append(float(weight))
    if not polarity:
        return F.lit(0.0)
    pmap = F.create_map(*[x for k in sorted(polarity) for x in (F.lit(k), F.array(*[F.lit(w) for w in polarity[k]]))])
    neg = F.array(*[F.lit(n) for n in negators]) if negators else F.array().cast("array<string>")

    def score(toks: Column) -> Column:
        def contributions(i):
            tok = F.element_at(toks, i)
            prev = F.when(i > 1, F.element_at(toks, i - 1))
            sign = F.when(F.coalesce(F.array_contains(neg, prev), F.lit(False)), F.lit(-1.0)).otherwise(F.lit(1.0))
            weights = F.coalesce(F.try_element_at(pmap, tok), F.array().cast("array<double>"))
            return F.transform(weights, lambda w: w * sign)

        values = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.size(toks), F.lit(1))), contributions))
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        mean = F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))
        return F.when(F.size(toks) == 0, F.lit(0.0)).otherwise(mean)

    return F.when(text.isNull(), F.lit(0.0)).otherwise(let(cue_tokens(text), score))


def _phrase_count(toks: Column, phrase: list[str]) -> Column:
    """How often ``phrase`` occurs; places are compared only in texts with its longest word."""
    k = len(phrase)
    target = F.array(*[F.lit(t) for t in phrase])
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - k + 1, F.lit(1)))
    hits = F.filter(starts, lambda i: F.slice(toks, i, k) == target)
    may_occur = (F.size(toks) >= k) & F.array_contains(toks, F.lit(max(phrase, key=len)))
    return F.when(may_occur, F.size(hits)).otherwise(F.lit(0))


def stance(text: Column, word_cues: DataFrame) -> Column:
    """'support', 'contest' or 'neutral' from counts of whole-token cue phrases."""
    rows = _cue_rows(word_cues, ["support", "contest"])

    def label(toks: Column) -> Column:
        counts = {"support": F.lit(0), "contest": F.lit(0)}
        for _, role, _, phrase in sorted(rows, key=lambda r: (r[0], r[1])):
            if phrase:
                counts[role] = counts[role] + _phrase_count(toks, phrase)
        s, c = counts["support"], counts["contest"]
        return F.when(s > c, F.lit("support")).when(c > s, F.lit("contest")).otherwise(F.lit("neutral"))

    return F.when(text.isNull(), F.lit("neutral")).otherwise(let(cue_tokens(text), label))


def claim_id(id_col: Column, head: Column, rel: Column, tail: Column) -> Column:
    """Claim key: SHA-256 of post id, head, relation and tail joined by '|'."""
    return sha256_hex(F.concat_ws("|", id_col, head, rel, tail))


def reify_claims(merged: DataFrame, silver: DataFrame, word_cues: DataFrame) -> DataFrame:
    """One claim per merged triple whose post is in silver, with asserter and score.

    Sentiment and stance are computed from the evidence in the same projection.
    """
    posts = silver.groupBy("id").agg(F.min(F.struct("subreddit", "author_hash", "score")).alias("_p"))
    joined = merged.join(posts, "id")
    return joined.select(
        claim_id(F.col("id"), F.col("head"), F.col("rel_type"), F.col("tail")).alias("claim_id"),
        F.concat(F.col("head_type"), F.lit(":"), F.col("head")).alias("head_entity_id"),
        "rel_type",
        F.concat(F.col("tail_type"), F.lit(":"), F.col("tail")).alias("tail_entity_id"),
        F.col("_p.author_hash").alias("asserter_hash"),
        stance(F.col("evidence"), word_cues).alias("stance"),
        F.col("evidence").alias("evidence_snippet"),
        F.col("id").alias("source_post_id"),
        F.col("_p.score").alias("score"),
        sentiment(F.col("evidence"), word_cues).alias("sentiment"),
        F.col("confidence").cast("double").alias("confidence"),
    )
