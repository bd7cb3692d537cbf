"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting (term, document, position) for every occurrence of a word that
some benchmark item uses; no other word can take part in a match. A window of item words is
looked up from its rarest term: each posting, moved back by the term's place in the window,
proposes a start, which the postings of the other terms then have to confirm, the next
rarest first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import bounded_broadcast, cut_lineage

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column | str) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all other characters past
    ASCII, with A-Z in lower case. A null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(column, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, NO_WORD), lambda word: word != "")


def item_windows(items: DataFrame, span: int) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of ``span`` consecutive words of all items.

    Returns (window, n, place, term), a row for each word of a window of n words, and
    (window, item_id), the items that hold each window. An item of fewer words, but not
    none, is one window.
    """
    worded = items.select("item_id", text_words("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - span + 1, F.lit(1)))
    cut = worded.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), F.lit(span)).alias("words"))
    keyed = cut.select("item_id", "words", F.xxhash64("words").alias("window"))
    terms = keyed.dropDuplicates(["window"]).select("window", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    return terms.select("window", "n", "place", F.xxhash64("word").alias("term")), keyed.select("window", "item_id").distinct()


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings of ``terms`` (column term) in ``docs`` (doc_id, text).

    Columns: document, a hash of id and text; position, from 1; term. Each document also
    has a record at position 0 with its doc_id and n_words, null in all other rows.
    """
    words = F.concat(F.array(F.lit("")), text_words("text"))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), words.alias("words"))
    placed = rows.select("doc_id", "document", F.size("words").alias("size"), F.posexplode("words").alias("position", "word"))
    record = F.col("position") == 0
    postings = placed.select(
        F.xxhash64("word").alias("term"),
        "document",
        "position",
        F.when(record, F.col("doc_id")).alias("doc_id"),
        F.when(record, F.col("size") - 1).cast("long").alias("n_words"),
    )
    known = terms.select("term").union(terms.sparkSession.range(1).select(F.xxhash64(F.lit("")))).distinct()
    return cut_lineage(postings.join(bounded_broadcast(known), "term"), "postings")


def find_windows(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Where the documents of an index hold the windows, as (document, window, start, n).

    With ``slop`` 0 the words must follow each other exactly; else each may lie up to so
    many words off its place, as seen from the rarest word of the window.
    """
    postings = index.filter("position > 0").select("term", "document", "position")
    frequency = postings.groupBy("term").agg(F.count("*").alias("met"))
    rarest_first = Window.partitionBy("window").orderBy("met", "place")
    # A term that no document holds rules its windows out.
    ranked = windows.join(frequency, "term").withColumn("rank", F.row_number().over(rarest_first))
    ranked = ranked.withColumn("found", F.count("*").over(Window.partitionBy("window"))).filter("found = n")
    ranked = cut_lineage(ranked.select("window", "n", "place", "term", "rank"), "windows")

    rarest = ranked.filter("rank = 1").select("term", "window", "n", "place")
    started = postings.join(bounded_broadcast(rarest), "term").select("document", "window", "n", (F.col("position") - F.col("place")).alias("start"))
    found = cut_lineage(started.filter(F.col("start") > -F.lit(slop)).distinct(), "window-starts")
    near = postings.join(bounded_broadcast(found.select("document").distinct()), "document", "left_semi")
    for ranks in ("rank = 2", "rank > 2"):
        found = _confirmed(found, near, ranked.filter(ranks), slop)
    return found


def _confirmed(found: DataFrame, postings: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """The starts at which all the given terms of the window are in their places."""
    needed = terms.groupBy("window").agg(F.count("*").alias("needed"), F.collect_list(F.struct("place", "term")).alias("terms"))
    asked = found.join(bounded_broadcast(needed), "window", "left")
    start = ["document", "window", "n", "start"]
    places = (
        asked.withColumn("word", F.explode("terms"))
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .select(*start, "needed", "word.*", (F.col("start") + F.col("word.place") + F.col("shift")).alias("position"))
    )
    met = places.join(postings, ["document", "term", "position"]).groupBy(*start, "needed").agg(F.count_distinct("place").alias("met"))
    return met.filter("met = needed").select(start).union(asked.filter("needed IS NULL").select(start))


def contamination(docs: DataFrame, items: DataFrame, span: int = 10, slop: int = 0) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, item_ids.

    n_hit counts the words inside any found window of ``span`` words of ``items`` (item_id,
    text), item_ids lists the items with a found window, sorted as strings. A null or empty
    text has no words; equal rows each get their own result; null item_ids are left out.
    """
    windows, held_by = item_windows(items, span)
    windows, held_by = cut_lineage(windows, "item-windows"), cut_lineage(held_by, "window-items")
    index = build_index(docs, windows)
    found = cut_lineage(find_windows(index, windows, slop), "found-windows")
    covered = found.select("document", "start", "n").distinct().select("document", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("position"))
    hits = covered.distinct().groupBy("document").agg(F.count("*").alias("n_hit"))
    named = found.select("document", "window").distinct().join(bounded_broadcast(held_by), "window")
    named = named.groupBy("document").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    per_document = hits.join(named, "document", "left")
    return (
        index.filter("position = 0")
        .join(per_document, "document", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )
