"""Jobs over a folder of tables: each applies one operator to its whole table.

``root`` holds the tables as ``<name>.parquet``: documents (doc_id, text, lang, source),
labels (doc_id, quality, toxic) and benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import alignment, automaton, chat, contamination, filter_audit, language, line_dedup, ngram_join, packing, quality, rules, shards, toxicity
from threadmill.llm.learning import fold
from threadmill.session import cut_lineage, read_table


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out).dropna()
    return toxicity.score(docs, toxicity.train(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one fold in four is held out from the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out).dropna()
    return quality.score(docs, quality.train(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold in four is held out from the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    trees = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it, by language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    good = read_table(spark, root, "labels").filter("quality = 1")
    counted = cut_lineage(rules.measure_texts(docs).drop("text"), "document-counts")
    cutoffs = rules.false_rejection_cutoffs(counted, good, "lang")
    return rules.apply_rules(counted, cutoffs, "lang").drop("lang")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what can be read back.

    Returns conv_id, n_turns, turns_sha256 over role and text of all turns, the length and
    digest of the text to learn, and the length of the whole training text.
    """
    rendered = chat.render(chat.final_messages(chat.message_events(conversations)))
    read = rendered.select("conv_id", "n_turns", chat.full_text("segments").alias("formatted"), chat.loss_text("segments").alias("loss"))
    turns = F.array_join(F.transform(chat.read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, shuffled into 40 shards whose row counts differ by one at most.

    The shards are stored with whole documents; sizes and digests are those of the stored texts.
    """
    stored = cut_lineage(shards.shuffle_into_shards(read_table(spark, root, "documents"), 40), "shards", "zstd")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(data) + 16).cast("long").alias("size")
    return stored.select("doc_id", size, F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of byte tokens, each text with an end token."""
    docs = read_table(spark, root, "documents")
    return packing.pack(docs.select("doc_id", byte_tokens().alias("length")))


def byte_tokens() -> Column:
    """Tokens of ``text`` for a model that reads bytes: one a byte, and an end token."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; one fold in five is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    marked = docs.withColumn("held_out", held_out)
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return automaton.score_texts(marked, ~held_out).select(columns)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: 80 % of their five-word sequences in common."""
    return ngram_join.similar_documents(read_table(spark, root, "documents").select("doc_id", "text"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(docs, min_docs=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source of the documents, in all 120 orders."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return filter_audit.audit_filters(filter_audit.failure_counts(docs, read_table(spark, root, "labels")))


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how typical their links are.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = alignment.align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = cut_lineage(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links"), "aligned-tokens", "zstd")
    return alignment.weigh_links(aligned, cut_lineage(alignment.link_counts(aligned), "pair-counts"))
