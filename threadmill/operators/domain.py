"""Domain discovery: candidate entity classes and relation patterns from triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import trim_ws


def _ranked_examples(counts: DataFrame, group: list[str], example: str, limit: int) -> DataFrame:
    """Up to ``limit`` examples per group, by count descending then text ascending."""
    w = Window.partitionBy(*group).orderBy(F.desc("cnt"), F.asc(example))
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    return top.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", example))), lambda s: s[example]).alias("examples")
    )


def summarize_domain(triples: DataFrame, min_support: int = 3, max_type_examples: int = 5, max_rel_examples: int = 3) -> DataFrame:
    """Entity classes and relation patterns seen at least ``min_support`` times.

    Every row counts, repeats included; names and types are trimmed. Examples are
    ranked within each group by a window limited to the first few, so no group's
    full membership is ever collected.
    """
    t = triples.select(
        trim_ws(F.col("head")).alias("head"),
        trim_ws(F.col("head_type")).alias("head_type"),
        trim_ws(F.col("rel_type")).alias("rel_type"),
        trim_ws(F.col("tail")).alias("tail"),
        trim_ws(F.col("tail_type")).alias("tail_type"),
    )
    mentions = t.select(F.col("head").alias("ename"), F.col("head_type").alias("etype")).unionByName(
        t.select(F.col("tail").alias("ename"), F.col("tail_type").alias("etype"))
    )
    name_counts = mentions.groupBy("etype", "ename").agg(F.count(F.lit(1)).alias("cnt"))
    type_support = name_counts.groupBy("etype").agg(F.sum("cnt").cast("bigint").alias("support")).filter(
        F.col("support") >= min_support
    )
    type_examples = _ranked_examples(name_counts, ["etype"], "ename", max_type_examples)
    types = type_support.join(type_examples, "etype").select(
        F.lit("entity_type").alias("kind"),
        F.col("etype").alias("name"),
        F.lit(None).cast("string").alias("head_type"),
        F.lit(None).cast("string").alias("tail_type"),
        "support",
        "examples",
    )
    pattern = ["rel_type", "head_type", "tail_type"]
    strings = t.select(*pattern, F.concat_ws(" ", "head", "rel_type", "tail").alias("ex"))
    ex_counts = strings.groupBy(*pattern, "ex").agg(F.count(F.lit(1)).alias("cnt"))
    rel_support = ex_counts.groupBy(*pattern).agg(F.sum("cnt").cast("bigint").alias("support")).filter(
        F.col("support") >= min_support
    )
    rel_examples = _ranked_examples(ex_counts, pattern, "ex", max_rel_examples)
    rels = rel_support.join(rel_examples, pattern).select(
        F.lit("relation_type").alias("kind"), F.col("rel_type").alias("name"), "head_type", "tail_type", "support", "examples"
    )
    return types.unionByName(rels)


def draft_schema(summary: DataFrame, entity_types: DataFrame, relation_types: DataFrame, silver: DataFrame, version: str) -> DataFrame:
    """The next version of the domain schema: what ``summary`` discovered, and all that was declared.

    status tells them apart: 'kept' is both, 'new' only discovered, 'unused' only declared.
    Unused rows have the declared examples and no support. Every row has the most frequent
    language of ``silver``, ties to the smaller code.
    """
    key = ["kind", "name", "head_type", "tail_type"]
    nothing = F.lit(None).cast("string")
    types = entity_types.select(F.lit("entity_type").alias("kind"), "name", nothing.alias("head_type"), nothing.alias("tail_type"), "definition", F.col("examples").alias("declared"))
    relations = relation_types.select(
        F.lit("relation_type").alias("kind"), "name", F.col("head").alias("head_type"), F.col("tail").alias("tail_type"), nothing.alias("definition"), F.col("examples").alias("declared")
    )
    declared = types.unionByName(relations).groupBy(*key).agg(F.min(F.struct("definition", "declared")).alias("declared"))
    # Nulls are values of the key here, as entity types have no ends.
    ends = F.array(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in key]).alias("ends")
    found = summary.select(ends, F.struct(*summary.columns).alias("found"))
    both = found.join(declared.select(ends, F.struct(*declared.columns).alias("known")), "ends", "full")
    status = F.when(F.col("found").isNull(), "unused").when(F.col("known").isNull(), "new").otherwise("kept")
    counts = silver.filter("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n"))
    language = counts.agg(F.min(F.struct(-F.col("n"), "lang")).getField("lang").alias("language"))
    return both.join(F.broadcast(language)).select(
        *[F.coalesce(f"found.{c}", f"known.{c}").alias(c) for c in key],
        status.alias("status"),
        F.col("known.declared.definition").alias("definition"),
        F.col("found.support").alias("support"),
        F.coalesce("found.examples", "known.declared.declared").alias("examples"),
        "language",
        F.lit(version).alias("schema_version"),
    )


def schema_document(draft: DataFrame) -> DataFrame:
    """A draft as one JSON document, in the column value. Its size is that of the domain schema."""
    row = F.struct("kind", "name", "head_type", "tail_type", "status", "definition", "support", "examples")
    rows = F.array_sort(F.collect_list(row)).alias("types")
    document = draft.agg(F.first("schema_version").alias("schema_version"), F.first("language").alias("language"), rows)
    return document.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
