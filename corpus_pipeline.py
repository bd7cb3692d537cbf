"""Turn raw documents into packed training sequences.

``run`` applies the stages to the table ``documents``. Each stage gets the rows that the one
before it kept, and its result is stored, so a failure costs one stage. All stages but the
last return the columns of the documents unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import contamination, jobs, language, ngram_join, packing, rules
from threadmill.session import bounded_broadcast, cut_lineage, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and texts that no learned language describes in under
    eight bits a byte, which is what storing them plainly takes."""
    trees = language.train(docs)
    told = language.identify(docs.select(F.struct("*").alias("doc"), "text"), trees)
    if not trees.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return told.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < 8)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules turn away, with cutoffs by language."""
    rows = _numbered(docs)
    counted = cut_lineage(rules.measure_texts(rows.select("row", "doc.doc_id", "doc.text", "doc.lang")).drop("text"), "document-counts")
    good = read_table(spark, sf_dir, "labels").filter("quality = 1")
    cutoffs = rules.false_rejection_cutoffs(counted, good, "lang")
    return _without(rows, rules.apply_rules(counted, cutoffs, "lang").filter("NOT kept").select("row"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that links of 80 % similarity connect."""
    rows = _numbered(docs)
    classes = ngram_join.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return _without(rows, classes.filter("doc_id != class_id").select(F.col("doc_id").alias("row")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    rows = _numbered(docs)
    found = contamination.contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, found.filter("n_hit > 0").select(F.col("doc_id").alias("row")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of byte tokens."""
    return packing.pack(docs.select("doc_id", jobs.byte_tokens().alias("length")))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents (doc) with a name for each row, whatever their ids are.

    A row is named by its file and its place there, so no copy is needed. Documents that do
    not come straight from files are stored first.
    """
    place = F.concat(F.hex(F.xxhash64("_metadata.file_path")), F.lit(":"), F.col("_metadata.row_index")).alias("row")
    try:
        return docs.select(place, F.struct("*").alias("doc"))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):  # there is no _metadata
            raise
        return cut_lineage(docs, "documents").select(place, F.struct("*").alias("doc"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for those named in ``dropped``."""
    return rows.join(bounded_broadcast(cut_lineage(dropped, "dropped")), "row", "left_anti").select("doc.*")


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
