import os

import corpus_pipeline


def test_stages_keep_columns_and_filter(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), corpus_pipeline.cut_lineage(stage(spark, left, tables_dir), "stage")
        assert left.columns == docs.columns and 0.5 * before < left.count() <= before
    packed = corpus_pipeline.packed(spark, left, tables_dir)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in left.collect()}


PROSE = " ".join(f"{a}{b}" for a in ("river", "stone", "cloud", "winter", "garden") for b in ("side", "land", "work", "less", "mark", "bound"))
PASSAGE = "the quick survey of northern lakes found eleven kinds of fish and two of crab"
# Rows made up for this test: what each stage should turn away, next to texts that it should keep.
PLANTED = [
    (-1, None),
    (-2, "12 34 --- 56"),
    (-3, "## " * 200 + "a"),
    (-4, f"{PROSE} and then the end of it"),
    (-5, f"{PROSE} and then the end of it"),
    (-6, f"{PROSE} and then the end of it all"),
    (-7, f"{' '.join(reversed(PROSE.split()))} where {PASSAGE} in the spring"),
]


def test_stages_drop_the_right_rows(spark, tables_dir, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
        if name == "documents":
            made = spark.createDataFrame([(i, text, "en") for i, text in PLANTED], "doc_id long, text string, lang string")
            table = table.unionByName(made, allowMissingColumns=True)
        if name == "benchmark":
            table = table.unionByName(spark.createDataFrame([(-1, PASSAGE)], "item_id long, text string"), allowMissingColumns=True)
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    left = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    planted = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.cut_lineage(stage(spark, left, scratch_dir), "stage")
        planted.append({r.doc_id for r in left.filter("doc_id < 0").collect()})
    assert planted[0] == {-3, -4, -5, -6, -7}
    assert planted[1] == {-4, -5, -6, -7}
    assert len(planted[2] & {-4, -5, -6}) == 1 and -7 in planted[2]
    assert planted[3] == planted[2] - {-7}
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert len({r.doc_id for r in packed.collect()}) == left.select("doc_id").distinct().count()


def test_run_on_empty_tables(spark, tables_dir, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).limit(0).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
