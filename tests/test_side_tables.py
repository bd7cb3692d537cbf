import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.operators.entities import cluster_aliases
from threadmill.operators.models import apply_model
from threadmill.plans.registry import folder_fingerprint
from threadmill.session import is_small, side_rows


def test_side_tables_are_read_afresh(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cues")
    for rows in (["a"], ["b", "c"]):
        spark.createDataFrame([(r,) for r in rows], "cue string").coalesce(1).write.mode("overwrite").parquet(path)
        assert sorted(r.cue for r in side_rows(spark.read.parquet(path))) == rows


def test_small_tables_are_bounded_in_rows_and_bytes(spark):
    table = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert is_small(table) and not is_small(table, max_rows=9) and not is_small(table, max_bytes=9000)
    assert is_small(table.limit(0))


def test_fingerprint_follows_the_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tables")
    spark.range(3).write.parquet(path)
    before = folder_fingerprint(spark, path)
    assert before == folder_fingerprint(spark, path)
    spark.range(4).write.mode("append").parquet(path)
    assert before != folder_fingerprint(spark, path)


def test_model_is_loaded_once_in_a_worker(spark, scratch_dir):
    def load():
        open(os.path.join(scratch_dir, f"load-{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
        return lambda rows: rows.assign(size=rows.text.str.len())

    texts = spark.range(60).select((F.col("id") % 20).cast("string").alias("text")).repartition(12)
    for _ in range(2):
        scored = apply_model(texts, ["text"], load, T.StructType([T.StructField("size", T.LongType())]))
        assert scored.count() == 60 and {r.size for r in scored.collect()} == {1, 2}
    loads = [os.path.basename(p).split("-")[1] for p in glob.glob(os.path.join(scratch_dir, "load-*"))]
    assert len(loads) == len(set(loads)) > 0


def test_meaningless_distance_is_refused(spark):
    with pytest.raises(ValueError):
        cluster_aliases(spark.createDataFrame([], "entity_id string, type string, name string, vector array<float>"), eps=1.0)
