import hashlib

import numpy as np
from pyspark.sql import functions as F

from threadmill.llm import jobs
from threadmill.llm.line_dedup import LineFilter, drop_repeated_lines, line_digests

SPACE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(texts, min_docs, min_chars=1, keep_first=False):
    """The same result by counting every line."""
    keys = [[line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")] for text in texts]
    counts, seen, out = {}, set(), []
    for key in (k for row in keys for k in set(row)):
        counts[key] = counts.get(key, 0) + 1
    for text, row in zip(texts, keys):
        left = []
        for line, key in zip((text or "").split("\n"), row):
            gone = len(key) >= min_chars and counts[key] >= min_docs
            if not gone or (keep_first and key not in seen):
                left.append(line)
            seen.add(key)
        out.append(("\n".join(left), len(row), len(row) - len(left)))
    return out


def made_up_texts():
    rng = np.random.default_rng(3)
    lines = ["Menu", " menu\t", "MENU \r", "Ärger", "ärger", "", "  ", "x", " menu", "end"]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 9))) for _ in range(60)]
    return [*texts, None, "", "\n", "\n\n\n", "menu\nmenu\nmenu", "only here\n" * 5000, texts[0], texts[0]]


def test_lines_dropped_as_by_counting(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit("kept"), "n_lines": F.lit(-1)})
    for options in ({"min_docs": 10}, {"min_docs": 2, "min_chars": 2}, {"min_docs": 12, "keep_first": True}):
        found = drop_repeated_lines(docs.coalesce(3), **options).orderBy("doc_id").collect()
        assert [(r.text, r.n_lines, r.n_dropped) for r in found] == plainly(texts, **options)
        assert {r.row for r in found} == {"kept"}


def test_filters_miss_no_repeat_and_spare_most_other_lines():
    digests = np.frombuffer(line_digests("\n".join(map(str, range(20_000))), 1), [("high", "<i8"), ("low", "<i8")])
    held = LineFilter(2**20)
    held.add(digests[:10_000])
    assert held.has(digests[:10_000]).all()
    assert held.has(digests[10_000:]).mean() < 0.01


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert drop_repeated_lines(empty).count() == 0


def test_job_digests_what_is_left(spark, scratch_dir):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.document_lines(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (text, n, dropped) in enumerate(plainly(texts, 10))
    ]
