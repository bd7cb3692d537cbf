import re
from collections import Counter
from itertools import permutations

from threadmill.llm import jobs
from threadmill.llm.filter_audit import audit_filters, failure_counts

SPACE = "\x20\x09-\x0d"


def fails(row, rows):
    doc_id, text, _ = row
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": any((other[1] or "") == text and other[0] < doc_id for other in rows),
    }


def plainly(rows, labels):
    """Apply the filters one after the other, in every order."""
    out, removed_by = {}, Counter()
    failed = {row[0]: fails(row, rows) for row in rows}
    for part in {row[2] or "" for row in rows}:
        own = [row[0] for row in rows if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                failing = sum(failed[i][f] for i in own)
                alone = sum(failed[i][f] and sum(failed[i].values()) == 1 for i in own)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                removed_by[part, f] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), alone, good, toxic]
    return {(*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def made_up_rows():
    words = " ".join(f"word{i}" for i in range(60))
    texts = [words, words, words + " #1", "SHORT TEXT", "", None, "short & sweet", ("same " * 70).strip(), words.upper(), words.upper(), "short", "short "]
    rows = [(i, text, ["web", "forum", None][i % 3]) for i, text in enumerate(texts * 2)]
    return rows, {0: (1, 0), 1: (1, 1), 3: (0, 1), 4: (1, None), 9: (None, 1), 14: (1, 1)}


def test_job_equals_filtering_in_every_order(spark, scratch_dir):
    rows, labels = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    labelled = [(i, *values) for i, values in labels.items()]
    spark.createDataFrame(labelled * 2, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = jobs.document_filter_audit(spark, scratch_dir).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r) for r in found} == plainly(rows, labels)


def test_repeated_rows_keep_one_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "short", "web")] * 3, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {r.fails: r.n for r in failure_counts(docs, labels).collect()}
    assert counts == {0b00001: 1, 0b10001: 2}
    assert audit_filters(failure_counts(docs.limit(0), labels)).count() == 0
