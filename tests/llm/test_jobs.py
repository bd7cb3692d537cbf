import zlib

import pytest

from threadmill.llm import jobs

JOBS = {
    jobs.document_toxicity: (5, 0, ["doc_id", "held_out", "score", "predicted"]),
    jobs.document_quality: (4, 2, ["doc_id", "held_out", "score", "predicted"]),
    jobs.document_languages: (4, 2, ["doc_id", "held_out", "lang_pred", "score"]),
    jobs.document_probabilities: (5, 1, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]),
}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Texts made up for the test; every other one is labelled as toxic and of good quality."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = ["you rotten fool, go away you fool", "the river runs past the old mill"]
    docs = [(i, f"{texts[i % 2]} {i}", "en", "web") for i in range(120)] + [(120, None, None, None), (121, "", "en", "web")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1 - i % 2, 1 - i % 2) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_document_is_scored_and_its_fold_held_out(spark, small_tables, job):
    folds, held, columns = JOBS[job]
    found = job(spark, small_tables)
    assert found.columns == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(122))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
    if "predicted" in columns:
        assert all(0 <= r.score <= 1 for r in rows)
