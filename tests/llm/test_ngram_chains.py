from itertools import combinations

from pyspark.sql import functions as F

from threadmill.llm import ngram_join


def sharing_texts(segments, words=30):
    """A text for each two of the segments, so that each text shares half of its words with many others."""
    made = [" ".join(f"w{i}x{k}" for k in range(words)) for i in range(segments)]
    return [f"{a} {b}" for a, b in combinations(made, 2)]


def grams(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_chains_of_half_similar_texts_fall_apart(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 20)  # so that the chained groups are too large
    compared = []
    verify = ngram_join._verify

    def watched(docs, texts, candidates, *rest):
        compared.extend(r["count"] for r in candidates.groupBy("group").count().collect())
        return verify(docs, texts, candidates, *rest)

    monkeypatch.setattr(ngram_join, "_verify", watched)
    made = sharing_texts(45)
    n = len(made)
    copied = range(0, n, 40)
    made += [made[i] + " end" for i in copied]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    signed = rows.select(F.col("doc_id").alias("text_id"), ngram_join._signature(5, *ngram_join.choose_bands(0.8, 0.999)).alias("s"))
    chained = [r["count"] for r in ngram_join._candidates(signed.select("text_id", "s.bands")).groupBy("group").count().collect()]
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(rows).collect()}

    sets = [grams(text) for text in made]
    links = {(b, a) for a in range(len(made)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert links == {(i, n + k) for k, i in enumerate(copied)}
    assert found == {i: (i, 0) for i in range(n)} | {i: (a, 1) for a, b in links for i in (a, b)}
    assert max(chained) > 10 * ngram_join.BLOCK_TEXTS  # or else nothing had to fall apart
    assert sum(k * k for k in compared) < sum(k * k for k in chained) / 50
