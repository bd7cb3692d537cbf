import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from threadmill.llm import language, quality, toxicity
from threadmill.llm.learning import KeyIndex

DE = "der hund und die katze gehen nicht in das alte haus weil es regnet"
EN = "the dog and the cat will not go into that old house because of rain"


def prose(words, n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) for _ in range(n))


def test_key_index_finds_all_and_only_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    index = KeyIndex(keys[::2])
    assert (index.find(keys[::2]) == np.arange(len(keys[::2]))).all()
    assert (index.find(keys[1::2]) == -1).all()
    assert (KeyIndex(keys[:0]).find(keys) == -1).all()


def plain_bits(training, text, order):
    """Code length with escapes, byte by byte."""
    counts = Counter()
    for t in training:
        data = b"\n" * order + t.lower().encode()
        counts.update((data[i - k : i], data[i]) for i in range(order, len(data)) for k in range(order + 1))
    follow = {}
    for (context, byte), n in counts.items():
        follow.setdefault(context, {})[byte] = n
    data, bits = b"\n" * order + text.lower().encode(), 0.0
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = follow.get(data[i - k : i])
            if seen and data[i] in seen:
                bits -= math.log2(seen[data[i]] / (sum(seen.values()) + len(seen)))
                break
            if seen:
                bits -= math.log2(len(seen) / (sum(seen.values()) + len(seen)))
        else:
            bits += 8
    return bits


def test_code_lengths_match_a_plain_version(monkeypatch):
    monkeypatch.setattr(language, "BLOCK_CELLS", 8192)  # so that texts span blocks
    rows = [(prose(DE, 40, i), "de") for i in range(5)] + [(prose(EN, 40, i), "en") for i in range(5)]
    trees = language.grow_trees(pd.DataFrame(rows, columns=["text", "label"]), 3)
    texts = ["", "x", "Ein Hund, 3 Häuser!", prose(EN, 2000, 9), "zz", prose(DE, 30, 8)]
    bits = trees.text_bits(texts)
    for column, lang in enumerate(trees.languages):
        own = [t for t, label in rows if label == lang]
        assert np.allclose(bits[:, column], [plain_bits(own, t, 3) for t in texts], rtol=1e-4)


def test_a_batch_of_long_texts_is_scored_in_little_memory():
    rows = [(prose(DE, 40, 1), "de"), (prose(EN, 40, 1), "en")]
    trees = language.grow_trees(pd.DataFrame(rows, columns=["text", "label"]))
    texts = pd.Series([prose(DE if i % 2 else EN, 100, i) * 120 for i in range(600)])
    tracemalloc.start()
    told = trees.tell(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert told.lang.tolist() == ["en", "de"] * 300
    assert peak < texts.str.len().sum()
    assert not len(trees.tell(texts[:0]))


def test_language_of_odd_rows(spark):
    rows = [(i, prose(DE if i % 2 else EN, 30, i), "de" if i % 2 else "en", 1.5) for i in range(40)]
    rows += [(100, None, "en", 0.0), (101, "", None, 0.0), (102, "123 %%", "de", 0.0), (None, prose(DE, 20, 77), None, 0.0), (103, prose(EN, 20000, 5), None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    assert all(found[i].lang_pred == ("de" if i % 2 else "en") for i in range(40))
    assert [found[i].lang_pred for i in (100, 101, 102, None, 103)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = docs.limit(0)
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}
    assert language.identify(empty, language.train(docs)).count() == 0


def test_quality_on_held_out_texts(spark):
    rows = [(i, prose(EN, 60, i) if i % 3 else prose("BUY!! NOW## cheap$$ %% CLICK!!", 60, i), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, label int")
    model = quality.train(docs, docs.filter("doc_id < 200").select("doc_id", "label"))
    scored = quality.score(docs, model).toPandas()
    new = scored[scored.doc_id.between(200, 299)]
    assert (new.predicted == new.label).mean() > 0.95
    assert scored.score.between(0, 1).all() and len(scored) == 302
    assert quality.train(docs, docs.filter("label = 1").select("doc_id", "label")) is None
    assert quality.score(docs, None).count() == 302


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults for the test.
    def text(i):
        words = prose(EN, 60, i).split()
        if i % 4 == 0:
            words[i % 50] = f"grumblefink{'sdxyz'[i % 5]}"
            words[(7 * i) % 50] = "blatherskate"
        return " ".join(words)

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, label int")
    model = toxicity.train(docs, docs.filter("doc_id < 400").select("doc_id", "label"))
    scored = toxicity.score(docs, model).toPandas()
    new = scored[scored.doc_id.between(400, 599)]
    assert (new.predicted == new.label).mean() > 0.95
    assert scored.score.between(0, 1).all() and not scored[scored.doc_id >= 1000].predicted.any()
    assert toxicity.score(docs, toxicity.train(docs, docs.limit(0).select("doc_id", F.lit(1).alias("label")))).count() == 602
