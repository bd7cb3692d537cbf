"""Quality rules whose cutoffs have a proven bound on false rejections.

Each rule rejects a text whose measure exceeds a cutoff. Cutoffs are chosen for every
stratum of texts from labelled ones. All rules are tested together: from lenient to strict,
one cutoff after another is added, and stays while an exact binomial test rejects the claim
that the rules so far turn away more than the allowed share of good texts. Testing in this
fixed order needs no correction along the cutoffs; the error level is split over strata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import bounded_broadcast

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_SPAN = 8  # words in the windows that are looked for twice

# Cutoffs from lenient to strict; a text is turned away above them.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_lines_per_word": (0.5, 0.2, 0.1, 0.05, 0.02),
    "word_length": (40.0, 25.0, 18.0, 15.0, 12.0, 10.0),
    "shortness": (0.6, 0.5, 0.4, 0.33),
}

# The order in which cutoffs are added: each rule has gone as far through its own as the others.
ORDER = sorted(((rule, cutoff) for rule, own in CUTOFFS.items() for cutoff in own), key=lambda c: (CUTOFFS[c[0]].index(c[1]) + 1) / len(CUTOFFS[c[0]]))


def measures() -> dict[str, Column]:
    """What each rule measures, from the counts of ``measure_texts``; 0 without words."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
        "shortness": F.when(F.col("n_words") > 0, words / F.greatest("word_chars", F.lit(1))).otherwise(0.0),
    }


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``.

    Words are runs of anything but ASCII white space. word_chars counts the characters in
    words; n_dup_lines the lines with a word that equal an earlier line; n_repeat_words the
    words inside windows of eight words that occur twice or more in the text, the first
    occurrence included. A null text has no words. Existing columns of these names are
    replaced. Everything is computed in the row, so a text never leaves its task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns(
        {
            "_words": F.filter(F.split(text, SPACE), lambda word: word != ""),
            "_lines": lines,
            "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    hashed = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _window_hashes(F.col("_words")),
        }
    ).drop("_words", "_lines")
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return hashed.withColumn("n_repeat_words", F.when(repeated, _covered(F.col("_windows"))).otherwise(0).cast("long")).drop("_windows")


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of REPEAT_SPAN words, in order."""
    last = F.size(words) - REPEAT_SPAN
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_SPAN)]))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Sorted by hash, such windows stand beside their equals. Their places, sorted again,
    each add the words up to the next place, REPEAT_SPAN at most.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashes = F.transform(placed, lambda p: p["h"])
    none = F.array(F.lit(None).cast("bigint"))
    before = F.zip_with(hashes, F.concat(none, hashes), lambda h, b: h.eqNullSafe(b) & h.isNotNull())
    after = F.zip_with(hashes, F.concat(F.slice(hashes, 2, F.size(hashes)), none), lambda h, a: h.eqNullSafe(a) & h.isNotNull())
    twice = F.zip_with(before, after, lambda b, a: b | a)
    flagged = F.zip_with(placed, twice, lambda p, t: F.when(t, p["i"]))
    places = F.array_sort(F.filter(flagged, lambda i: i.isNotNull()))
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_SPAN).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(REPEAT_SPAN), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def false_rejection_cutoffs(counted: DataFrame, good: DataFrame, stratum: str, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest accepted cutoff of each rule in each stratum, as (stratum, rule, cutoff).

    ``counted`` has doc_id, the stratum column and the counts of ``measure_texts``; ``good``
    the doc_id of texts labelled good. With a probability of at least 1 - ``error``, no
    stratum loses more than the share ``allowed`` of its good texts to all rules together.
    Strata with too few good texts to prove any cutoff are absent: no rule applies there.
    """
    labelled = counted.join(good.select("doc_id").dropna().distinct(), "doc_id", "left_semi")
    group = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    measure = measures()
    first = F.coalesce(*[F.when(measure[rule] > cutoff, step) for step, (rule, cutoff) in enumerate(ORDER)], F.lit(len(ORDER)))
    lost = labelled.select(group, first.alias("first")).groupBy("stratum", "first").count()
    steps = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")) for step, (rule, cutoff) in enumerate(ORDER)])
    tried = lost.select("stratum", "first", "count", F.explode(steps).alias("s")).select("stratum", "first", "count", "s.*")
    turned_away = F.when(F.col("first") <= F.col("step"), F.col("count")).otherwise(0)
    tested = tried.groupBy("stratum", "step", "rule", "cutoff").agg(F.sum("count").alias("n"), F.sum(turned_away).alias("k"))
    tests = tested.withColumn("strata", F.count("*").over(Window.partitionBy("step")))
    # Later steps turn away no fewer texts, so those that pass come before those that fail.
    passed = log_binomial_cdf(F.col("k"), F.col("n"), allowed) <= F.log(F.lit(error) / F.col("strata"))
    return tests.filter(passed).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """The logarithm of P(X <= k) for X binomial with ``n`` draws of chance ``p``.

    Terms are added as logarithms, so that many draws do not underflow. From the mean on
    the result is given as 0, since the probability is then too large for any test.
    """
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log1p(F.lit(-p))
    total = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("sum")),
        lambda s, i: _add_term(s, s["term"] + F.log((n - i + 1) / i) + odds),
        lambda s: s["sum"],
    )
    return F.when(k < n * p, total).otherwise(0.0)


def _add_term(state: Column, term: Column) -> Column:
    high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
    return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))


def apply_rules(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed and kept to texts with the counts of ``measure_texts``.

    base_failed marks texts of fewer than 20 words, or with over 30 % of their words in
    repeated windows. Other texts are kept unless a cutoff of their stratum turns them away.
    """
    limits = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_limits"))
    group = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    turned_away = F.lit(False)
    for rule, measure in measures().items():
        turned_away = turned_away | F.coalesce(measure > F.col("_limits")[rule], F.lit(False))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.withColumn("_stratum", group)
        .join(bounded_broadcast(limits), "_stratum", "left")
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & ~turned_away})
        .drop("_stratum", "_limits")
    )
