"""What each filter of a cleaning pipeline removes, in every order of the filters.

Documents count by the set of filters they fail. In a given order a document leaves at the
first filter that it fails: the minimum, over its failing filters, of their positions. So
the removal steps of all sets in all orders are one min-plus product of a mask matrix (0
where a set has a filter, else infinity) and a matrix of positions, the inverses of the orders.
Adding up the sets' counts by removal step gives every figure of the audit.

Only counts by set travel, so the audit costs no more for more documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.session import bounded_broadcast, cut_lineage

TEXT_FILTERS = "ABCDE"
COPY = 1 << TEXT_FILTERS.index("E")
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> tuple[int, bytes]:
    """The filters that a text fails by itself, as bits, and the digest that names it.

    A: under 50 words; B: under 65 % of the words distinct; C: over 5 % capitals A-Z;
    D: one of the symbols ``#$%&*|``.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(data) - len(data.translate(None, UPPER))) > 5 * len(text or ""),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed), hashlib.blake2b(data, digest_size=16).digest()


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and by the set of text filters they fail.

    ``docs`` has doc_id, text and the column ``part``, ``labels`` doc_id, quality and toxic.
    Returns part, fails (bits in the order of ``TEXT_FILTERS``), n, good (quality 1) and
    toxic (toxic 1). The filter E fails for every copy of a text but the one with the least
    doc_id; of rows with one id and text, one counts as the first. Null texts count as
    empty, null parts as ''. Repeated labels count once.
    """

    @F.pandas_udf("fails int, digest binary")
    def checked(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_failures(text) for text in texts], columns=["fails", "digest"])

    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    measured = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), checked("text").alias("text"))
    measured = cut_lineage(measured.select("doc_id", "part", "text.*"), "text-failures")
    rows = measured.join(bounded_broadcast(known), "doc_id", "left").fillna(0, ["good", "toxic"])
    # Every row counts as a copy at first; the first row of each text is then moved.
    row = F.struct("doc_id", "part", "fails", "good", "toxic")
    firsts = rows.groupBy("digest").agg(F.min(row).alias("first")).select("first.*")
    counts = [
        part_counts.groupBy("part", fails.alias("fails")).agg(
            (F.count("*") * sign).alias("n"), (F.sum("good") * sign).alias("good"), (F.sum("toxic") * sign).alias("toxic")
        )
        for part_counts, fails, sign in (
            (rows, F.col("fails") + COPY, 1),
            (firsts, F.col("fails") + COPY, -1),
            (firsts, F.col("fails"), 1),
        )
    ]
    totals = counts[0].union(counts[1]).union(counts[2]).groupBy("part", "fails")
    return totals.agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).filter("n > 0")


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each set of failed filters leaves in each order.

    ``fails`` has the sets as bits, ``orders`` a row of filter numbers for each order. A set
    without a filter gets the number of filters.
    """
    n = orders.shape[1]
    masks = np.where(fails[:, None] >> np.arange(n) & 1, 0.0, np.inf)
    positions = np.argsort(orders, axis=1)
    steps = np.full((len(fails), len(orders)), np.inf)
    for f in range(n):
        np.minimum(steps, masks[:, f, None] + positions[None, :, f], out=steps)
    return np.minimum(steps, n).astype(np.int64)


def audit_part(counts: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """All figures of one part, from its counts by set of failed filters."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    fails = counts.fails.to_numpy()
    steps = removal_steps(fails, orders)

    def by_step(weights: pd.Series) -> np.ndarray:
        lost = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(lost, (np.arange(len(orders))[None, :], steps), weights.to_numpy()[:, None])
        return lost[:, :n]

    total = counts.n.sum()
    removed = by_step(counts.n)
    failing = np.array([counts.n[fails >> f & 1 == 1].sum() for f in range(n)])
    alone = np.array([counts.n[fails == 1 << f].sum() for f in range(n)])
    shapley = np.bincount(orders.ravel(), removed.ravel(), n).astype(np.int64)
    return pd.DataFrame(
        {
            "part": counts.part.iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (total - np.cumsum(removed, axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": by_step(counts.good).ravel(),
            "toxic_lost": by_step(counts.toxic).ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def audit_filters(counts: DataFrame, filters: Sequence[str] = TEXT_FILTERS) -> DataFrame:
    """Audit all orders of ``filters``, from documents counted by part and failed filters.

    ``counts`` has part, fails, n, good and toxic, as :func:`failure_counts` returns them, at
    most one row for each part and set. There is a row for each part, order and step, so
    ``filters`` should be few: n filters have n! orders. kept counts the documents left after
    the step, removed those that leave there, redundant those that fail its filter but have
    left before, unique_fails those that fail no other filter, good_lost and toxic_lost the
    labelled ones that leave there, and shapley what its filter removes in all orders
    together. Without documents there are no rows.
    """
    names = list(filters)
    return counts.groupBy("part").applyInPandas(lambda part: audit_part(part, names), AUDIT)
