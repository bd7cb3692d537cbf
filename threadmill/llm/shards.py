"""Uniformly shuffled shards of exact sizes.

A communication matrix says how many rows each input block sends to each shard. Its rows
are drawn one after another from the multivariate hypergeometric distribution of the places
still free, so the counts are those of a uniform shuffle and every shard gets its exact
size. Each block deals its rows out in a random order, and each shard puts what it gets in
another random order. Whole rows move once, from their block to their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import cut_lineage

SLICE_ROWS = 1_000_000  # rows of a shard that one task puts in order


def communication_matrix(blocks: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; rows sum to ``blocks``, columns to ``shards``."""
    draw, free = np.random.default_rng(seed), shards.astype(np.int64).copy()
    matrix = np.zeros((len(blocks), len(shards)), dtype=np.int64)
    for row, size in enumerate(blocks):
        size, beyond = int(size), int(free.sum())
        for column, places in enumerate(free):
            beyond -= int(places)
            matrix[row, column] = taken = _hypergeometric(draw, int(places), beyond, size)
            size -= taken
        free -= matrix[row]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` places drawn from good + bad are good ones."""
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    if good + bad < 10**9:  # the limit of numpy's own sampler
        return int(draw.hypergeometric(good, bad, sample))
    share = good / (good + bad)
    reach = 12 * int((sample * share * (1 - share)) ** 0.5) + 12  # beyond, the chance is under 1e-30
    values = np.arange(max(low, int(sample * share) - reach), min(high, int(sample * share) + reach) + 1, dtype=np.float64)
    ratio = np.log(good - values[:-1]) + np.log(sample - values[:-1]) - np.log(values[1:]) - np.log(bad - sample + values[1:])
    chance = np.cumsum(np.concatenate([[0.0], ratio]))
    total = np.cumsum(np.exp(chance - chance.max()))
    return int(values[np.searchsorted(total, draw.random() * total[-1])])


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to every row.

    Sizes of shards differ by one row at most. Equal rows are dealt like any others, and an
    empty table stays empty. Columns named shard or slot are replaced. The random numbers
    are stored with the rows before they are used, so a task that runs again deals alike.
    """
    kept = rows.drop("shard", "slot")
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the place in the partition
    placed = kept.select(F.struct("*").alias("row"), F.spark_partition_id().alias("block"), at.alias("at"), F.rand(seed).alias("order"))
    placed = cut_lineage(placed, "shard-input", "zstd")
    counts = sorted((r["block"], r["count"]) for r in placed.groupBy("block").count().collect())
    total = sum(n for _, n in counts)
    sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = communication_matrix(np.array([n for _, n in counts], dtype=np.int64), sizes, seed)
    shared = rows.sparkSession.sparkContext.broadcast({block: sent for (block, _), sent in zip(counts, matrix, strict=True)})

    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held, dealt = None, np.zeros(0, dtype=np.int32)
        for blocks, places in batches:
            shard = np.empty(len(blocks), dtype=np.int32)
            for block in blocks.unique():
                if block != held:
                    held, dealt = block, np.repeat(np.arange(shards, dtype=np.int32), shared.value[block])
                    np.random.default_rng((seed, int(block))).shuffle(dealt)
                own = (blocks == block).to_numpy()
                shard[own] = dealt[places.to_numpy()[own]]
            yield pd.Series(shard)

    slices = int(sizes.max(initial=0)) // SLICE_ROWS + 1
    dealt = placed.withColumn("shard", F.pandas_udf(deal, "int")("block", "at")).withColumn("slice", F.floor(F.col("order") * slices))

    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("order", "block", "at"))
    ordered = dealt.withColumn("place", place).join(offsets, ["shard", "slice"])
    return ordered.select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
