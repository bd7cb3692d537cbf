"""Tables that take changes without being rewritten.

The rows of a table stay as first written. Each run that changes some keys appends, for
every changed key, the rows the key has now, or a single row without one if it has none.
Reading takes each key's rows from the latest run that changed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_keys(before: DataFrame, after: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys whose rows are not the same on both sides, leaving ``ignore`` out of the comparison.

    Rows are compared by the number and the sum of their hashes, so a key with many
    rows is never gathered.
    """
    columns = sorted(set(before.columns) - set(ignore))
    total = lambda rows, side: rows.groupBy(*key).agg(F.count("*").alias(f"n_{side}"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"sum_{side}"))
    both = total(before, "before").join(total(after, "after"), list(key), "full")
    same = F.col("n_before").eqNullSafe(F.col("n_after")) & F.col("sum_before").eqNullSafe(F.col("sum_after"))
    return both.filter(~same).select(*key)


def changes_of(keys: DataFrame, rows: DataFrame, key: Sequence[str], run: int) -> DataFrame:
    """What ``keys`` have now, as a run to append to the changes of a table."""
    packed = rows.select(*key, F.struct(*rows.columns).alias("row"))
    return keys.join(packed, list(key), "left").withColumn("run", F.lit(run).cast("long"))


def with_changes(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table as it stands after all runs in ``changes``."""
    latest = changes.groupBy(*key).agg(F.max("run").alias("run"))
    kept = table.join(latest, list(key), "left_anti")
    return kept.unionByName(changes.join(latest, [*key, "run"]).filter("row IS NOT NULL").select("row.*"))
