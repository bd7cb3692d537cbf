"""Running a caller's model over a table: once per distinct input, one load per worker."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The model loaded last in this Python worker, by the digest of its pickled loader. A
# worker process serves many tasks, each with a new copy of the loader.
_LOADED: dict[str, Any] = {}


def _model(key: str, load_model: Callable[[], Any]) -> Any:
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = load_model()
    return _LOADED[key]


def apply_model(
    df: DataFrame,
    input_cols: Sequence[str],
    load_model: Callable[[], Any],
    out_schema: T.StructType,
    batch_size: int = 64,
) -> DataFrame:
    """Add the model's output columns to every row of ``df``.

    The model is a callable from a pandas DataFrame of ``input_cols`` to a pandas
    DataFrame of ``out_schema`` columns, with one output row per input row. It runs
    on the distinct inputs only, in Arrow batches of ``batch_size`` rows, and the
    results are joined back on the inputs (null-safe), so repeated texts cost one call.
    """
    cols = list(input_cols)
    distinct = df.select(*cols).distinct()
    result_schema = T.StructType([distinct.schema[c] for c in cols] + list(out_schema.fields))
    out_names = [f.name for f in out_schema.fields]

    key = hashlib.sha256(cloudpickle.dumps(load_model)).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(key, load_model)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.iloc[start : start + batch_size].reset_index(drop=True)
                scored = model(chunk[cols])
                yield pd.concat([chunk[cols], scored[out_names].reset_index(drop=True)], axis=1)

    scored = distinct.mapInPandas(run, result_schema)
    cond = [df[c].eqNullSafe(scored[c]) for c in cols]
    joined = df.join(scored, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[scored[c] for c in out_names])
