"""Dump to bronze: conform fields, classify items, stamp lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.schemas import BRONZE_COLUMNS, DUMP_SOURCE, ITEM_FIELDS, ITEM_TYPES, PIPELINE_VERSION
from threadmill.sources.dump import read_dump_fields


def integral(col: Column, dtype: str) -> Column:
    """Numeric value of ``col`` as ``dtype``, truncated toward zero.

    Integer texts cast exactly; other numeric texts (``17.0``, ``1.7E9``) go through
    DOUBLE. Anything unreadable or out of range gives null.
    """
    text = col.cast("string")
    return F.coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))


def json_boolean(col: Column, source_type: T.DataType) -> Column:
    """A boolean field: typed booleans pass; texts count only as exactly true/false."""
    if isinstance(source_type, T.BooleanType):
        return col
    text = col.cast("string")
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def conform_fields(df: DataFrame, fields: Sequence[str] = ITEM_FIELDS) -> list[Column]:
    """Columns casting each item field of ``df`` to its bronze type.

    Missing fields become typed nulls; names match exactly (case-sensitively).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in fields:
        target = ITEM_TYPES[name]
        if name not in present:
            out.append(F.lit(None).cast(target).alias(name))
        elif isinstance(target, T.BooleanType):
            out.append(json_boolean(F.col(name), present[name]).alias(name))
        elif isinstance(target, T.LongType):
            out.append(integral(F.col(name), "bigint").alias(name))
        elif isinstance(target, T.IntegerType):
            out.append(integral(F.col(name), "int").alias(name))
        else:
            out.append(F.col(name).cast(target).alias(name))
    return out


def conform_to_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the bronze item fields with bronze types.

    ``keep`` names extra columns (such as file and line keys) to carry in front.
    Idempotent: conforming conformed rows changes nothing.
    """
    return df.select(*[F.col(c) for c in keep], *conform_fields(df))


def infer_kind(body: Column | None = None, title: Column | None = None) -> Column:
    """'comment' exactly when body is non-null and title is null, else 'post'."""
    body = F.col("body") if body is None else body
    title = F.col("title") if title is None else title
    return F.when(body.isNotNull() & title.isNull(), F.lit("comment")).otherwise(F.lit("post"))


def load_time(clock: dt.datetime | None = None) -> dt.datetime:
    """One load time per run, taken on the Spark driver (or injected for tests)."""
    return clock or dt.datetime.now(dt.timezone.utc)


def stamp_ingest(
    df: DataFrame,
    ingest_source: str,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> DataFrame:
    """Set ingest_ts, ingest_source and pipeline_version, overwriting incoming values.

    ``ingest_ts`` is a literal, so every row of the run and every action over the
    result see the same load time.
    """
    return df.withColumns(
        {
            "ingest_ts": F.lit(load_time(ingest_ts)).cast("timestamp"),
            "ingest_source": F.lit(ingest_source),
            "pipeline_version": F.lit(pipeline_version),
        }
    )


def dump_fields_to_bronze(
    fields: DataFrame,
    ingest_source: str = DUMP_SOURCE,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> DataFrame:
    """Parsed dump fields to the 17 bronze columns, in one projection."""
    conformed = conform_to_schema(fields)
    typed = conformed.withColumn("kind", infer_kind())
    return stamp_ingest(typed, ingest_source, pipeline_version, ingest_ts).select(*BRONZE_COLUMNS)


def load_dump(
    spark: SparkSession,
    paths: str | Sequence[str],
    ingest_source: str = DUMP_SOURCE,
    pipeline_version: str = PIPELINE_VERSION,
    ingest_ts: dt.datetime | None = None,
) -> DataFrame:
    """Read JSON-lines dump files with a fixed schema and map them to bronze rows.

    A line that is not a JSON object becomes a row with null item fields and kind
    'post'. Gzipped files are read whole by one task each, so pass many files.
    """
    fields = read_dump_fields(spark, paths)
    return dump_fields_to_bronze(fields, ingest_source, pipeline_version, ingest_ts)


def items_per_community(bronze: DataFrame) -> DataFrame:
    """Rows per (subreddit, kind); a null community is its own group."""
    return bronze.groupBy("subreddit", "kind").agg(F.count(F.lit(1)).alias("n"))
