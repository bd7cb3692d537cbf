"""Bronze rows to keyed JSON messages and back, for batches and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

# JSON options of the message value: explicit nulls, microsecond ISO-8601 times in UTC.
MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
# Parsing accepts ISO-8601 with or without fractions and with any offset.
DECODE_JSON_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}


def encode_messages(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One message per bronze row: key is the UTF-8 id, value the row as JSON.

    The columns ``keep`` stay behind them.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in BRONZE_COLUMNS]), MESSAGE_JSON_OPTIONS)
    return bronze.select(
        F.col("id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *keep,
    )


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message values to the 17 typed bronze columns; of the broker columns, only ``keep`` stay.

    A null value or one that is not a JSON object gives an all-null row. A field that
    is missing or does not fit its type is null. Works on static and streaming input.
    """
    data = F.from_json(F.col("value").cast("string"), BRONZE_SCHEMA, DECODE_JSON_OPTIONS)
    return messages.select(data.alias("data"), *keep).select(
        *[F.col(f"data.{c}").alias(c) for c in BRONZE_COLUMNS], *keep
    )
