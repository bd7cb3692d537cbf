"""Historical dumps: gzipped (or plain) JSON-lines files, one item per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.schemas import CORRUPT_COLUMN, DUMP_READ_SCHEMA, RAW_DUMP_SCHEMA


def scan_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw field texts of every non-blank dump line.

    Each column holds that JSON field as text (numbers and booleans as written), null
    when absent. A line that is not a JSON object is kept whole in ``_corrupt_record``.
    Field names match case-sensitively because the schema is fixed, not inferred.
    """
    return (
        spark.read.schema(RAW_DUMP_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(paths if isinstance(paths, str) else list(paths))
    )


def read_dump_fields(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Dump lines parsed for a typed load: booleans typed, every other field as text."""
    return spark.read.schema(DUMP_READ_SCHEMA).json(paths if isinstance(paths, str) else list(paths))


def blank_line(line_col: str = "line"):
    """True for an empty or white-space-only line, which a JSON-lines reader skips."""
    return F.col(line_col).rlike(r"^[ \t\r\n]*$")


def parse_dump_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a table of raw dump lines the way :func:`read_dump_fields` parses files.

    Blank lines are dropped; all other columns of ``lines`` are kept beside the fields.
    """
    parsed = F.from_json(F.col(line_col), DUMP_READ_SCHEMA)
    return (
        lines.filter(~blank_line(line_col))
        .withColumn("_fields", parsed)
        .select(*[c for c in lines.columns if c != line_col], "_fields.*")
    )
