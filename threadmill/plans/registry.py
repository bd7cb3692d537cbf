"""Tables built once per session and read back by later jobs of the same session.

A pipeline builds silver once and its gold jobs read the table; jobs here do the same
within a session. A table is keyed by the session, the input folder (with its files'
names, sizes and times), the salt and the parameters, so a
changed input or parameter builds a new table. Tables live under the checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.session import workspace

_BUILT: dict[tuple, str] = {}


def folder_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under a folder.

    Spark lists the folder, so any file system it can read works; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return (path, tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect()))))


def session_table(
    spark: SparkSession,
    key: tuple,
    build: Callable[[], DataFrame],
    name: str,
    write: Callable[[DataFrame, str], None] | None = None,
    read: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """The table for ``key``: built and written on first use, then read back."""
    full = (spark.sparkContext.applicationId,) + key
    write = write or (lambda df, p: df.write.parquet(p))
    read = read or (lambda s, p: s.read.parquet(p))
    path = _BUILT.get(full)
    if path is None:
        path = workspace(spark, name)
        write(build(), path)
        _BUILT[full] = path
    return read(spark, path)


def remember(spark: SparkSession, key: tuple, path: str) -> None:
    """Register a table some job has just written, for later jobs of the session."""
    _BUILT[(spark.sparkContext.applicationId,) + key] = path
