"""Session-level helpers: where a job writes its tables, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Side tables (gazetteer, cue words, label tables, ...) are broadcast only below this
# many rows and bytes; above them the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 2**20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must exist, since tables written here must survive the
    loss of any executor. A local session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="threadmill-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    The read-back plan starts at the written files, so later stages neither
    recompute nor hold the lineage, and a lost executor costs only a re-read. (An
    RDD checkpoint of an unpersisted plan would compute the plan twice.) ``compression``
    names a Parquet codec other than the session's.
    """
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the table, measured now, has at most so many rows and bytes (as JSON)."""
    rows, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def side_rows(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list:
    """Rows of a side table that every task needs whole, such as a list of phrases.

    The table is read afresh on every call. A table too large for a task is refused.
    """
    if not is_small(df, max_rows):
        raise ValueError(f"a side table that every task holds must stay under {max_rows} rows and {BROADCAST_MAX_BYTES} bytes")
    return df.collect()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its measured size is within the bounds.

    Larger inputs are returned unchanged, so the join planner picks a shuffle join.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


SALT_CONF = "spark.threadmill.salt"


def session_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The pseudonymization salt: the given one, else the session's ``spark.threadmill.salt``.

    A session that names none draws a random salt once and keeps it in its conf, so
    digests agree across the jobs of one session but cannot be linked to any other.
    There is deliberately no fixed default.
    """
    if salt:
        return salt
    current = spark.conf.get(SALT_CONF, None)
    if not current:
        current = uuid.uuid4().hex
        spark.conf.set(SALT_CONF, current)
    return current
