"""Where jobs keep the tables they write for later stages.

Intermediate and output tables go under the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor can read them and a lost
executor costs a recomputation, not a failed job. A job takes a fresh folder
per run and never deletes anything it did not make in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs need a folder shared by "
            "all executors to write intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def table_state(spark: SparkSession, *paths: str) -> int:
    """A number that changes when files of these tables are added, removed or rewritten.

    Only their names, lengths and times are listed; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run."""
    return f"{shared_root(spark)}/tarmac/{name}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, path: str) -> None:
    """Replace a small table for its readers by writing a newer version beside the old ones.

    A version is one file, so it appears as a whole or not at all.
    """
    df.coalesce(1).write.parquet(f"{path}/version=at-{time.time_ns():020d}")


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest version that ``write_version`` left at ``path``."""
    every = spark.read.parquet(path)
    newest = every.agg(F.max("version")).first()[0]
    return every.where(F.col("version") == newest).drop("version")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later stages start from durable files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
