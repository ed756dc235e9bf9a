"""Seeded train/test sides and cross-validation folds.

Sides and folds come from a hash of the row's identifying columns, not from
``randomSplit``: the assignment is the same however the rows are
partitioned or ordered, needs no sort or shuffle, and a recomputed
partition (after a lost executor) lands on the same side. Rows that agree in
the hashed columns draw the same number, so ``number_copies`` first tells exact
copies apart; then every row draws independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.hashing import bucket, uniform

# Columns identifying a prepared row for the draws, beside the number of its copy.
ROW_KEY = (
    "flight_id", "Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut", "CRSArrMinutes",
)

COPY = "copy"

DEFAULT_SEED = 42

_COPIES_AT_ONCE = 256


def number_copies(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` with ``copy``: null, 1, 2, … for the exact copies of a row, in ``partitions`` even parts.

    Copies are counted, first within each task, and made again from the counts, so no task
    ever holds more than ``_COPIES_AT_ONCE`` of a row's copies, however often it is repeated. The first
    copy has no number, because hashes pass over nulls: a row draws the same with or without copies.
    Model fits can depend on how rows are dealt, so the parts come from ``spark.sql.shuffle.partitions``
    unless given, and the round-robin deal is repeatable because Spark sorts rows before it.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    starts = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(_COPIES_AT_ONCE)))
    dealt = counted.withColumn("_start", starts).repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbers = F.sequence("_start", F.least(F.col("_start") + _COPIES_AT_ONCE, "_copies") - 1)
    return dealt.withColumn(COPY, F.explode(numbers)).withColumn(COPY, F.nullif(COPY, F.lit(0))).drop("_copies", "_start")


def with_side(df: DataFrame, train_fraction: float = 0.7, seed: int = DEFAULT_SEED,
              key: Sequence[str] = ROW_KEY, column: str = "side") -> DataFrame:
    """Add ``side``: 'train' with probability ``train_fraction``, else 'test'."""
    u = uniform("split", seed, key)
    return df.withColumn(column, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split(df: DataFrame, train_fraction: float = 0.7, seed: int = DEFAULT_SEED,
          key: Sequence[str] = ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """(train, test) DataFrames of a seeded hash split."""
    u = uniform("split", seed, key)
    return df.filter(u < F.lit(train_fraction)), df.filter(u >= F.lit(train_fraction))


def with_fold(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED,
              key: Sequence[str] = ROW_KEY, column: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k−1, each with probability 1/k, drawn apart from the split."""
    return df.withColumn(column, bucket("fold", seed, key, k))
