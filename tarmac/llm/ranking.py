"""Exact ranks inside groups of any size, without putting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``: 0, 1, 2, … within each group, sorted by ``bucket``, then by ``order``.

    ``bucket`` must split every large group finely: only the rows of one bucket are
    sorted together, and the rows of the buckets before it are counted. ``rows`` is
    read twice, so pass a written table. Group columns must not be null.
    """
    split = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy(*group, "_bucket").agg(F.count("*").alias("_size"))
    starts = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    ranked = split.withColumn("_inside", inside).join(starts, [*group, "_bucket"])
    return ranked.withColumn("rank", F.col("_start") + F.col("_inside")).drop("_bucket", "_start", "_inside")
